"""Tests for file, in-memory, recorded and network sources. Malformed lines are synthetic."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import (
    FeedFolder,
    at,
    multiset,
    connect_duckdb,
    delete_last_commit,
    rows,
)
from tidemill import RunOptions
from tidemill.plans.band_joins import band_static_join, band_stream_static_join
from tidemill.plans.best_sellers import item_daily_ranking, top_items_per_day
from tidemill.plans.car_exports import (
    car_rows_replay,
    car_store_append,
    car_store_upsert,
)
from tidemill.plans.text_counts import line_count, numeric_aggregates
from tidemill.plans.topics import lines_upper_to_topic
from tidemill.sources.base import Subscription
from tidemill.sources.feeds import (
    BAND_LINES,
    BANDS,
    CAR_LINES,
    GUITAR_PLAYERS,
    PURCHASES,
    TEXT_LINES,
    TOPIC_RECORDS,
)
from tidemill.sources.files import LineFileSource
from tidemill.sources.network import KafkaSource, SocketSource, as_topic_records
from tidemill.sources.replay import Replay, TimeOrder
from tidemill.sources.rows import InMemorySource
from tidemill.streaming.recorder import record_feed


def test_purchase_files_are_read_with_the_declared_schema(spark, feeds):
    purchase = {"time": "2024-03-04T23:30:00", "item": "a", "quantity": 2}
    feeds.drop_file(PURCHASES, [purchase, "broken", purchase | {"quantity": "9"}])
    feeds.drop_file(PURCHASES, [purchase, ""])
    assert rows(item_daily_ranking(spark, feeds.path)) == multiset(
        (at(), at(days=1), "a", 4)
    )
    assert rows(top_items_per_day(spark, feeds.path)) == multiset((at(), "a", 4, 1))


def test_schema_is_inferred_from_static_json_and_reused_for_stream(spark, feeds):
    band = {"id": 1, "name": "b", "hometown": "h", "year": 1970.5}
    feeds.drop_file(BANDS, [band])
    feeds.drop_file(BAND_LINES, [band, "broken"])
    feeds.drop_file(
        GUITAR_PLAYERS, [{"id": 2, "name": "p", "guitars": [3, None], "band": 1}]
    )
    expected = multiset((1, "b", "h", 1970.5, 2, "p", (3, None)))
    assert rows(band_static_join(spark, feeds.path)) == expected
    assert rows(band_stream_static_join(spark, feeds.path)) == expected


def test_custom_aggregates_are_applied_to_text_files(spark, feeds):
    feeds.drop_file(TEXT_LINES, ["1", "x", "", "5"])
    aggregates = {"spread": lambda n: F.max(n) - F.min(n), "deviation": "stddev_pop"}
    result_df = numeric_aggregates(spark, feeds.path, aggregates=aggregates)
    assert result_df.first().asDict() == {"spread": 4, "deviation": 2.0}


def test_every_recorded_line_is_published_in_upper_case(spark, recordings):
    lines = (
        connect_duckdb(recordings / "sf0.01")
        .sql("SELECT line FROM text_lines")
        .fetchall()
    )
    published_df = lines_upper_to_topic(spark, str(recordings / "sf0.01"))
    assert rows(published_df) == multiset(
        *(("bigdata", None, line.upper()) for (line,) in lines)
    )


def test_in_memory_source_replays_one_queue_entry_per_batch(spark):
    car = ("coupe", 18.0, 8, 307.0, 130, 3504, 12.0, "1970-01-01", "North")
    source = InMemorySource([(1, 30, *car), (2, -5, *car), (3, 30, *car)])
    replayed_df = car_rows_replay(spark, "", RunOptions(sources={"cars": source}))
    assert rows(replayed_df) == multiset((2, 0, *car), (1, 1, *car), (3, 1, *car))


def test_outliers_do_not_skew_replay_slices(spark):
    positions_df = spark.range(1000).union(
        spark.createDataFrame([(-(10**12),), (10**12,)])
    )
    replay = Replay(
        positions_df.withColumn("batch_no", lit(0)), TimeOrder(col("id"), slices=4)
    )
    replay.stage()
    while replay.waiting:
        replay.release()
    slice_dfs = [
        spark.read.parquet((replay.inbox / name).path)
        for name in replay.inbox.children()
    ]
    slice_ids = [sorted(row.id for row in slice_df.collect()) for slice_df in slice_dfs]
    assert sum(slice_ids, []) == [-(10**12), *range(1000), 10**12]
    assert max(map(len, slice_ids)) < 260


def test_staged_copy_is_close_to_source_size(spark, recordings, folder):
    source = recordings / "sf0.1" / "purchases.parquet"
    Replay(spark.read.parquet(str(source)), folder=folder).stage()
    assert folder.size() < 1.2 * source.stat().st_size


def test_recording_assigns_line_ids_exactly_once_across_a_crash_and_is_replayable(
    spark, feeds, resumable, tmp_path
):
    raw = FeedFolder(tmp_path / "raw")
    options = replace(
        resumable, sources={"car_lines": LineFileSource(f"{raw.path}/car_lines")}
    )
    for names in ("ab", "cde"):
        raw.drop_file(CAR_LINES, [{"Name": name, "Horsepower": 1} for name in names])
    record_feed(spark, CAR_LINES, feeds.path, options)
    delete_last_commit(Path(options.work_dir, "record_car_lines"))
    raw.drop_file(
        CAR_LINES, [{"Name": "a", "Horsepower": horsepower} for horsepower in (2, 3)]
    )

    recording_df = record_feed(spark, CAR_LINES, feeds.path, options)
    assert rows(recording_df.select("line_id", "batch_no")) == multiset(
        *enumerate([0, 0, 0, 0, 0, 1, 1])
    )
    assert car_store_append(spark, feeds.path).count() == 7
    assert rows(
        car_store_upsert(spark, feeds.path).where("car_name = 'a'")
    ) == multiset(("a", 3, 6))

    with pytest.raises(FileExistsError):
        record_feed(
            spark, CAR_LINES, feeds.path, replace(options, work_dir=f"{tmp_path}/other")
        )


def test_missing_feed_error_includes_feed_name(spark, feeds):
    with pytest.raises(FileNotFoundError, match="text_lines"):
        line_count(spark, feeds.path)


def test_socket_source_returns_lines_or_typed_records(spark):
    # No connection is opened until a query starts.
    socket = SocketSource("host.invalid", 9999)
    assert socket.stream(spark, TEXT_LINES).columns == ["line", "received_at"]
    assert socket.stream(spark, PURCHASES).schema == PURCHASES.record.table_schema


def test_subscription_maps_to_kafka_reader_options():
    consumer = KafkaSource("broker:9092", {"maxOffsetsPerTrigger": "5"})
    assert consumer.reader_options(Subscription("news", "readers")) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "news",
        "kafka.group.id": "readers",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5",
    }
    assert "subscribePattern" in consumer.reader_options(Subscription())


def test_kafka_rows_match_recorded_topic_schema(spark):
    kafka_df = spark.createDataFrame(
        [],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    assert as_topic_records(kafka_df).schema == TOPIC_RECORDS.schema


def test_kafka_values_can_be_read_as_feed_lines(spark):
    values = [b'{"item":"a"}', None]
    records = [(None, value, "t", 0, 0, at(), 0) for value in values]
    records_df = spark.createDataFrame(records, TOPIC_RECORDS.schema)
    consumer = KafkaSource("broker:9092", topic="t")
    assert consumer.reader_options(Subscription())["subscribe"] == "t"
    assert rows(consumer.as_feed(records_df, TEXT_LINES)) == multiset(
        ('{"item":"a"}', at())
    )
    assert rows(consumer.as_feed(records_df, PURCHASES)) == multiset(
        (None, None, "a", None)
    )
    with pytest.raises(ValueError, match="name the topic"):
        KafkaSource("broker:9092").as_feed(records_df, TEXT_LINES)
