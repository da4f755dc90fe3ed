"""Crash recovery tests: a resumed job must produce the same result as an uninterrupted run."""

from __future__ import annotations

import os
import re
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_feeds import write_awkward_feeds
from tests.support import (
    FeedFolder,
    assert_matches_sql,
    at,
    multiset,
    delete_last_commit,
    rows,
)
from tidemill import RunOptions
from tidemill.catalog import discover_jobs
from tidemill.plans.band_joins import band_join_time_bounded
from tidemill.plans.car_exports import car_fanout, car_rows_replay
from tidemill.plans.color_counts import color_counts_restart
from tidemill.plans.item_activity import item_silence_alerts
from tidemill.plans.purchase_intake import purchase_dedup
from tidemill.plans.text_counts import line_count, name_count_updates
from tidemill.plans.topics import topic_word_counts
from tidemill.sinks.external import ConnectorTable
from tidemill.sinks.tables import BatchLog, SnapshotTable
from tidemill.sources.feeds import (
    BAND_LINES,
    PLAYER_LINES,
    PURCHASES,
    TEXT_LINES,
    TIMED_LINES,
    TOPIC_RECORDS,
)
from tidemill.streaming.job import IncompleteRun

RESUMABLE_JOBS = [
    "band_change_history",
    "band_join_outer_timeout",
    "band_join_restart",
    "band_join_time_bounded",
    "band_stream_stream_join",
    "band_table_upsert",
    "best_sellers_to_topic",
    "car_fanout",
    "car_json_to_topic",
    "car_rows_replay",
    "car_store_row_writer",
    "car_store_upsert",
    "cars_to_sql_table",
    "color_counts_restart",
    "color_minute_rollup",
    "daily_total_snapshots",
    "hometown_band_changelog",
    "item_daily_totals_merge",
    "item_running_state",
    "item_silence_alerts",
    "item_sliding_closed_windows",
    "item_sliding_ranking",
    "late_lines_audit",
    "name_count_updates",
    "player_band_refreshed_lookup",
    "purchase_dedup",
    "purchase_ingest_by_day",
    "raw_sales_to_sql_table",
    "topic_cars_to_table",
    "topic_latest_by_key",
]


def is_later_delivery(file: Path) -> bool:
    """Return whether a file contains an input batch after batch 0, or the second topic fetch."""
    if "batch_no" in pq.read_schema(file).names:
        return pq.read_table(file)["batch_no"][0].as_py() > 0
    return file != min(file.parent.iterdir())


@pytest.fixture(scope="module")
def crashed_and_resumed(request, spark, tmp_path_factory):
    """Run each selected job on half the input, simulate a crash, then resume on the full input."""
    root = tmp_path_factory.mktemp("restarts")
    source_dir = root / "whole"
    write_awkward_feeds(FeedFolder(source_dir), seed=11)
    ignore_later = shutil.ignore_patterns(
        *(f.name for f in source_dir.glob("*/*") if is_later_delivery(f))
    )
    options = RunOptions(work_dir=str(root / "work"), state_partitions=2)

    def crash_and_resume(name: str):
        data_dir = shutil.copytree(source_dir, root / name, ignore=ignore_later)
        discover_jobs()[name](spark, str(data_dir), options)
        delete_last_commit(root / "work" / name)
        shutil.copytree(source_dir, data_dir, dirs_exist_ok=True)
        return discover_jobs()[name](
            spark, str(data_dir), replace(options, last_run=True)
        ).toArrow()

    selected_tests = {item.name for item in request.session.items}
    with ThreadPoolExecutor(6) as pool:
        selected_jobs = (
            name
            for name in RESUMABLE_JOBS
            if f"test_crash_and_resume[{name}]" in selected_tests
        )
        yield source_dir, {
            name: pool.submit(crash_and_resume, name) for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


def test_restart_skips_processed_batches_and_writes_no_duplicates(
    spark, feeds, resumable
):
    def run_job():
        return rows(
            color_counts_restart(spark, feeds.path, resumable).drop("window_start")
        )

    feeds.deliver(TIMED_LINES, 0, ["2000,a", "9000,open"])
    assert run_job() == multiset(("a", 1, 0))
    feeds.deliver(TIMED_LINES, 0, ["9000,slipped into a finished delivery"])
    assert run_job() == multiset(("a", 1, 0))
    feeds.deliver(TIMED_LINES, 4, ["2000,a", "9000,open", "20000,b"])
    assert run_job() == multiset(("a", 1, 0), ("open", 2, 4))


def test_failure_between_sink_writes_leaves_no_duplicates(
    spark, feeds, resumable, folder
):
    class FailingTable(BatchLog):
        def write(self, batch, batch_id):
            raise ConnectionError("the topic is down")

    write_awkward_feeds(feeds)
    sinks = {"store": ConnectorTable(spark, "orc", {"path": (folder / "store").path})}
    with pytest.raises(StreamingQueryException, match="the topic is down"):
        car_fanout(
            spark,
            feeds.path,
            resumable,
            targets=sinks | {"topic": FailingTable(folder)},
        )
    stats_df = car_fanout(spark, feeds.path, resumable, targets=sinks)
    assert_matches_sql(stats_df, "car_fanout", feeds.path)


def test_word_counts_resume_and_count_each_record_once(spark, feeds, resumable):
    def ingest_and_count(*records):
        feeds.add(
            TOPIC_RECORDS, [(None, v, topic, 0, n, at(), 0) for topic, n, v in records]
        )
        return rows(topic_word_counts(spark, feeds.path, resumable))

    record = ("training", 0, "Straße, e\u0301_7 straße".encode())
    ingest_and_count(record, record, ("other", 0, b"no"), ("bigdata", 0, None))
    delete_last_commit(Path(resumable.work_dir, "topic_word_counts"))
    counts = ingest_and_count(record, ("bigdata", 1, b"strasse\xff7"))
    assert counts == multiset(("STRASSE", 3), ("E\u0301", 1), ("7", 2))


def test_new_file_is_processed_regardless_of_modification_time(spark, feeds, resumable):
    feeds.drop_file(TEXT_LINES, ["a"])
    line_count(spark, feeds.path, resumable)
    feeds.drop_file(TEXT_LINES, ["b", "c"])
    os.utime(max(feeds.root.glob("*/*.txt")), (time.time() - 9 * 86_400,) * 2)
    assert rows(line_count(spark, feeds.path, resumable)) == multiset((3,))


def test_record_at_latest_seen_timestamp_joins_checkpointed_state(
    spark, feeds, resumable
):
    feeds.deliver(BAND_LINES, 0, [(at(), {"id": 1})])
    for batch_no in (0, 1):
        feeds.deliver(PLAYER_LINES, batch_no, [(at(minutes=5), {"band": 1})])
        assert (
            band_join_time_bounded(spark, feeds.path, resumable).count() == batch_no + 1
        )
    assert not Path(resumable.work_dir, "band_join_time_bounded", "attempts").exists()


def test_late_purchase_retracts_alert(spark, feeds, resumable):
    feeds.add(PURCHASES, [(None, at(), "a", 1, 0), (None, at(hours=13), "b", 1, 0)])
    assert item_silence_alerts(spark, feeds.path, resumable).count() == 1
    feeds.add(PURCHASES, [(None, at(hours=11), "a", 1, 1)])
    assert item_silence_alerts(spark, feeds.path, resumable).isEmpty()


def test_deduplicates_purchases_after_restart_with_clock_rollback(
    spark, feeds, resumable
):
    feeds.add(PURCHASES, [("p", at(), "a", 1, 0)])
    purchase_dedup(spark, feeds.path, resumable)
    offset_file = Path(
        resumable.work_dir, "purchase_dedup", "checkpoints", "main", "offsets", "0"
    )
    offset_file.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d', "9", offset_file.read_text())
    )
    offset_file.with_name(".0.crc").unlink()
    feeds.add(PURCHASES, [("p", at(), "a", 1, 1)])
    assert rows(purchase_dedup(spark, feeds.path, resumable)) == multiset(
        ("p", at(), "a", 1, 0)
    )


def test_replay_stops_at_time_limit_and_resumes_on_next_run(spark, feeds, resumable):
    write_awkward_feeds(feeds)
    with pytest.warns(IncompleteRun):
        partial_df = car_rows_replay(
            spark, feeds.path, replace(resumable, time_limit_seconds=0)
        )
    assert partial_df.isEmpty()
    assert_matches_sql(
        car_rows_replay(spark, feeds.path, resumable), "car_rows_replay", feeds.path
    )


def test_run_interrupted_in_first_batch_completes_on_restart(
    spark, feeds, resumable, folder
):
    class SlowTable(SnapshotTable):
        def write(self, batch, batch_id):
            time.sleep(5 if batch_id == 0 else 0)
            super().write(batch, batch_id)

    feeds.deliver(TEXT_LINES, 0, ["a", "b"])
    timeout_options = replace(resumable, target=SlowTable(folder), time_limit_seconds=3)
    with pytest.warns(IncompleteRun):
        line_count(spark, feeds.path, timeout_options)
    result_df = line_count(
        spark, feeds.path, replace(resumable, target=SnapshotTable(folder))
    )
    assert rows(result_df) == multiset((2,))


def test_switching_from_replay_to_live_mode_raises(spark, feeds, resumable):
    feeds.deliver(TEXT_LINES, 0, ["a"])
    name_count_updates(spark, feeds.path, resumable)
    with pytest.raises(ValueError, match="cannot switch"):
        name_count_updates(
            spark, feeds.path, replace(resumable, live=True, time_limit_seconds=1)
        )
