"""Test joins, version histories and offsets against brute-force results and under data skew."""

from __future__ import annotations

from dataclasses import replace
from itertools import groupby, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tests.support import assert_matches_sql, at, multiset, physical_plan, rows
from tidemill.operators.history import build_version_history
from tidemill.operators.joins import join_as_of, lookup_join
from tidemill.operators.offsets import (
    audit_offsets,
    merge_masks,
    offset_masks,
    filter_unseen_records,
)
from tidemill.operators.skew import HotKeys, find_hot_keys
from tidemill.plans import band_joins
from tidemill.session import scoped_settings
from tidemill.sources.feeds import BAND_LINES, PLAYER_LINES

KEYS = st.sampled_from([1, 1, 2, None])
TIMES = st.builds(at, minutes=st.integers(-8, 8).map((5).__mul__))
announcements = st.lists(
    st.tuples(KEYS, TIMES, st.sampled_from(["x", "y", None])), min_size=20, max_size=60
)


def numbered(records):
    return [(n, *record) for n, record in enumerate(records)]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 30,000 rows, a third of which have key 0."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


@given(st.lists(st.tuples(KEYS, TIMES), min_size=20, max_size=40), announcements)
def test_as_of_join_finds_latest_version_at_or_before_each_row(spark, events, versions):
    def get_latest_version(key, time):
        matches = [
            (t, n, v)
            for n, k, t, v in numbered(versions)
            if key and k == key and t <= time
        ]
        return max(matches, default=(None, None, None))[1:]

    joined_df = join_as_of(
        spark.createDataFrame(events, "key int, time timestamp"),
        spark.createDataFrame(
            numbered(versions), "n int, key int, time timestamp, value string"
        ),
        "key",
        "time",
        "n",
    )
    assert rows(joined_df) == multiset(
        *((*event, *get_latest_version(*event)) for event in events)
    )


@given(announcements)
def test_history_has_one_version_per_change(spark, records):
    records = numbered((key or 3, time, value) for key, time, value in records)
    expected = []
    for key in (1, 2, 3):
        updates = sorted((time, n, value) for n, k, time, value in records if k == key)
        versions = [
            (value, next(run)[0]) for value, run in groupby(updates, lambda row: row[2])
        ]
        for version_no, (version, (_, valid_to)) in enumerate(
            pairwise([*versions, (None, None)]), 1
        ):
            expected.append((key, version_no, *version, valid_to))

    df = spark.createDataFrame(records, "n int, key int, time timestamp, value string")
    assert rows(build_version_history(df, "key", "time", "n", ["value"])) == multiset(
        *expected
    )


@given(
    st.lists(
        st.integers(58, 135) | st.integers(2**40, 2**40 + 3), min_size=30, max_size=200
    )
)
def test_offset_masks_count_duplicates_and_gaps_across_blocks(spark, offsets):
    schema = "topic string, partition_no int, record_offset bigint"
    records_df = spark.createDataFrame([("t", 0, offset) for offset in offsets], schema)
    seen = sorted(set(offsets))
    gaps = [high - low - 1 for low, high in pairwise(seen) if high > low + 1]
    stats = (
        seen[0],
        seen[-1] + 1,
        len(seen),
        len(offsets) - len(seen),
        sum(gaps),
        len(gaps),
    )
    assert rows(audit_offsets(records_df)) == multiset(("t", 0, *stats))

    incoming_df = spark.createDataFrame(
        [("t", 0, offset) for offset in [*range(140)] * 2], schema
    )
    unseen_df = filter_unseen_records(
        incoming_df, merge_masks(offset_masks(records_df))
    )
    assert rows(unseen_df) == multiset(
        *(("t", 0, offset) for offset in range(140) if offset not in seen)
    )


def test_salting_distributes_hot_key_without_replicating_other_keys(spark, skewed):
    hot_keys = HotKeys(right=find_hot_keys(skewed, "key", partitions=16))
    assert list(hot_keys.right) == [0]
    assert HotKeys.from_json(hot_keys.to_json()) == hot_keys

    bucket_counts_df = (
        hot_keys.salt_right(skewed, "key").groupBy("key", *hot_keys.CELL).count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 30_000 / 16
    left_df = spark.createDataFrame([(0,), (1,)], "key bigint")
    assert rows(hot_keys.salt_left(left_df, "key").select("key")) == {
        (0,): hot_keys.right[0],
        (1,): 1,
    }


def test_salting_both_sides_keeps_every_pair_exactly_once(spark):
    left_df = spark.range(30).selectExpr("id % 3 AS key", "id % 20 AS a")
    right_df = spark.range(40).selectExpr("nullif(id % 4, 3) AS key", "id AS b")
    hot_keys = HotKeys({0: 4, 1: 2}, {0: 8, 2: 4})
    salted_df = hot_keys.salt_left(left_df, "key").join(
        hot_keys.salt_right(right_df, "key"), ["key", *hot_keys.CELL]
    )
    assert rows(salted_df.select("key", "a", "b")) == rows(
        left_df.join(right_df, "key")
    )


def test_pre_epoch_records_are_not_dropped_as_late(spark, feeds):
    times = [at(days=-30_000), at(days=-20_000), at()]
    feeds.deliver(BAND_LINES, 0, [(time, {"id": 1}) for time in times])
    feeds.deliver(PLAYER_LINES, 0, [(time, {"band": 1}) for time in times])
    assert rows(
        band_joins.band_join_time_bounded(spark, feeds.path).select("gap_ms")
    ) == {(0,): 3}


def test_inferred_schemas_keep_every_field_and_compare_keys_as_strings(spark, feeds):
    edge_case_fields = {"ID": 1.5, "a.b`": {}, "big": 10**25, "none": None}
    edge_case_fields |= {"o": {"k": 1, "K": 2}, "p": {"q": [1]}}
    feeds.deliver(
        BAND_LINES, 0, [{"id": 7, "name": 5, **edge_case_fields}, {"id": 7.5}, "broken"]
    )
    feeds.deliver(PLAYER_LINES, 0, [{"band": "7"}, {"band": "07"}])
    joined_df = band_joins.band_join_inferred_schemas(spark, feeds.path)
    fields = ("ID", "a.b`", "big", "id", "name", "o", "p")
    assert rows(joined_df.select(joined_df.columns[2:])) == multiset(
        ("7", "5", None, fields, ("band",))
    )


@pytest.mark.parametrize("early", [0, 2], ids=["empty start", "small start"])
def test_stream_join_distributes_state_when_key_becomes_hot(
    spark, feeds, resumable, early
):
    options = replace(resumable, state_partitions=8)
    feeds.deliver(BAND_LINES, 0, [{"id": 0}] * early)
    feeds.deliver(PLAYER_LINES, 0, [{"band": 0}] * early)
    assert (
        band_joins.band_stream_stream_join(spark, feeds.path, options).count()
        == early**2
    )

    feeds.deliver(BAND_LINES, 1, [{"id": 0}, {"id": 1}])
    feeds.deliver(
        PLAYER_LINES, 1, ({"id": n, "band": n if n % 3 else 0} for n in range(24_000))
    )
    joined_df = band_joins.band_stream_stream_join(spark, feeds.path, options)
    assert joined_df.count() == (early + 1) * (early + 8000) + 1

    checkpoint = f"{options.work_dir}/band_stream_stream_join/checkpoints/main"
    state_df = (
        spark.read.format("statestore").option("joinSide", "right").load(checkpoint)
    )
    assert (
        state_df.groupBy("partition_id").count().agg(F.max("count")).first()[0]
        < 24_000 / 5
    )


def test_time_bounded_join_distributes_state_when_key_becomes_hot(
    spark, feeds, resumable
):
    options = replace(resumable, state_partitions=8)
    feeds.deliver(BAND_LINES, 0, [(at(hours=6.9), {"id": 0})])
    feeds.deliver(PLAYER_LINES, 0, [(at(hours=7.5), {"band": 0})])
    assert band_joins.band_join_time_bounded(spark, feeds.path, options).count() == 1

    skewed_players = ({"id": n, "band": n if n % 3 else 0} for n in range(24_000))
    feeds.deliver(BAND_LINES, 1, [(at(hours=8.25), {"id": 0})])
    feeds.deliver(PLAYER_LINES, 1, ((at(hours=8.5), line) for line in skewed_players))
    assert band_joins.band_join_time_bounded(spark, feeds.path, options).count() == 8002

    checkpoint = f"{options.work_dir}/band_join_time_bounded/checkpoints/main"
    state_df = (
        spark.read.format("statestore").option("joinSide", "right").load(checkpoint)
    )
    partition_sizes = [
        size for _, size in state_df.groupBy("partition_id").count().collect()
    ]
    assert sum(partition_sizes) >= 24_000 and max(partition_sizes) < 24_000 / 5


def test_buffered_rows_match_or_time_out_once_as_salt_counts_grow(
    spark, feeds, resumable
):
    # Salting periods last eight hours. Band 1 has matches across each boundary; band 2 has none.
    for run, hour in enumerate([6.9, 7.8, 15.5]):
        times = [at(hours=hour), at(hours=hour + (0.7 if run else 0))]
        feeds.deliver(
            BAND_LINES, run, [(time, {"id": n}) for time in times for n in (1, 2)]
        )
        feeds.deliver(
            PLAYER_LINES,
            run,
            [(time, {"band": n}) for time in times for n in (1, 1, 3)],
        )
        salt_counts = dict.fromkeys([1, 2, 3], run + 1) if run else {}
        options = replace(
            resumable, hot_keys=HotKeys(salt_counts, salt_counts), last_run=run == 2
        )
        result_df = band_joins.band_join_outer_timeout(spark, feeds.path, options)
    assert_matches_sql(result_df, "band_join_outer_timeout", feeds.path)


def test_lookup_join_allows_aqe_to_split_skewed_partition(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with scoped_settings(spark, skew_join_conf):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in physical_plan(joined_df)
