"""Tests for purchase deduplication: edge-case handling and avoiding batch recomputation."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from tests.support import assert_matches_sql, at, multiset, delete_last_commit, rows
from tidemill import RunOptions
from tidemill.operators.dedup import first_arrivals
from tidemill.plans import purchase_intake
from tidemill.plans.purchase_intake import purchase_dedup, purchase_dedup_bounded
from tidemill.session import scoped_settings
from tidemill.sinks.adapters import DeduplicatingSink
from tidemill.sinks.tables import BatchLog
from tidemill.sources.feeds import PURCHASES
from tidemill.sources.rows import InMemorySource

# Synthetic purchase records.
EDGE_CASE_PURCHASES = [
    *[(None, None, None, None, 0)] * 2,
    (None, at(), "a", 1, 0),
    ("", at(), "", 0, 0),
    ("p", None, "a", 1, 0),
    ("p", at(), None, 1, 0),
    *[("p", at(), "b", 2, 0)] * 2,
    ("timeless", None, None, None, 0),
    (None, at(), "a", 1, 1),
    ("p", at(hours=-1), "a", 1, 1),
    ("timeless", at(), "a", 1, 1),
]


def is_fully_cached(df: DataFrame) -> bool:
    cache_manager = df.sparkSession._jsparkSession.sharedState().cacheManager()
    relation = cache_manager.lookupCachedData(df._jdf).get().cachedRepresentation()
    return relation.cacheBuilder().isCachedColumnBuffersLoaded()


def test_batch_is_fully_cached_before_reuse(spark, feeds, resumable, monkeypatch):
    was_cached = []

    def spy_first_arrivals(batch_df, *args):
        was_cached.append(is_fully_cached(batch_df))
        return first_arrivals(batch_df, *args)

    monkeypatch.setattr(purchase_intake, "first_arrivals", spy_first_arrivals)
    feeds.add(PURCHASES, EDGE_CASE_PURCHASES)
    purchase_dedup(spark, feeds.path, resumable)
    delete_last_commit(Path(resumable.work_dir, "purchase_dedup"))
    assert_matches_sql(
        purchase_dedup(spark, feeds.path, resumable), "purchase_dedup", feeds.path
    )
    assert was_cached == [True, True, True]


def test_only_duplicate_ids_add_a_count_row_to_the_batch(
    spark, feeds, resumable, monkeypatch
):
    batch_sizes = []

    def spy_first_arrivals(batch_df, *args):
        batch_sizes.append(batch_df.count())
        return first_arrivals(batch_df, *args)

    monkeypatch.setattr(purchase_intake, "first_arrivals", spy_first_arrivals)
    first_batch = [
        (key, at(), "a", 1, 0) for key in ("p", "", "twice", "twice", None, None)
    ]
    feeds.add(PURCHASES, first_batch)
    purchase_dedup(spark, feeds.path, resumable)
    second_batch = [(key, None, None, None, 1) for key in ("p", "twice", "new", None)]
    feeds.add(PURCHASES, second_batch)
    assert rows(purchase_dedup(spark, feeds.path, resumable)) == multiset(
        *[(key, at(), "a", 1, 0) for key in ("p", "", "twice", None, None)],
        *[(key, None, None, None, 1) for key in ("new", None)],
    )
    assert batch_sizes == [len(first_batch) + 1, len(second_batch) + 2]


@pytest.mark.parametrize("has_target", [False, True])
def test_watermark_requires_no_extra_scan(spark, feeds, folder, has_target):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_read(item):
        read_count.add(1)
        return item

    class ReadCountingSource(InMemorySource):
        is_recording = False

        def stream(self, spark, feed):
            return super().stream(spark, feed).withColumn("item", count_read("item"))

    target = BatchLog(folder) if has_target else None
    options = RunOptions(
        sources={"purchases": ReadCountingSource(EDGE_CASE_PURCHASES)}, target=target
    )
    assert rows(purchase_dedup_bounded(spark, feeds.path, options)) == multiset(
        *[(None, None, None, None, 0), (None, at(), "a", 1, 0)] * 2,
        ("", at(), "", 0, 0),
        ("p", at(hours=-1), "a", 1, 0),
        ("timeless", at(), "a", 1, 0),
    )
    assert read_count.value == 2 * len(EDGE_CASE_PURCHASES)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_dropped_duplicates_and_null_id_rows_advance_watermark(
    spark, feeds, broadcast_bytes
):
    # "p" is emitted again only because the previous batch advanced the watermark past it.
    expected = [
        ("p", at(), "a", 1, 0),
        ("p", at(days=2), "a", 1, 1),
        ("p", at(days=4), "a", 1, 3),
        (None, at(days=6), "a", 1, 4),
        ("p", at(days=6), "a", 1, 5),
        ("timeless", None, "a", 1, 6),
        ("late", at(days=-9), "a", 1, 7),
        ("late", at(days=-9), "a", 1, 8),
        (None, at(days=8), "a", 1, 8),
        ("p", at(), "a", 1, 9),
    ]
    duplicates = [
        ("p", at(days=2), "a", 1, 0),
        ("p", at(days=4), "a", 1, 2),
        ("p", at(), "a", 1, 8),
    ]
    feeds.add(PURCHASES, expected + duplicates)
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        assert rows(purchase_dedup_bounded(spark, feeds.path)) == multiset(*expected)


def test_watermark_advances_when_target_skips_batch(spark, feeds, resumable, folder):
    target = DeduplicatingSink(BatchLog(folder / "rows"), folder / "receipts")
    purchases = [
        ("p", at(), "a", 1, 0),
        ("q", at(days=2), "a", 1, 0),
        ("p", at(), "a", 1, 1),
    ]
    target.write(spark.createDataFrame(purchases[:2], PURCHASES.schema), 0)
    feeds.add(PURCHASES, [*purchases, ("q", at(days=2), "a", 1, 1)])
    deduped_df = purchase_dedup_bounded(
        spark, feeds.path, replace(resumable, target=target)
    )
    assert rows(deduped_df) == multiset(*purchases)


def test_state_timestamps_have_min_max_stats_for_data_skipping(spark, feeds, resumable):
    feeds.add(PURCHASES, [(str(n), at(minutes=n), "a", 1, n % 2) for n in range(100)])
    purchase_dedup_bounded(spark, feeds.path, resumable)
    state_dir = Path(resumable.work_dir, "purchase_dedup_bounded", "remembered")
    footers = map(pq.read_metadata, state_dir.glob("*/*.parquet"))
    time_columns = [
        footer.row_group(n).column(1)
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert time_columns and all(
        column.is_stats_set and column.statistics.has_min_max for column in time_columns
    )
