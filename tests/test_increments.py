"""Incremental jobs: micro-batch cost scales with new input, and state and files stay bounded."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pytest

from tests.awkward_feeds import write_awkward_feeds
from tests.support import assert_matches_sql, at, multiset, delete_last_commit, rows
from tidemill.plans.band_tables import band_change_history
from tidemill.plans.item_activity import item_running_state
from tidemill.plans.purchase_intake import (
    purchase_dedup_bounded,
    purchase_table_compaction,
)
from tidemill.plans.text_counts import line_count
from tidemill.sinks.days import DailyAppendTable
from tidemill.sinks.ledger import CommitLog
from tidemill.sinks.tables import BatchLog, SnapshotTable
from tidemill.sources import files
from tidemill.sources.feeds import BAND_LINES, PURCHASES, TEXT_LINES
from tidemill.storage import Location


@pytest.fixture
def opened(monkeypatch) -> list[str]:
    """Record the names of commit log files in the order they are read."""
    file_names = []
    original_read_text = Location.read_text

    def read_text_spy(file: Location) -> str:
        file_names.append(file.name)
        return original_read_text(file)

    monkeypatch.setattr(Location, "read_text", read_text_spy)
    return file_names


def test_in_order_input_does_not_reread_earlier_batches(
    spark, feeds, resumable, monkeypatch, opened
):
    for n in range(8):
        lines = [{"id": 1, "name": str(n // 2)}, {"id": n, "name": "x"}]
        feeds.deliver(BAND_LINES, n, [(at(minutes=n // 2), line) for line in lines])
    monkeypatch.setattr(BatchLog, "read_before", None)
    history_df = band_change_history(
        spark, feeds.path, replace(resumable, files_per_batch=1)
    )
    assert_matches_sql(history_df, "band_change_history", feeds.path)
    assert opened.count("2.json") == opened.count("5.json") > 0


def test_table_read_opens_only_retried_and_latest_commits(
    spark, folder, monkeypatch, opened
):
    table = BatchLog(folder)
    for batch_id in range(12):
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(TypeError):
                patch.setattr(CommitLog, "save", None)
                table.write(spark.range(100, 101), batch_id)
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)

    opened.clear()
    assert rows(BatchLog(folder).read()) == rows(spark.range(12))
    assert opened == ["1.json", "11.json"]


def test_unchanged_profiles_are_not_rewritten(spark, feeds, resumable):
    feeds.add(PURCHASES, [(None, at(), str(n), 1, 0) for n in range(50)])
    feeds.add(PURCHASES, [(None, at(), "7", 1, 1)])
    item_running_state(spark, feeds.path, resumable)
    written_df = spark.read.parquet(
        f"{resumable.work_dir}/item_running_state/profiles/batch1-*"
    )
    assert written_df.count() == 1


def test_backlog_is_split_into_micro_batches(
    spark, feeds, resumable, folder, monkeypatch
):
    monkeypatch.setattr(files, "_BATCH_BYTES_PER_CORE", 20)
    for _ in range(3):
        feeds.drop_file(TEXT_LINES, ["x" * 100])
    counts_df = line_count(
        spark, feeds.path, replace(resumable, target=BatchLog(folder))
    )
    assert rows(counts_df) == multiset((1,), (2,), (3,))


def test_deduplicates_within_retention_and_evicts_expired_ids(spark, feeds, resumable):
    write_awkward_feeds(feeds)
    purchase_dedup_bounded(spark, feeds.path, resumable)
    delete_last_commit(Path(resumable.work_dir, "purchase_dedup_bounded"))
    boundary_rows = [("edge", at(days=50), "a", 1), ("kept", at(days=51), "a", 1)]
    feeds.add(
        PURCHASES, [(*row, batch_no) for row in boundary_rows for batch_no in (90, 91)]
    )

    purchases = (
        spark.read.parquet(f"{feeds.path}/purchases.parquet").sort("batch_no").collect()
    )
    expected, seen_ids, event_times = [], {}, []
    for _, batch in groupby(purchases, lambda row: row.batch_no):
        for row in sorted(
            batch, key=lambda row: [(value is None, value) for value in row]
        ):
            event_times += filter(None, [row.purchased_at])
            if row.purchase_id is None or row.purchase_id not in seen_ids:
                expected.append(tuple(row))
                seen_ids[row.purchase_id] = row.purchased_at
        watermark = max(event_times) - timedelta(days=1)
        seen_ids = {
            key: time for key, time in seen_ids.items() if time and time > watermark
        }

    assert rows(purchase_dedup_bounded(spark, feeds.path, resumable)) == multiset(
        *expected
    )
    state = SnapshotTable(
        Location(spark, resumable.work_dir) / "purchase_dedup_bounded/remembered"
    )
    assert rows(state.read()) == multiset(("kept", at(days=51)))


def test_compaction_preserves_rows_and_stream_can_resume(spark, feeds, resumable):
    write_awkward_feeds(feeds)
    purchase_table_compaction(spark, feeds.path, resumable)
    delete_last_commit(Path(resumable.work_dir, "purchase_table_compaction"))
    feeds.add(PURCHASES, [("p", None, "a", 1, 90)])
    partitions_df = purchase_table_compaction(spark, feeds.path, resumable)

    source_df = spark.read.parquet(f"{feeds.path}/purchases.parquet")
    table_dir = (
        Location(spark, resumable.work_dir) / "purchase_table_compaction" / "purchases"
    )
    assert rows(
        DailyAppendTable(table_dir, "purchase_day").read().drop("purchase_day")
    ) == rows(source_df)
    counts = multiset(
        *(row.purchased_at and row.purchased_at.date() for row in source_df.collect())
    )
    stats_df = partitions_df.selectExpr(
        "purchase_day", "row_count", "file_count", "byte_count > 0"
    )
    assert rows(stats_df) == multiset(
        *((day, count, 1, True) for day, count in counts.items())
    )


def test_compaction_meets_target_file_size_and_skips_compact_partitions(
    spark, folder, monkeypatch
):
    table = DailyAppendTable(folder, "day")
    day_expr = "if(id = 0, date '2024-03-01', date '2024-03-02') AS day"
    df = spark.range(20_000).selectExpr(day_expr, "xxhash64(id) AS n")
    for batch_id in range(8):
        table.write(df.where(f"pmod(n, 8) = {batch_id}"), batch_id)
    before = table.files()

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(CommitLog, "save", None)
        DailyAppendTable(folder, "day").compact(70_000)
    assert DailyAppendTable(folder, "day").files() == before

    DailyAppendTable(folder, "day").compact(70_000)
    table.write(df.limit(0), 8)
    after = table.files()
    assert after["2024-03-01"] == before["2024-03-01"]
    assert (
        after["2024-03-02"].file_count <= 1 + after["2024-03-02"].byte_count // 70_000
    )
    assert rows(table.read()) == rows(df)
