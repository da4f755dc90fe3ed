"""Tests for live runs with processing-time triggers and for stream monitoring jobs."""

from __future__ import annotations

import logging
from dataclasses import replace

from tests.support import at, multiset, connect_duckdb, rows
from tidemill import RunOptions
from tidemill.plans.color_counts import color_window_counts, live_clock_color_counts
from tidemill.plans.monitoring import (
    live_throughput_monitor,
    stream_progress_log,
    topic_consumer_lag,
)
from tidemill.plans.sql import build_equivalent_sql
from tidemill.sinks.tables import BatchLog
from tidemill.sources.feeds import CONSUMER_LOG, TIMED_LINES, TOPIC_POLLS


def test_live_run_ingests_new_files_and_logs_progress(
    spark, feeds, resumable, folder, caplog
):
    class InputInjectingTable(BatchLog):
        def write(self, batch, batch_id):
            super().write(batch, batch_id)
            if batch_id == 0:
                feeds.drop_file(TIMED_LINES, ["3000,red", "9000,blue"])

    feeds.drop_file(TIMED_LINES, ["2000,red"])
    live_options = replace(
        resumable,
        live=True,
        interval_seconds=0.2,
        time_limit_seconds=15,
        target=InputInjectingTable(folder),
    )
    with caplog.at_level(logging.INFO, "tidemill"):
        closed_windows_df = color_window_counts(spark, feeds.path, live_options)
    assert rows(closed_windows_df.select("color", "line_count")) == multiset(("red", 2))
    assert "watermark=" in caplog.text
    assert not spark.streams.active


def test_live_counts_drop_no_more_records_than_batch_replay(spark, recordings):
    data_dir = recordings / "sf0.001"
    baseline = connect_duckdb(data_dir).sql(
        "SELECT window_start::TIMESTAMP, color, line_count "
        f"FROM ({build_equivalent_sql('color_window_counts')})"
    )
    result = live_clock_color_counts(spark, str(data_dir)).collect()
    counts = {(row.window_start, row.color): row.line_count for row in result}
    assert len(counts) == len(result)
    assert all(
        counts[start, color] >= count for start, color, count in baseline.fetchall()
    )
    assert sum(counts.values()) <= len(connect_duckdb(data_dir).table("timed_lines"))


def test_monitor_polls_both_streams_and_flags_trigger_overruns(spark, recordings):
    options = RunOptions(interval_seconds=0.001)
    polls = live_throughput_monitor(
        spark, str(recordings / "sf0.001"), options
    ).collect()
    assert len({(poll.poll_no, poll.stream) for poll in polls}) == len(polls)
    assert all(poll.is_behind and poll.state_bytes > 0 for poll in polls)

    [(day_count,)] = (
        connect_duckdb(recordings / "sf0.001")
        .sql("SELECT count(DISTINCT purchased_at::DATE) FROM purchases")
        .fetchall()
    )
    final_state_rows = {poll.stream: poll.state_rows for poll in sorted(polls)}
    assert (
        final_state_rows["daily_totals"]
        == day_count
        < final_state_rows["item_hourly_totals"]
    )


def test_watermark_at_epoch_is_reported(spark, feeds):
    for batch_no in (0, 1):
        feeds.deliver(TIMED_LINES, batch_no, ["2000,a"])
    progress_df = stream_progress_log(spark, feeds.path)
    watermarks_df = progress_df.selectExpr("batch_no", "unix_millis(watermark)")
    assert rows(watermarks_df) == multiset((0, None), (1, 0))


def test_stopped_consumer_accumulates_lag_and_resumes_from_last_offset(spark, feeds):
    feeds.add(TOPIC_POLLS, [("t", 0, n, at(), n // 10) for n in range(60)])
    feeds.add(TOPIC_POLLS, [("t", 1, 5_000_000_000 + n, at(), 5) for n in range(3)])
    events = [
        (1, "start", None, None),
        *((2, "commit", 0, offset) for offset in (35, 25, None)),
    ]
    events += [(3, "stop", None, None), (5, "start", None, None), (5, "commit", 0, 62)]
    feeds.add(
        CONSUMER_LOG,
        [(n, poll, "g", "t", *rest) for n, (poll, *rest) in enumerate(events)],
    )
    lag_df = topic_consumer_lag(spark, feeds.path)
    metrics_df = lag_df.select(
        "batch_no", "partition_no", "is_running", "consumer_offset", "lag"
    )
    assert rows(metrics_df) == multiset(
        (1, 0, True, 10, 10),
        (2, 0, True, 25, 5),
        (3, 0, False, 25, 15),
        (4, 0, False, 25, 25),
        (5, 0, True, 62, 0),
        (5, 1, True, 5_000_000_000, 3),
    )


def test_lag_never_exceeds_partition_offset_range(spark, recordings):
    data_dir = recordings / "sf0.001"
    select_clause = (
        "SELECT topic, partition_no, max(record_offset) - min(record_offset) + 1"
    )
    spans = (
        connect_duckdb(data_dir)
        .sql(f"{select_clause} FROM topic_polls GROUP BY ALL")
        .fetchall()
    )
    max_lags = {(topic, partition): span for topic, partition, span in spans}
    lags = topic_consumer_lag(spark, str(data_dir)).collect()
    assert len({row[:4] for row in lags}) == len(lags)
    assert all(0 <= row.lag <= max_lags[row.topic, row.partition_no] for row in lags)
