"""Watermarked counts of ``<time>,<color>`` lines in short event-time windows.

The watermark trails the maximum event time of earlier input batches. A window closes once
the watermark reaches its end: its counts are appended, its state is evicted, and any late
lines for it are dropped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from tidemill.functions.time import MINUTE, SECOND, format_duration
from tidemill.operators.parsing import parse_timed_lines, parse_timed_events
from tidemill.operators.windows import window_bounds
from tidemill.sinks.folders import OutcomePartitionedSink
from tidemill.sources.feeds import TIMED_LINES
from tidemill.streaming.feeding import FixedIntervalPacing, LockstepPacing
from tidemill.streaming.job import Job
from tidemill.streaming.options import RUN_ONCE, RunOptions
from tidemill.streaming.settings import LateDataPolicy

WINDOW_DURATION = 2 * SECOND
WATERMARK_DELAY = 2 * SECOND


def _count_by_window(lines: DataFrame, width: timedelta, delay: timedelta) -> DataFrame:
    return (
        parse_timed_events(lines)
        .withWatermark("created", format_duration(delay))
        .groupBy(window("created", format_duration(width)), "color")
        .agg(count("*").alias("line_count"))
    )


def count_colors(
    lines: DataFrame,
    width: timedelta = WINDOW_DURATION,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Count valid lines per window and color, using ``delay`` as the watermark delay."""
    return _count_by_window(lines, width, delay).select(
        *window_bounds(), "color", "line_count"
    )


def timed_lines_parse(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Parse ``<time>,<color>`` lines into events and quarantine malformed lines with a reason.

    Returns every line with its status. The raw text of malformed lines is stored in
    ``events/outcome=rejected``.
    """
    job = Job(spark, "timed_lines_parse", data_dir, options)
    columns = ["line_id", "created", "color", "status"]
    sink = OutcomePartitionedSink(
        job.folder / "events",
        accept=col("status") == "ok",
        accepted=columns,
        rejected=["line_id", "line", "status"],
    )
    job.run(
        parse_timed_lines(job.inputs.numbered(TIMED_LINES).stream(TIMED_LINES)), sink
    )
    return sink.read().select(*columns)


def color_window_counts(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    width: timedelta = WINDOW_DURATION,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Append the color counts of each 2-second window once it closes, and drop late lines."""
    job = Job(spark, "color_window_counts", data_dir, options)
    counts = count_colors(job.inputs.deliveries(TIMED_LINES, "line"), width, delay)
    return job.append(counts, LateDataPolicy.STRICT)


def color_counts_grace_delivery(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Count colors per window, with a grace period of one input batch for late lines.

    Expired windows are closed at the end of a run, so they get no grace period in the next run.
    """
    job = Job(spark, "color_counts_grace_delivery", data_dir, options)
    return job.append(
        count_colors(job.inputs.deliveries(TIMED_LINES, "line")), LateDataPolicy.GRACE
    )


def color_counts_restart(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE, *, runs: int = 2
) -> DataFrame:
    """Count colors per window across restarts, recording which input batch closed each window.

    The query is stopped between its ``runs``; open windows and the watermark are restored from
    the checkpoint.
    """
    job = Job(spark, "color_counts_restart", data_dir, options)

    def add_closing_batch_no(closed_windows: DataFrame, batch_id: int) -> DataFrame:
        # The watermark advances at the end of a batch, so windows are emitted one batch later.
        return job.with_delivery(closed_windows, batch_id - 1).select(
            "window_start",
            "color",
            "line_count",
            col("batch_no").alias("closing_batch_no"),
        )

    counts = count_colors(job.inputs.deliveries(TIMED_LINES, "line"))
    return job.append_batches(
        counts,
        add_closing_batch_no,
        late_rule=LateDataPolicy.STRICT,
        feeding=LockstepPacing(runs),
    )


def color_count_early_updates(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Log the counts updated by each input batch, without waiting for their windows to close.

    A dashboard can show them immediately. The last update of a closed window is its final count.
    """
    job = Job(spark, "color_count_early_updates", data_dir, options)
    counts = count_colors(job.inputs.deliveries(TIMED_LINES, "line"))
    return job.append_batches(
        counts, job.with_delivery, "update", LateDataPolicy.STRICT
    )


def color_open_windows(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Run the watermarked color count and return the counts of windows still open at the end.

    The counts are read from the query's state store. They are needed when decommissioning the
    job, because no further input will advance the watermark and close their windows.
    """
    job = Job(spark, "color_open_windows", data_dir, options)
    closed_windows = job.append(
        count_colors(job.inputs.deliveries(TIMED_LINES, "line")), LateDataPolicy.STRICT
    )
    if not job.has_had_input:
        return closed_windows
    state = spark.read.format("statestore").load(job.checkpoint().path)
    return state.select("key.window.*", "key.color", "value.count").toDF(
        *closed_windows.columns
    )


def color_minute_rollup(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Roll up closed 2-second windows into per-minute totals and peaks in one streaming query."""
    job = Job(spark, "color_minute_rollup", data_dir, options)
    minute_counts = (
        _count_by_window(
            job.inputs.deliveries(TIMED_LINES, "line"), WINDOW_DURATION, WATERMARK_DELAY
        )
        .groupBy(window("window", format_duration(MINUTE)).alias("minute"), "color")
        .agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("active_windows"),
            F.max("line_count").alias("peak_count"),
        )
    )
    flattened = minute_counts.select(
        col("minute.start").alias("minute_start"), *minute_counts.columns[1:]
    )
    return job.append(flattened, LateDataPolicy.STRICT_CHAINED)


def live_clock_color_counts(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    pace_seconds: float = 0.4,
) -> DataFrame:
    """Count colors per window with a 2-second processing-time trigger.

    A replay simulates a live producer, sending an input batch every ``pace_seconds`` without
    waiting for the query. Lines that happen to share a micro-batch cannot make each other late,
    so the counts are nondeterministic, but never below those of ``color_window_counts``.
    """
    job = Job(spark, "live_clock_color_counts", data_dir, options)
    counts = count_colors(job.inputs.deliveries(TIMED_LINES, "line"))
    return job.append(counts, LateDataPolicy.STRICT, FixedIntervalPacing(pace_seconds))
