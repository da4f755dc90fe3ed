"""Jobs that measure the arrival delay of timestamped lines and the effect of watermarking."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from tidemill.functions.time import SECOND, floor_time, millis_between
from tidemill.operators.joins import lookup_join
from tidemill.operators.parsing import parse_timed_lines, parse_timed_events
from tidemill.operators.windows import aggregate_windows
from tidemill.plans.color_counts import WATERMARK_DELAY, WINDOW_DURATION
from tidemill.sinks.tables import BatchLog
from tidemill.sources.feeds import TIMED_LINES
from tidemill.storage import materialize
from tidemill.streaming.clock import EventClock, is_window_closed
from tidemill.streaming.inputs import Inputs
from tidemill.streaming.job import Job
from tidemill.streaming.options import RUN_ONCE, RunOptions

# A quantile's rank error is at most the number of lines divided by this value.
_QUANTILE_ACCURACY = 2000


def _delay_ms() -> Column:
    return millis_between("created", "received_at")


def _window_end(width: timedelta) -> Column:
    return floor_time(col("created") + width, width)


def arrival_interval_counts(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    interval: timedelta = 2 * SECOND,
) -> DataFrame:
    """Publish total lines, valid lines and maximum delay per 2-second arrival-time window."""
    job = Job(spark, "arrival_interval_counts", data_dir, options, compact_state=True)
    aggs = [
        count("*").alias("line_count"),
        count("created").alias("valid_lines"),
        F.max(_delay_ms()).alias("max_delay_ms"),
    ]
    lines = parse_timed_lines(job.inputs.stream(TIMED_LINES))
    stats = aggregate_windows(lines, "received_at", interval, aggs)
    return job.publish(
        stats.withColumnRenamed("window_start", "interval_start").drop("window_end")
    )


def arrival_delay_quantiles(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Estimate arrival delay quantiles per color, to help choose a watermark delay."""
    events = parse_timed_events(Inputs(spark, data_dir, options).table(TIMED_LINES))
    probabilities = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    quantiles = percentile_approx(
        _delay_ms(), list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return events.groupBy("color").agg(
        count("*").alias("line_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        F.max(_delay_ms()).alias("max_delay_ms"),
    )


def late_lines_audit(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    width: timedelta = WINDOW_DURATION,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Append the lines dropped by the watermarked color count, along with their lateness.

    Spark only reports how many rows it drops. This job applies the same rule, which requires
    storing one value per input batch: the maximum event time so far.
    """
    job = Job(spark, "late_lines_audit", data_dir, options)
    late_lines = job.target(BatchLog, "late_lines")
    clock = EventClock(job.folder / "clock", delay)

    def write_late_lines(events: DataFrame, batch_id: int) -> None:
        watermark = clock.watermark_before(batch_id)
        dropped = events.where(is_window_closed(_window_end(width), watermark))
        late_ms = millis_between("created", watermark).alias("late_ms")
        columns = [
            "line_id",
            "batch_no",
            "created",
            "color",
            watermark.alias("watermark"),
            late_ms,
        ]
        late_lines.write(
            job.with_delivery(dropped, batch_id).select(*columns), batch_id
        )
        clock.advance(batch_id, events, "created")

    job.run(
        parse_timed_events(job.inputs.deliveries(TIMED_LINES, "line_id", "line")),
        write_late_lines,
    )
    return late_lines.read()


def _count_windows_with_clocks(
    lines: DataFrame, width: timedelta, *keys: str
) -> DataFrame:
    """Count recorded ``lines`` per input batch, window and key, and add two event-time columns.

    ``latest_before`` is the maximum event time of earlier input batches, and ``latest_of_all``
    is the maximum across the whole dataset.
    """
    window_counts = materialize(
        parse_timed_events(lines)
        .groupBy("batch_no", _window_end(width).alias("window_end"), *keys)
        .agg(count("*").alias("lines"), F.max("created").alias("latest"))
    )
    # This unpartitioned window sorts only one row per input batch.
    batch_window = Window.orderBy("batch_no")
    preceding_frame = batch_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = batch_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_time = F.max(F.max("latest"))
    batch_event_times = window_counts.groupBy("batch_no").agg(
        max_time.over(preceding_frame).alias("latest_before"),
        max_time.over(full_frame).alias("latest_of_all"),
    )
    return lookup_join(window_counts, batch_event_times, ["batch_no"])


def _is_closed_by(max_time_col: str, delay: timedelta) -> Column:
    return is_window_closed(col("window_end"), col(max_time_col) - delay)


def _count_lines_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("lines"))))


def watermark_delay_tradeoff(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    delay_seconds: Sequence[int] = (0, 2, 10, 60, 300),
    width: timedelta = WINDOW_DURATION,
) -> DataFrame:
    """Count the recorded lines that each watermark delay would drop, emit or leave pending.

    The lines are read once and counted per input batch and window; all delays reuse those counts.
    """
    lines = Inputs(spark, data_dir, options).numbered(TIMED_LINES).table(TIMED_LINES)

    def count_outcomes(seconds: int) -> Column:
        is_dropped = _is_closed_by("latest_before", seconds * SECOND)
        is_closed = _is_closed_by("latest_of_all", seconds * SECOND)
        return struct(
            lit(seconds).alias("delay_seconds"),
            _count_lines_where(is_dropped).alias("dropped_lines"),
            _count_lines_where(~is_dropped & is_closed).alias("emitted_lines"),
            _count_lines_where(~is_dropped & ~is_closed).alias("pending_lines"),
        )

    outcomes = array(*map(count_outcomes, delay_seconds)).alias("outcomes")
    return (
        _count_windows_with_clocks(lines, width)
        .agg(outcomes)
        .select(inline("outcomes"))
    )


def color_count_corrections(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    width: timedelta = WINDOW_DURATION,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Recompute the count for each window and color where the watermark dropped late lines.

    Upserting these rows into the streaming output makes its counts exact.
    """
    lines = Inputs(spark, data_dir, options).numbered(TIMED_LINES).table(TIMED_LINES)
    is_dropped = _is_closed_by("latest_before", delay)
    return (
        _count_windows_with_clocks(lines, width, "color")
        .groupBy((col("window_end") - width).alias("window_start"), "color")
        .agg(
            _count_lines_where(~is_dropped).alias("streamed_count"),
            F.sum("lines").alias("corrected_count"),
        )
        .where(col("streamed_count") < col("corrected_count"))
    )
