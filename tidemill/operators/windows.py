"""Event-time windows, aligned to the epoch and with an exclusive end.

A sliding window is built from *panes*: tumbling windows as long as the slide. Rows are
pre-aggregated into panes, so overlapping windows replicate small partial aggregates, not raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
    window,
)

from tidemill.functions.time import format_duration, period_number, period_start


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct column into ``window_start`` and ``window_end``."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def aggregate_windows(
    df: DataFrame,
    time_col: str,
    duration: timedelta,
    aggs: Sequence[Column],
    keys: Sequence[str] = (),
    slide: timedelta | None = None,
    offset: timedelta = timedelta(0),
) -> DataFrame:
    """Aggregate by window and key. Rows with a null timestamp are dropped.

    Windows are tumbling unless ``slide`` is given, and are shifted from the epoch by ``offset``.
    On a stream with a watermark on ``time_col``, closed windows can be emitted in append mode and
    evicted from state.
    """
    intervals = (
        format_duration(interval) for interval in (duration, slide or duration, offset)
    )
    grouped = df.groupBy(window(time_col, *intervals), *keys).agg(*aggs)
    return grouped.select(*window_bounds(), *grouped.columns[1:])


def _panes_per_window(duration: timedelta, slide: timedelta) -> int:
    if duration < slide or duration % slide:
        raise ValueError("the width of a window must be a multiple of its slide")
    return duration // slide


def _window_bounds_from_index(
    index: Column, duration: timedelta, slide: timedelta
) -> list[Column]:
    start = period_start(index, slide)
    end = period_start(index + _panes_per_window(duration, slide), slide)
    return [start.alias("window_start"), end.alias("window_end")]


def merge_panes_into_windows(
    panes: DataFrame,
    duration: timedelta,
    slide: timedelta,
    aggs: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Merge panes into sliding windows by applying ``aggs`` to the pane columns."""
    pane_index = period_number("window_start", slide)
    window_indices = sequence(
        pane_index - (_panes_per_window(duration, slide) - 1), pane_index
    )
    merged = (
        panes.withColumn("_window", explode(window_indices))
        .groupBy("_window", *keys)
        .agg(*aggs)
    )
    return merged.select(
        *_window_bounds_from_index(col("_window"), duration, slide), *merged.columns[1:]
    )


def compute_sliding_sum(
    panes: DataFrame,
    duration: timedelta,
    slide: timedelta,
    value_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Sum the integer column ``value_col`` of ``panes`` over sliding windows, per key.

    Each pane produces two deltas: one when it enters the window and one when it leaves. A running
    sum of the deltas yields every window, at a cost independent of the overlap. A key has at most
    two deltas per slide, regardless of its row count.
    """
    pane_index = period_number("window_start", slide)
    first_window_index = pane_index - (_panes_per_window(duration, slide) - 1)
    deltas = array(
        struct(first_window_index.alias("_from"), lit(1).alias("_sign")),
        struct((pane_index + 1).alias("_from"), lit(-1).alias("_sign")),
    )
    sign, value = col("_sign"), col(value_col)
    key_window = Window.partitionBy(*keys).orderBy("_from")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    non_null_count = F.sum(when(value.isNotNull(), sign)).over(running_window)
    window_ranges = panes.select(*keys, value_col, inline(deltas)).select(
        *keys,
        "_from",
        lead("_from").over(key_window).alias("_until"),
        F.sum(sign).over(running_window).alias("_panes_inside"),
        when(non_null_count > 0, F.sum(sign * value).over(running_window)).alias(
            value_col
        ),
    )
    return (
        window_ranges.where((col("_panes_inside") > 0) & (col("_until") > col("_from")))
        .withColumn("_window", explode(sequence("_from", col("_until") - 1)))
        .select(
            *_window_bounds_from_index(col("_window"), duration, slide),
            *keys,
            value_col,
        )
    )
