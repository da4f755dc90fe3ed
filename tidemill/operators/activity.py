"""Per-key activity over time: sessions, inactivity gaps, spikes, streaks and daily series.

The window operators take input pre-aggregated to one row per key and time period, so a window
partition grows with the length of the history rather than with the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tidemill.functions.time import period_number


def activity_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    aggregations: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``first_at``, ``last_at`` and ``aggregations`` per key and period of length ``gap``.

    Inactivity longer than ``gap`` cannot fall within a single span, so all such gaps are preserved.
    """
    spans = events.groupBy(*keys, period_number(time_col, gap).alias("_period")).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        *aggregations,
    )
    return spans.drop("_period")


def merge_spans_into_sessions(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    aggregations: Sequence[Column],
) -> DataFrame:
    """Merge spans at most ``gap`` apart. A session ends ``gap`` after its last event."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    is_new_session = col("first_at") > lag("last_at").over(window) + gap
    return (
        spans.withColumn("_follows_pause", is_new_session)
        .withColumn("_session", count_if("_follows_pause").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_at").alias("session_start"),
            (F.max("last_at") + gap).alias("session_end"),
            *aggregations,
        )
        .drop("_session")
    )


def find_inactivity_gaps(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Return ``(*keys, last_at, next_at)`` for each period of inactivity longer than ``gap``.

    The open-ended gap after each key's latest event is always included, with a null ``next_at``.
    """
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    gap_bounds = spans.select(
        *keys,
        F.max("last_at").over(window).alias("last_at"),
        lead("first_at").over(window).alias("next_at"),
    )
    return gap_bounds.where(
        col("next_at").isNull() | (col("next_at") > col("last_at") + gap)
    )


def preceding_sum(
    value_col: str, key: str, time_col: str, length: timedelta, num_periods: int
) -> Column:
    """Sum ``value_col`` per key over the ``num_periods`` periods before this row's; 0 if none."""
    window = (
        Window.partitionBy(key)
        .orderBy(period_number(time_col, length))
        .rangeBetween(-num_periods, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))


def aggregate_streaks(
    df: DataFrame,
    key: str,
    time_col: str,
    step: timedelta,
    aggregations: Sequence[Column],
) -> DataFrame:
    """Aggregate each run of consecutive rows spaced ``step`` apart, per key (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(time_col))
    with_streak_id = df.withColumn(
        "_streak", period_number(time_col, step) - row_number
    )
    return with_streak_id.groupBy(key, "_streak").agg(*aggregations).drop("_streak")


def fill_missing_days(
    df: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add a row with ``value_col`` set to 0 for each missing date within a key's date range."""
    next_date = lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    intervals = df.withColumn("_days", coalesce(datediff(next_date, date_col), lit(1)))
    day_offset = explode(sequence(lit(0), col("_days") - 1))
    return intervals.withColumn("_ahead", day_offset).select(
        key,
        date_add(date_col, "_ahead").alias(date_col),
        when(col("_ahead") == 0, col(value_col)).otherwise(0).alias(value_col),
    )
