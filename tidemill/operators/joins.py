"""Joins that tolerate heavily skewed keys.

A side is broadcast only after Spark or this module has measured it as small.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    last,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tidemill.functions.time import (
    MINUTE,
    format_duration,
    floor_divide,
    to_micros,
    period_number,
)
from tidemill.operators.skew import HotKeys, HotKeysByPeriod

# An interval join compares rows within periods that are this multiple of its time bound.
# Longer periods replicate fewer rows across period boundaries, but compare more non-matching rows.
_BOUNDS_PER_PERIOD = 8

_END_OF_TIME = "9999-01-01T00:00:00Z"

# Spark's watermark starts at 1970 and treats earlier rows as late, so shift event times forward.
_EVENT_TIME_SHIFT = timedelta(days=2000 * 365)

_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 48


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table aggregated by ``keys``.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its keys and would not be shuffled again, so
    it is rebalanced first.
    """
    return df.join(table.hint("rebalance"), list(keys), how)


def shuffle_lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run :func:`lookup_join` without broadcasting, for a table that grows with ``df``.

    Spark estimates a stored table by its compressed size, so millions of ids can fall below the
    broadcast threshold. A sort-merge join keeps them on the executors and spills when needed.
    """
    return lookup_join(df.hint("merge"), table, keys)


def broadcast_if_small(
    table: DataFrame, extra_row_bytes: Column | int = 0
) -> DataFrame:
    """Add a broadcast hint to ``table`` if its estimated size is within the threshold.

    The estimate assumes a few numeric columns plus ``extra_row_bytes`` of strings or arrays
    per row.
    """
    size_bytes = (
        table.agg(F.sum(lit(extra_row_bytes) + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return broadcast(table) if size_bytes <= _BROADCAST_BYTES else table


def _shift_timestamp(time: str, delta: timedelta) -> Column:
    return timestamp_micros(unix_micros(time) + to_micros(delta))


def join_streams_within(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    bound: timedelta,
    hot: HotKeysByPeriod = HotKeysByPeriod(),
    watermark_delay: timedelta = MINUTE,
    how: str = "inner",
) -> DataFrame:
    """Join two streams on ``key`` where their ``time_cols`` differ by at most ``bound``.

    A row is evicted from state once both streams have passed its event time by ``bound`` plus
    ``watermark_delay``. The join key includes a time period, so a row is compared only with rows
    close in time, regardless of the time range a micro-batch covers.

    An outer join emits every unmatched *replica* of a row; pass its output to
    :func:`resolve_unmatched_rows`.
    """
    left_time, right_time = (col(name) for name in time_cols)
    period = bound * _BOUNDS_PER_PERIOD
    first_period = period_number(left_time - bound, period)
    last_period = period_number(left_time + bound, period)
    next_period_replicas = when(
        last_period > first_period, hot.grid(key, last_period).right
    ).otherwise(0)
    grid = hot.grid(key, col("period"))
    delay = format_duration(watermark_delay)
    salted_left = (
        left.withColumn(time_cols[0], _shift_timestamp(time_cols[0], _EVENT_TIME_SHIFT))
        .withColumn("period", explode(sequence(first_period, last_period)))
        .transform(grid.salt_left)
        .withColumn("copies", hot.grid(key, first_period).right + next_period_replicas)
        .withWatermark(time_cols[0], delay)
        .alias("l")
    )
    salted_right = (
        right.withColumn(
            time_cols[1], _shift_timestamp(time_cols[1], _EVENT_TIME_SHIFT)
        )
        .withColumn("period", period_number(right_time, period))
        .transform(grid.salt_right)
        .withWatermark(time_cols[1], delay)
        .alias("r")
    )
    join_keys = (key, "period", *HotKeys.CELL)
    key_conditions = [col(f"l.{name}") == col(f"r.{name}") for name in join_keys]
    is_within_bound = right_time.between(left_time - bound, left_time + bound)
    shared_cols = [key] if how == "inner" else [key, "copies"]
    joined = salted_left.join(
        salted_right, [*key_conditions, is_within_bound], how
    ).select(
        *(coalesce(f"l.{name}", f"r.{name}").alias(name) for name in shared_cols),
        *(name for name in (*left.columns, *right.columns) if name != key),
    )
    return joined.withColumns(
        {name: _shift_timestamp(name, -_EVENT_TIME_SHIFT) for name in time_cols}
    )


def resolve_unmatched_rows(
    joined: DataFrame, key: str, time_cols: tuple[str, str]
) -> DataFrame:
    """Collapse unmatched replicas in one micro-batch of an outer :func:`join_streams_within`.

    The join's input rows must be distinct. All replicas of a row expire in the same micro-batch,
    and the row is unmatched if and only if all of them are. The batch is read twice, so it
    should be cached.
    """
    is_matched = col(time_cols[0]).isNotNull() & col(time_cols[1]).isNotNull()
    replica_counts = joined.where(~is_matched).groupBy(*joined.columns).count()
    unmatched = replica_counts.where(col("count") == col("copies")).drop("count")
    return (
        joined.where(is_matched)
        .unionByName(unmatched)
        .where(col(key).isNotNull())
        .drop("copies")
    )


def with_watermark_sentinel(
    stream: DataFrame, time: str, flush_signal: DataFrame
) -> DataFrame:
    """Add a far-future sentinel row with a null key for each row of ``flush_signal``.

    The sentinel advances the watermark past all events, flushing any rows still held in state.
    """
    sentinel = flush_signal.select(lit(_END_OF_TIME).cast("timestamp").alias(time))
    return stream.unionByName(sentinel, allowMissingColumns=True)


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    tiebreak_col: str,
    forward: bool = False,
    bucket: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Join each row to the latest version of its key as of the row's ``time``.

    With ``forward``, use the first version at or after that time. Among versions with the same
    timestamp, the one with the highest ``tiebreak_col`` is used.

    Rows and versions are unioned and sorted into one timeline to avoid a range join. Each key's
    timeline is split into time buckets that are sorted in parallel; only one row per bucket is
    carried across bucket boundaries.
    """
    value_cols = [name for name in versions.columns if name not in (key, time)]
    sort_key = unix_micros(time) * (-1 if forward else 1)
    timeline = (
        versions.where(col(key).isNotNull())
        .select(
            key,
            time,
            col(tiebreak_col).alias("_order"),
            struct(*value_cols).alias("_version"),
        )
        .unionByName(df, allowMissingColumns=True)
        .withColumns(
            {
                "_position": sort_key,
                "_bucket": floor_divide(sort_key, to_micros(bucket)),
            }
        )
    )
    is_version = col("_version").isNotNull()
    latest_version = last("_version", ignorenulls=True)

    last_in_bucket = max_by("_version", when(is_version, struct("_position", "_order")))
    earlier_buckets_window = (
        Window.partitionBy(key)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_versions = (
        timeline.groupBy(key, "_bucket")
        .agg(last_in_bucket.alias("_version"))
        .select(
            key,
            "_bucket",
            latest_version.over(earlier_buckets_window).alias("_carried"),
        )
    )
    bucket_window = (
        Window.partitionBy(key, "_bucket")
        .orderBy("_position", ~is_version, "_order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("_found", latest_version.over(bucket_window))
        .where(~is_version)
        .join(carried_versions, [key, "_bucket"], "left")
        .withColumn("_found", coalesce("_found", "_carried"))
        .select(*df.columns, "_found.*")
    )
