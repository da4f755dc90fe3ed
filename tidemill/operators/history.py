"""Build SCD Type 2 version history from a feed of possibly repeated updates per key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tidemill.functions.time import MINUTE, period_number


def build_version_history(
    updates: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    value_cols: Sequence[str],
    bucket: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Return one row per change in ``value_cols`` for each key.

    Each row has ``version_no``, ``valid_from`` and ``valid_to``. Changes are first detected
    within time buckets, so that sorting a hot key is spread across tasks. Bucket boundaries are
    then reconciled using one summary row per bucket.
    """
    bucketed = updates.select(
        key,
        period_number(time_col, bucket).alias("bucket"),
        col(time_col).alias("valid_from"),
        col(tiebreak_col).alias("tiebreak"),
        struct(*value_cols).alias("state"),
    )
    bucket_window = Window.partitionBy(key, "bucket").orderBy("valid_from", "tiebreak")
    changes = (
        bucketed.withColumn(
            "repeats", lag("state").over(bucket_window).eqNullSafe(col("state"))
        )
        .where(~col("repeats"))
        .withColumn("place", row_number().over(bucket_window))
        .withColumn("next_change", lead("valid_from").over(bucket_window))
    )
    is_boundary_duplicate = col("continues") & (col("place") == 1)
    return (
        changes.join(_reconcile_bucket_boundaries(changes, key), [key, "bucket"])
        .where(~is_boundary_duplicate)
        .select(
            key,
            (col("shift") + col("place")).cast("int").alias("version_no"),
            "state.*",
            "valid_from",
            coalesce("next_change", "next_version").alias("valid_to"),
        )
    )


def _reconcile_bucket_boundaries(changes: DataFrame, key: str) -> DataFrame:
    """Compute the per-bucket columns needed to link versions across buckets.

    ``continues``: whether the bucket's first row duplicates the previous bucket's last state.
    ``shift``: the offset that converts a row number within the bucket to a version number.
    ``next_version``: the start time of the first version in any later bucket.
    """
    buckets = changes.groupBy(key, "bucket").agg(
        count("*").alias("changes"),
        min_by("state", "place").alias("first_state"),
        max_by("state", "place").alias("last_state"),
        F.min("valid_from").alias("first_change"),
        F.min("next_change").alias("second_change"),
    )
    key_window = Window.partitionBy(key).orderBy("bucket")
    later_buckets_window = (
        Window.partitionBy(key)
        .orderBy(desc("bucket"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("continues")
    new_version_count = col("changes") - is_continuation.cast("int")
    first_valid_from = when(is_continuation, col("second_change")).otherwise(
        col("first_change")
    )
    return buckets.withColumn(
        "continues", lag("last_state").over(key_window).eqNullSafe(col("first_state"))
    ).select(
        key,
        "bucket",
        "continues",
        (F.sum(new_version_count).over(key_window) - col("changes")).alias("shift"),
        F.min(first_valid_from).over(later_buckets_window).alias("next_version"),
    )
