"""Deduplicate a stream with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

_TOTAL_COLUMN = "_total"


def with_running_counts(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union ``stream`` with a running-count row for each duplicated key.

    Run it in update mode. The state holds only keys and counts, and unlike with ``dropDuplicates``,
    duplicates are pre-aggregated per task before the shuffle. Null keys are not counted. A key seen
    only once is tracked in state but emits no count row, which would needlessly double its rows.
    """
    counts = (
        stream.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias(_TOTAL_COLUMN))
    )
    return stream.unionByName(
        counts.where(col(_TOTAL_COLUMN) > 1), allowMissingColumns=True
    )


def arrivals(batch: DataFrame, keys: Sequence[str], *aggregations: Column) -> DataFrame:
    """Compute ``copies`` and ``is_new`` per key for a micro-batch of :func:`with_running_counts`.

    A key is new if and only if all its occurrences so far are in this micro-batch.
    """
    batch_count = count_if(isnull(_TOTAL_COLUMN))
    running_count = coalesce(F.max(_TOTAL_COLUMN), lit(1))
    return (
        batch.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            batch_count.alias("copies"),
            (batch_count == running_count).alias("is_new"),
            *aggregations,
        )
    )


def first_arrivals(batch: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep one row per new ``key``, plus all null-key rows, from a :func:`with_running_counts` batch.

    Returns the key and ``order_by`` columns, choosing the first row by ``order_by``, nulls last.
    Two branches read the batch concurrently, so it should be cached and already materialized.
    """
    sort_key = struct(
        *(expr for name in order_by for expr in (isnull(name), col(name)))
    )
    first_row = F.min(when(isnull(_TOTAL_COLUMN), sort_key)).alias("first")
    new_rows = arrivals(batch, [key], first_row).where("is_new")
    null_key_rows = batch.where(isnull(key)).select(key, *order_by)
    return null_key_rows.union(
        new_rows.select(key, *(col("first")[name] for name in order_by))
    )
