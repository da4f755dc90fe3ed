"""Select the top N rows per group.

Spark applies a rank filter to each input partition before the shuffle, so only each
partition's top rows are shuffled, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, row_number


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    With ``keep_ties``, tied rows share a rank and a group may return more than ``n`` rows.
    """
    rank_expr = rank() if keep_ties else row_number()
    ranked = df.withColumn(
        rank_col, rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group when sorted by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version_cols`` in each group."""
    return first_per_key(df, keys, [desc(column) for column in version_cols])


def asc_nulls_last(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(column) for column in columns]
