"""Aggregations shared by the purchase reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc

from tidemill.functions.time import DAY, HOUR
from tidemill.operators.ranking import first_per_key
from tidemill.operators.windows import aggregate_windows, compute_sliding_sum


def total_quantity() -> Column:
    """Sum units sold net of returns; null if every quantity is null."""
    return F.sum("quantity").alias("total_quantity")


def purchase_count() -> Column:
    return count("*").alias("purchase_count")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum of each column, aliased to the same name, for merging partial aggregates."""
    return [F.sum(column).alias(column) for column in columns]


def filter_complete_purchases(purchases: DataFrame) -> DataFrame:
    """Drop purchases with a missing timestamp, item or quantity."""
    return purchases.dropna(subset=["purchased_at", "item", "quantity"])


def sum_quantity_per_window(
    purchases: DataFrame, duration: timedelta, keys: Sequence[str] = ()
) -> DataFrame:
    return aggregate_windows(
        purchases, "purchased_at", duration, [total_quantity()], keys
    )


def compute_sliding_24h_item_totals(hourly_totals: DataFrame) -> DataFrame:
    """Roll up each item's hourly totals into 24-hour windows that slide by one hour."""
    return compute_sliding_sum(hourly_totals, DAY, HOUR, "total_quantity", ["item"])


def best_seller_order() -> list[Column]:
    """Return the best-seller sort order: total quantity descending, then item name."""
    return [desc("total_quantity"), asc("item")]


def top_item_per_window(totals: DataFrame) -> DataFrame:
    return first_per_key(totals, ["window_start"], best_seller_order())
