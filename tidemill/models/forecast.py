"""Forecast a week of daily counts as a per-key level times a global day-of-week seasonality."""

from __future__ import annotations

import statistics
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    inline,
    least,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tidemill.storage import materialize

DAYS_PER_WEEK = 7

# Cap counts at this many Poisson standard deviations above expected to dampen promotion spikes.
_OUTLIER_DEVIATIONS = 3
_CAPPING_PASSES = 3


def forecast_daily_counts(
    daily_counts: DataFrame, key: str, cutoff: date, half_life_days: float = 56
) -> DataFrame:
    """Forecast the week starting at ``cutoff`` from ``(key, day, count)`` rows.

    Returns ``(key, day, actual, forecast)`` for every key seen before the cutoff. All earlier days
    are used, with weights that halve every ``half_life_days``. A key's level is its share of the
    total count. Seasonality is shared because most keys' sales are too sparse to estimate their own.
    """
    offset, count = col("offset"), col("count")
    counts = daily_counts.select(
        key, datediff("day", lit(cutoff)).alias("offset"), count
    )
    counts = materialize(counts.where(offset < DAYS_PER_WEEK))
    totals = dict(counts.where(offset < 0).groupBy(offset).sum("count").collect()) or {
        -1: 1
    }
    weighted_totals = {
        day: total * 2 ** (day / half_life_days) for day, total in totals.items()
    }
    weekday_medians = _weekday_median_totals(totals, weighted_totals)

    total = map_from_arrays(lit(list(totals)), lit(list(totals.values())))[offset]
    weight = when(
        offset < 0,
        F.pow(2.0, offset / half_life_days) / (sum(weighted_totals.values()) or 1),
    )
    # Each window partition has at most one row per day.
    key_window = Window.partitionBy(key)
    levels = counts.withColumn("share", F.sum(weight * count).over(key_window))
    expected = col("share") * total
    capped = least(count, expected + _OUTLIER_DEVIATIONS * sqrt(expected + 1))
    for _ in range(_CAPPING_PASSES):
        levels = levels.withColumn("share", F.sum(weight * capped).over(key_window))

    day_structs = (
        struct(
            date_add(lit(cutoff), day).alias("day"),
            zeroifnull(F.sum(when(offset == day, count))).alias("actual"),
            (F.max("share") * weekday_medians[day]).alias("forecast"),
        )
        for day in range(DAYS_PER_WEEK)
    )
    forecasts = (
        levels.dropna(subset="share")
        .groupBy(key)
        .agg(array(*day_structs).alias("week"))
    )
    return forecasts.select(key, inline("week"))


def _weekday_median_totals(
    totals: dict[int, int], weights: dict[int, float]
) -> list[float]:
    """Return the weighted median total per day of the week, starting with the cutoff's weekday."""
    medians = {}
    for weekday in {day % DAYS_PER_WEEK for day in totals}:
        days = sorted(
            (day for day in totals if day % DAYS_PER_WEEK == weekday), key=totals.get
        )
        cum_weights = list(accumulate(weights[day] for day in days))
        medians[weekday] = next(
            totals[d] for d, w in zip(days, cum_weights) if 2 * w >= cum_weights[-1]
        )
    return [
        medians.get(weekday, statistics.fmean(medians.values()))
        for weekday in range(DAYS_PER_WEEK)
    ]
