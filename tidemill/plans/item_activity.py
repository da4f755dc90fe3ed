"""Jobs that track per-product demand over time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, lit, when

from tidemill.functions.time import HOUR, MINUTE, utc_date
from tidemill.models.forecast import forecast_daily_counts
from tidemill.operators.activity import (
    activity_spans,
    fill_missing_days,
    find_inactivity_gaps,
    preceding_sum,
    merge_spans_into_sessions,
)
from tidemill.operators.joins import lookup_join
from tidemill.operators.ranking import latest_per_key
from tidemill.operators.sales import (
    filter_complete_purchases,
    purchase_count,
    sum_columns,
    total_quantity,
)
from tidemill.operators.windows import aggregate_windows
from tidemill.session import cached
from tidemill.sinks.tables import BatchLog, UpsertTable, SnapshotTable
from tidemill.sources.feeds import PURCHASES
from tidemill.streaming.inputs import Inputs
from tidemill.streaming.job import Job
from tidemill.streaming.options import RUN_ONCE, RunOptions


def _filter_valid_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.dropna(subset=["purchased_at", "item"])


def item_daily_series(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    mean_days: int = 7,
) -> DataFrame:
    """Build a gap-filled daily series per product, with a moving average and a running total."""
    purchases = Inputs(spark, data_dir, options).table(PURCHASES)
    daily_totals = (
        filter_complete_purchases(purchases)
        .groupBy("item", utc_date("purchased_at").alias("purchase_day"))
        .agg(total_quantity())
    )
    item_window = Window.partitionBy("item").orderBy("purchase_day")
    return fill_missing_days(
        daily_totals, "item", "purchase_day", "total_quantity"
    ).withColumns(
        {
            "moving_mean": avg("total_quantity").over(
                item_window.rowsBetween(1 - mean_days, 0)
            ),
            "running_total": F.sum("total_quantity").over(item_window),
        }
    )


def item_sales_sessions(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    gap: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Publish each product's sales sessions, split on more than 30 minutes of inactivity.

    Sessions are rebuilt from state for each snapshot, so a late purchase can merge two sessions.
    """
    job = Job(spark, "item_sales_sessions", data_dir, options)
    purchases = _filter_valid_purchases(job.inputs.stream(PURCHASES))
    span_aggs = [purchase_count(), total_quantity()]
    session_aggs = sum_columns("purchase_count", "total_quantity")
    spans = activity_spans(purchases, ["item"], "purchased_at", gap, span_aggs)
    return job.publish(
        spans,
        lambda state: merge_spans_into_sessions(state, ["item"], gap, session_aggs),
    )


def item_sales_spikes(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    factor: int = 4,
    min_purchases: int = 5,
    previous_hours: int = 24,
) -> DataFrame:
    """Publish hours where a product's purchase count exceeds ``factor`` times its trailing mean.

    A late purchase may add or retract a spike.
    """
    job = Job(spark, "item_sales_spikes", data_dir, options)
    purchases = _filter_valid_purchases(job.inputs.stream(PURCHASES))
    hourly_counts = aggregate_windows(
        purchases, "purchased_at", HOUR, [purchase_count()], ["item"]
    )

    def detect_spikes(counts: DataFrame) -> DataFrame:
        count = col("purchase_count")
        previous_count = preceding_sum(
            "purchase_count", "item", "hour_start", HOUR, previous_hours
        )
        return (
            counts.select("item", col("window_start").alias("hour_start"), count)
            .withColumn("previous_count", previous_count)
            .where(count >= min_purchases)
            .where(count * previous_hours > factor * col("previous_count"))
        )

    return job.publish(hourly_counts, detect_spikes)


def update_profiles(profiles: DataFrame | None, purchases: DataFrame) -> DataFrame:
    """Merge ``purchases`` into the existing profiles, flagging their items with ``is_touched``."""
    is_out_of_order = lit(False)
    if profiles is not None:
        purchases = lookup_join(
            purchases, profiles.select("item", "latest_time"), ["item"], "left"
        )
        is_out_of_order = col("purchased_at") < col("latest_time")
    rows = purchases.select(
        "item",
        lit(1).alias("purchase_count"),
        col("quantity").alias("total_quantity"),
        col("purchased_at").alias("latest_time"),
        when(is_out_of_order, 1).otherwise(0).alias("out_of_order"),
        lit(True).alias("is_touched"),
    )
    if profiles is not None:
        rows = rows.unionByName(profiles.withColumn("is_touched", lit(False)))
    return rows.groupBy("item").agg(
        *sum_columns("purchase_count", "total_quantity"),
        F.max("latest_time").alias("latest_time"),
        *sum_columns("out_of_order"),
        bool_or("is_touched").alias("is_touched"),
    )


def item_running_state(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Log updated product profiles per input batch: totals, latest sale and out-of-order count.

    ``out_of_order`` counts purchases that were older than the product's latest one when their
    batch arrived. Profiles are stored in a table that is joined to each batch, so the rows of
    a hot key are distributed across tasks, which per-key state would not allow. Only the
    updated profiles are written.
    """
    job = Job(spark, "item_running_state", data_dir, options)
    changelog = job.target(BatchLog)
    profiles = UpsertTable(
        job.folder / "profiles",
        lambda df: latest_per_key(df, ["item"], ["purchase_count"]),
    )

    def upsert_profiles(purchases: DataFrame, batch_id: int) -> None:
        previous_profiles = profiles.read_keys(purchases.select("item"), batch_id)
        merged_profiles = update_profiles(previous_profiles, purchases)
        with cached(
            merged_profiles.where("is_touched").drop("is_touched")
        ) as updated_profiles:
            changelog.write(job.with_delivery(updated_profiles, batch_id), batch_id)
            profiles.write(updated_profiles, batch_id)

    purchases = job.inputs.deliveries(PURCHASES, "purchased_at", "item", "quantity")
    job.run(_filter_valid_purchases(purchases), upsert_profiles)
    return changelog.read()


def item_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    silence: timedelta = 12 * HOUR,
) -> DataFrame:
    """Emit an alert when a product has not sold for more than 12 hours of event time.

    Event time advances with the latest purchase of any product, so an alert does not need a new
    event for the inactive product. Only recently sold products are kept in state between
    micro-batches. A late purchase may invalidate an alert, so a resumed run that finds one
    reprocesses from the start.
    """
    job = Job(spark, "item_silence_alerts", data_dir, options)
    (purchases,) = job.in_time_order("purchased_at", [PURCHASES], "item")
    alerts = job.target(BatchLog)
    active_items = SnapshotTable(job.folder / "waiting")
    last_at = col("last_at")

    def emit_alerts(purchases: DataFrame, batch_id: int) -> None:
        spans = activity_spans(purchases, ["item"], "purchased_at", silence)
        if (previous_state := active_items.read_before(batch_id)) is not None:
            spans = spans.unionByName(previous_state.withColumn("first_at", last_at))
        with cached(find_inactivity_gaps(spans, ["item"], silence)) as gaps:
            max_event_time = gaps.select(F.max(last_at)).scalar()
            is_timed_out = coalesce("next_at", max_event_time) > last_at + silence
            new_alerts = gaps.where(is_timed_out).select(
                "item",
                last_at.alias("last_purchase_at"),
                (last_at + silence).alias("alert_at"),
            )
            alerts.write(new_alerts, batch_id)
            active_items.write(
                gaps.where(~is_timed_out).select("item", last_at), batch_id
            )

    job.run(_filter_valid_purchases(purchases), emit_alerts)
    return alerts.read()


def item_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    cutoff: date = date(2024, 4, 1),
) -> DataFrame:
    """Return forecast and actual daily purchases per product for the week from ``cutoff``."""
    purchases = Inputs(spark, data_dir, options).table(PURCHASES)
    day = utc_date("purchased_at").alias("day")
    daily_counts = _filter_valid_purchases(purchases).groupBy("item", day).count()
    forecast = forecast_daily_counts(daily_counts, "item", cutoff)
    return forecast.toDF(
        "item", "forecast_day", "actual_purchases", "forecast_purchases"
    )
