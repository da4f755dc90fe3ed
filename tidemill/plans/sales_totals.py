"""Sales quantity aggregations over event-time windows.

Unless a job states otherwise, late purchases are never dropped and purchases are not
deduplicated. Purchases with a null timestamp are excluded from all windows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, try_divide

from tidemill.functions.sketches import distinct_sketch, merged_distinct_count
from tidemill.functions.time import (
    DAY,
    HOUR,
    floor_time,
    local_date,
    local_midnight,
    utc_date,
)
from tidemill.operators.parsing import parse_json_objects
from tidemill.operators.sales import (
    compute_sliding_24h_item_totals,
    purchase_count,
    sum_quantity_per_window,
    sum_columns,
    total_quantity,
)
from tidemill.operators.windows import aggregate_windows, merge_panes_into_windows
from tidemill.schemas import PURCHASE
from tidemill.sinks.tables import BatchLog, DailyMergeTable, SnapshotTable
from tidemill.sources.feeds import PURCHASE_LINES, PURCHASES
from tidemill.streaming.clock import EventClock, is_window_closed
from tidemill.streaming.inputs import Inputs
from tidemill.streaming.job import Job
from tidemill.streaming.options import RUN_ONCE, RunOptions


def _read_purchase_stream(job: Job, *columns: str) -> DataFrame:
    return parse_json_objects(
        job.inputs.stream(PURCHASE_LINES).select("line"), PURCHASE.only(columns)
    )


def purchase_daily_totals(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Publish the quantity sold per UTC day, sorted by day, from JSON purchase lines."""
    job = Job(spark, "purchase_daily_totals", data_dir, options, compact_state=True)
    daily_totals = sum_quantity_per_window(
        _read_purchase_stream(job, "purchased_at", "quantity"), DAY
    )
    output_df = daily_totals.toDF("starting_day", "next_day", "total_quantity")
    return job.publish(output_df, order=["starting_day"])


def purchase_sliding_totals(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    width: timedelta = DAY,
    slide: timedelta = HOUR,
) -> DataFrame:
    """Publish the quantity sold per sliding window from JSON purchase lines.

    Windows default to 24 hours, sliding hourly. The state holds one total per slide interval;
    these panes are merged into overlapping windows at publish time.
    """
    job = Job(spark, "purchase_sliding_totals", data_dir, options, compact_state=True)
    panes = sum_quantity_per_window(
        _read_purchase_stream(job, "purchased_at", "quantity"), slide
    )
    return job.publish(
        panes,
        lambda state: merge_panes_into_windows(
            state, width, slide, sum_columns("total_quantity")
        ),
        order=["window_start"],
    )


def item_hourly_totals(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Publish the quantity sold per item and hour from JSON purchase lines."""
    job = Job(spark, "item_hourly_totals", data_dir, options)
    purchases = _read_purchase_stream(job, "purchased_at", "item", "quantity")
    return job.publish(sum_quantity_per_window(purchases, HOUR, ["item"]))


def purchase_week_sliding_stats(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    width: timedelta = 7 * DAY,
    slide: timedelta = HOUR,
) -> DataFrame:
    """Backfill the purchase count and the sum, min, max and mean quantity per sliding window.

    Windows default to one week, sliding hourly. Each purchase then falls in 168 windows but is
    aggregated only once, into its hourly pane.
    """
    purchases = Inputs(spark, data_dir, options).table(PURCHASES)
    pane_aggs = [
        purchase_count(),
        total_quantity(),
        count("quantity").alias("quantities"),
        F.min("quantity").alias("least"),
        F.max("quantity").alias("greatest"),
    ]
    window_aggs = [
        *sum_columns("purchase_count", "total_quantity"),
        F.min("least").alias("min_quantity"),
        F.max("greatest").alias("max_quantity"),
        try_divide(F.sum("total_quantity"), F.sum("quantities")).alias("mean_quantity"),
    ]
    panes = aggregate_windows(purchases, "purchased_at", slide, pane_aggs)
    return merge_panes_into_windows(panes, width, slide, window_aggs)


def local_day_totals(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    zone: str = "Europe/Amsterdam",
) -> DataFrame:
    """Publish sales per calendar day in ``zone``. With DST, a day lasts 23 to 25 hours."""
    job = Job(spark, "local_day_totals", data_dir, options, compact_state=True)
    day = col("local_day")
    daily_totals = (
        job.inputs.stream(PURCHASES)
        .where(col("purchased_at").isNotNull())
        .groupBy(local_date("purchased_at", zone).alias("local_day"))
        .agg(purchase_count(), total_quantity())
        .select(
            day,
            local_midnight(day, zone).alias("day_start"),
            local_midnight(date_add(day, 1), zone).alias("day_end"),
            "purchase_count",
            "total_quantity",
        )
    )
    return job.publish(daily_totals)


def purchase_feeds_combined(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Publish daily item totals for the file and line feeds, both per feed and combined."""
    job = Job(spark, "purchase_feeds_combined", data_dir, options)
    columns = ["purchased_at", "item", "quantity"]
    file_df = job.inputs.stream(PURCHASES).select(
        *columns, col("quantity").alias("file_quantity")
    )
    line_df = _read_purchase_stream(job, *columns).withColumn(
        "line_quantity", col("quantity")
    )
    combined_df = file_df.unionByName(line_df, allowMissingColumns=True)
    aggs = [*sum_columns("file_quantity", "line_quantity"), total_quantity()]
    daily_totals = aggregate_windows(combined_df, "purchased_at", DAY, aggs, ["item"])
    return job.publish(
        daily_totals.withColumnRenamed("window_start", "starting_day").drop(
            "window_end"
        )
    )


def daily_total_snapshots(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Snapshot the daily totals after each input batch to track revisions to past days."""
    job = Job(spark, "daily_total_snapshots", data_dir, options, compact_state=True)
    purchases = job.inputs.deliveries(PURCHASES, "purchased_at", "quantity")
    daily_totals = aggregate_windows(
        purchases, "purchased_at", DAY, [purchase_count(), total_quantity()]
    )
    output_df = daily_totals.withColumnRenamed("window_start", "starting_day").drop(
        "window_end"
    )
    return job.append_batches(output_df, job.with_delivery, "complete")


def item_sliding_closed_windows(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    delay: timedelta = HOUR,
) -> DataFrame:
    """Append each item's 24-hour totals once, when the watermark closes their window.

    A late purchase counts only toward windows that are still open. The job stores one total per
    item and hour instead of updating 24 overlapping windows, aggregates each window as it closes,
    and evicts hours that no open window covers.
    """
    job = Job(spark, "item_sliding_closed_windows", data_dir, options)
    output_table = job.target(BatchLog)
    state_table = SnapshotTable(job.folder / "open_hours")
    clock = EventClock(job.folder / "clock", delay)
    start = col("window_start")
    end = col("window_end")

    def emit_closed_windows(sales: DataFrame, batch_id: int) -> None:
        prev_watermark = clock.watermark_before(batch_id)
        if (prev_state := state_table.read_before(batch_id)) is not None:
            sales = sales.unionByName(prev_state)
        hourly_totals = (
            sales.where(~is_window_closed(start + DAY, prev_watermark))
            .groupBy(start, "item")
            .agg(*sum_columns("total_quantity"), F.max("latest").alias("latest"))
        )
        state_table.write(hourly_totals, batch_id)
        hourly_totals = state_table.read()
        watermark = clock.advance(batch_id, hourly_totals, "latest")
        # Most live micro-batches cross no hour boundary; this constant lets Spark skip aggregating.
        crosses_hour = ~is_window_closed(floor_time(watermark, HOUR), prev_watermark)
        is_closing = (
            crosses_hour
            & is_window_closed(end, watermark)
            & ~is_window_closed(end, prev_watermark)
        )
        output_table.write(
            compute_sliding_24h_item_totals(hourly_totals).where(is_closing), batch_id
        )

    purchases = job.inputs.deliveries(PURCHASES, "purchased_at", "item", "quantity")
    sales = purchases.dropna(subset="purchased_at").select(
        floor_time("purchased_at", HOUR).alias("window_start"),
        "item",
        col("quantity").alias("total_quantity"),
        col("purchased_at").alias("latest"),
    )
    job.run(sales, emit_closed_windows)
    return output_table.read()


def item_daily_totals_merge(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Incrementally merge each input batch into a table of daily item totals.

    A late purchase updates the total for its purchase date. Day partitions with no rows in the
    batch are not rewritten.
    """
    job = Job(spark, "item_daily_totals_merge", data_dir, options)

    def aggregate_daily_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("purchase_day", "item").agg(
            *sum_columns("purchase_count", "total_quantity"),
            F.min("first_batch_no").alias("first_batch_no"),
            F.max("last_batch_no").alias("last_batch_no"),
        )

    totals_table = DailyMergeTable(
        job.folder / "totals", "purchase_day", aggregate_daily_totals
    )

    def merge_batch(purchases: DataFrame, batch_id: int) -> None:
        increments = job.with_delivery(
            purchases.dropna(subset="purchased_at"), batch_id
        ).select(
            utc_date("purchased_at").alias("purchase_day"),
            "item",
            lit(1).cast("bigint").alias("purchase_count"),
            col("quantity").cast("bigint").alias("total_quantity"),
            col("batch_no").alias("first_batch_no"),
            col("batch_no").alias("last_batch_no"),
        )
        totals_table.write(increments, batch_id)

    job.run(
        job.inputs.deliveries(PURCHASES, "purchased_at", "item", "quantity"),
        merge_batch,
    )
    return totals_table.read()


def distinct_purchases_sliding_approx(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Estimate distinct purchase and item counts per 24-hour window, sliding hourly.

    The state holds two fixed-size sketches per hour instead of individual IDs.
    """
    job = Job(spark, "distinct_purchases_sliding_approx", data_dir, options)
    pane_aggs = [
        count("*").alias("row_count"),
        distinct_sketch("purchase_id").alias("purchases"),
        distinct_sketch("item").alias("items"),
    ]
    window_aggs = [
        *sum_columns("row_count"),
        merged_distinct_count("purchases").alias("distinct_purchases"),
        merged_distinct_count("items").alias("distinct_items"),
    ]
    panes = aggregate_windows(
        job.inputs.stream(PURCHASES), "purchased_at", HOUR, pane_aggs
    )
    return job.publish(
        panes,
        lambda state: merge_panes_into_windows(state, DAY, HOUR, window_aggs).drop(
            "window_end"
        ),
    )
