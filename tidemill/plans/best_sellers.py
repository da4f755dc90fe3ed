"""Product rankings by quantity sold. Names are compared exactly, and returns reduce the totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
    to_json,
)

from tidemill.functions.time import DAY, HOUR, utc_date
from tidemill.operators.activity import aggregate_streaks
from tidemill.operators.messages import to_messages
from tidemill.operators.parsing import parse_json_objects
from tidemill.operators.ranking import latest_per_key, top_n_per_key
from tidemill.operators.sales import (
    best_seller_order,
    top_item_per_window,
    filter_complete_purchases,
    compute_sliding_24h_item_totals,
    sum_quantity_per_window,
    sum_columns,
)
from tidemill.schemas import PURCHASE
from tidemill.session import cached
from tidemill.sinks.tables import BatchLog, DailyMergeTable
from tidemill.sources.feeds import PURCHASE_LINES, PURCHASES
from tidemill.streaming.inputs import Inputs
from tidemill.streaming.job import Job
from tidemill.streaming.options import RUN_ONCE, RunOptions


def item_daily_ranking(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Publish product totals per UTC day, ordered by day and descending quantity."""
    job = Job(spark, "item_daily_ranking", data_dir, options)
    daily = sum_quantity_per_window(job.inputs.stream(PURCHASES), DAY, ["item"])
    return job.publish(
        daily.toDF("starting_day", "ending_day", "products", "total_quantity"),
        order=["starting_day", desc("total_quantity"), "products"],
    )


def item_sliding_ranking(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Publish product totals per sliding 24-hour window, ordered by window and descending quantity.

    The state holds hourly totals; the overlapping windows are computed when publishing.
    """
    job = Job(spark, "item_sliding_ranking", data_dir, options)
    return job.publish(
        sum_quantity_per_window(job.inputs.stream(PURCHASES), HOUR, ["item"]),
        lambda hourly: compute_sliding_24h_item_totals(hourly).withColumnRenamed(
            "item", "products"
        ),
        order=["window_start", desc("total_quantity"), "products"],
    )


def best_item_per_day(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Publish the best-selling product of each UTC day, breaking ties by ascending name."""
    job = Job(spark, "best_item_per_day", data_dir, options)
    daily = sum_quantity_per_window(
        filter_complete_purchases(job.inputs.stream(PURCHASES)), DAY, ["item"]
    )
    columns = ["starting_day", "ending_day", "item", "total_quantity"]
    return job.publish(daily, lambda totals: top_item_per_window(totals).toDF(*columns))


def best_item_per_24h(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Publish the best-selling product of each 24-hour window, sliding hourly."""
    job = Job(spark, "best_item_per_24h", data_dir, options)
    hourly = sum_quantity_per_window(
        filter_complete_purchases(job.inputs.stream(PURCHASES)), HOUR, ["item"]
    )
    return job.publish(
        hourly,
        lambda totals: top_item_per_window(compute_sliding_24h_item_totals(totals)),
    )


def top_items_per_day(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    top_n: int = 10,
) -> DataFrame:
    """Rank each day's ``top_n`` best sellers. Tied products share a rank and are all kept."""
    purchases = Inputs(spark, data_dir, options).table(PURCHASES)
    daily = sum_quantity_per_window(
        filter_complete_purchases(purchases), DAY, ["item"]
    ).select(col("window_start").alias("starting_day"), "item", "total_quantity")
    order_by = [desc("total_quantity")]
    return top_n_per_key(
        daily, ["starting_day"], order_by, top_n, "sales_rank", keep_ties=True
    )


def best_seller_reigns(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Find streaks of consecutive 24-hour windows, sliding hourly, with the same best seller."""
    purchases = Inputs(spark, data_dir, options).table(PURCHASES)
    hourly = sum_quantity_per_window(
        filter_complete_purchases(purchases), HOUR, ["item"]
    )
    top_items = top_item_per_window(compute_sliding_24h_item_totals(hourly))
    aggregations = [
        F.min("window_start").alias("first_window_start"),
        F.max("window_start").alias("last_window_start"),
        count("*").alias("window_count"),
        F.max("total_quantity").alias("peak_quantity"),
    ]
    return aggregate_streaks(
        top_items, "item", "window_start", HOUR, aggregations
    ).select(
        "first_window_start",
        "last_window_start",
        "item",
        "window_count",
        "peak_quantity",
    )


def build_best_seller_messages(daily: DataFrame, topic: str, top_n: int) -> DataFrame:
    """Build one message per day, keyed by date, listing that day's best sellers as JSON."""
    entry = struct("item", col("total_quantity").alias("totalQuantity"))
    rankings = (
        top_n_per_key(daily, ["purchase_day"], best_seller_order(), top_n)
        .groupBy("purchase_day")
        .agg(
            sort_array(collect_list(struct("rank", entry.alias("entry")))).alias(
                "chart"
            )
        )
    )
    return to_messages(
        rankings, topic, col("purchase_day"), to_json(col("chart.entry"))
    )


def best_sellers_to_topic(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    topic: str = "bestSellers",
    top_n: int = 3,
) -> DataFrame:
    """Publish each day's ``top_n`` best sellers as a message whenever its totals are updated.

    Returns the latest message for each day, which is what a compacted topic would retain.
    """
    job = Job(spark, "best_sellers_to_topic", data_dir, options)
    sink = job.target(BatchLog, topic)

    def sum_daily_quantities(df: DataFrame) -> DataFrame:
        return df.groupBy("purchase_day", "item").agg(*sum_columns("total_quantity"))

    totals = DailyMergeTable(
        job.folder / "totals", "purchase_day", sum_daily_quantities
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(sum_daily_quantities(batch)) as changes:
            totals.write(changes, batch_id)
        messages = build_best_seller_messages(
            totals.read_changed(batch_id), topic, top_n
        )
        sink.write(
            messages.withColumn("message_no", lit(batch_id).cast("bigint")), batch_id
        )

    purchases = filter_complete_purchases(
        parse_json_objects(job.inputs.stream(PURCHASE_LINES), PURCHASE)
    )
    increments = purchases.select(
        utc_date("purchased_at").alias("purchase_day"),
        "item",
        col("quantity").cast("bigint").alias("total_quantity"),
    )
    job.run(increments, process_batch)
    latest_messages = latest_per_key(sink.read(), ["message_key"], ["message_no"])
    return latest_messages.select("message_key", "message_value")
