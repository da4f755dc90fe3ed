"""Purchase ingestion: parsing, loading into daily partitions, and deduplication."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    isnotnull,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import StructType

from tidemill.functions.time import DAY, HOUR, utc_date
from tidemill.operators.activity import activity_spans, find_inactivity_gaps
from tidemill.operators.dedup import arrivals, first_arrivals, with_running_counts
from tidemill.operators.parsing import parse_json_lines, parse_and_validate_json_lines
from tidemill.operators.ranking import first_per_key, asc_nulls_last
from tidemill.operators.sales import sum_columns, total_quantity
from tidemill.schemas import PURCHASE, RecordType
from tidemill.session import cached
from tidemill.sinks.base import consume
from tidemill.sinks.days import DailyAppendTable
from tidemill.sinks.folders import OutcomePartitionedSink
from tidemill.sinks.jdbc import JdbcTable
from tidemill.sinks.tables import BatchLog, UpsertTable, TableParts, SnapshotTable
from tidemill.sources.feeds import PURCHASE_LINES, PURCHASES
from tidemill.streaming.clock import EventClock, observe_max_event_time
from tidemill.streaming.feeding import LockstepPacing
from tidemill.streaming.inputs import Inputs
from tidemill.streaming.job import Job
from tidemill.streaming.options import RUN_ONCE, RunOptions

# Duplicates within an input batch are ordered by these columns, and the first is kept.
_VALUE_COLUMNS = ["purchased_at", "item", "quantity"]


def purchase_parse_lines(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    schema: RecordType | StructType = PURCHASE,
) -> DataFrame:
    """Parse every JSON purchase line into typed columns, with null for unparseable values."""
    job = Job(spark, "purchase_parse_lines", data_dir, options)
    parsed = parse_json_lines(
        job.inputs.numbered(PURCHASE_LINES).stream(PURCHASE_LINES), schema
    )
    return job.append(parsed.select("line_id", *RecordType.of(schema).columns))


def purchase_ingest_by_day(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE, *, runs: int = 2
) -> DataFrame:
    """Load complete purchases into a table partitioned by day, and quarantine all other lines.

    Pending input batches are loaded in ``runs`` runs, each resuming from the previous run's
    checkpoint. The raw text and rejection reason of each quarantined line are stored in
    ``purchases/outcome=rejected``.
    """
    job = Job(spark, "purchase_ingest_by_day", data_dir, options)
    lines = job.inputs.deliveries(PURCHASE_LINES, "line_id", "line")
    validated = parse_and_validate_json_lines(
        lines, PURCHASE, required=PURCHASE.columns
    )
    sink = OutcomePartitionedSink(
        job.folder / "purchases",
        accept=col("status") == "ok",
        accepted=["line_id", *PURCHASE.columns, "purchase_day"],
        rejected=["line_id", "line", "status", "bad_fields"],
        partition_by=["purchase_day"],
    )
    purchases = validated.withColumn("purchase_day", utc_date("purchased_at"))
    job.run(purchases, sink, feeding=LockstepPacing(runs, one_by_one=False))
    return sink.accepted()


def purchase_table_compaction(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    file_bytes: int = 128 << 20,
    compact_every: int = 8,
) -> DataFrame:
    """Append purchases to a table partitioned by day, and periodically compact its small files.

    The ``purchases`` table is compacted before the second input batch, then every
    ``compact_every`` batches, and at the end of each run. Returns row and file statistics per day.
    """
    job = Job(spark, "purchase_table_compaction", data_dir, options)
    table = DailyAppendTable(job.folder / "purchases", "purchase_day")

    def compact_and_append(purchases: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and (batch_id - 1) % compact_every == 0:
            table.compact(file_bytes)
        table.write(purchases, batch_id)

    purchases = job.inputs.deliveries(PURCHASES, *PURCHASES.schema.names)
    job.run(
        purchases.withColumn("purchase_day", utc_date("purchased_at")),
        compact_and_append,
    )
    table.compact(file_bytes)

    file_stats = spark.createDataFrame(
        [
            (day, stats.file_count, stats.byte_count)
            for day, stats in table.files().items()
        ],
        "day_name string, file_count bigint, byte_count bigint",
    )
    grouped_by_day = table.read().groupBy("purchase_day")
    row_stats = grouped_by_day.agg(
        count("*").alias("row_count"),
        count_distinct("purchase_id").alias("id_count"),
        total_quantity(),
    )
    return row_stats.join(
        file_stats, TableParts.day_name("purchase_day") == col("day_name")
    ).drop("day_name")


def raw_sales_to_sql_table(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Aggregate raw purchase lines into deduplicated daily product totals in a relational table.

    The source may be a directory, a socket or a topic. Complete lines are deduplicated on id,
    time, item and quantity, with no time limit; all other lines go to the ``quarantine`` table.
    Totals changed by a micro-batch are upserted into the target, a ``JdbcTable`` or a keyed
    store. The target defaults to the job's own totals table.
    """
    job = Job(spark, "raw_sales_to_sql_table", data_dir, options)
    keys = ["purchase_day", "item"]

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *sum_columns("line_count", "purchase_count", "total_quantity")
        )

    quarantine = BatchLog(job.folder / "quarantine")
    totals = UpsertTable(job.folder / "totals", merge_totals)
    target = job.target(lambda _: totals)
    if isinstance(target, JdbcTable):
        target = target.keyed_by(*keys)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        new_purchase_count = col("is_new").cast("bigint")
        increments = arrivals(batch, PURCHASE.columns).select(
            utc_date("purchased_at").alias("purchase_day"),
            "item",
            col("copies").alias("line_count"),
            new_purchase_count.alias("purchase_count"),
            (new_purchase_count * col("quantity")).alias("total_quantity"),
        )
        with cached(batch):
            rejected = batch.where(col("status") != "ok")
            quarantine.write(rejected.select("line", "status", "bad_fields"), batch_id)
            totals.write(increments, batch_id)
            if target is not totals:
                target.write(totals.read_keys(increments.select(*keys)), batch_id)

    lines = job.inputs.stream(PURCHASE_LINES).select("line")
    validated = parse_and_validate_json_lines(
        lines, PURCHASE, required=PURCHASE.columns
    )
    job.run(with_running_counts(validated, PURCHASE.columns), load_batch, "update")
    return target.read()


def purchase_dedup(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Deduplicate purchases by id, emitting each in the input batch where it first appears.

    Duplicates may arrive arbitrarily late, so ids are kept in state indefinitely. Purchases
    with a null id cannot be deduplicated and are all emitted.
    """
    job = Job(spark, "purchase_dedup", data_dir, options)
    purchases = job.inputs.deliveries(PURCHASES, *PURCHASE.columns)
    target = job.target(BatchLog)

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Materialize the cache first, or both branches would scan and update the state.
            consume(batch.select())
            new_purchases = job.with_delivery(
                first_arrivals(batch, "purchase_id", _VALUE_COLUMNS), batch_id
            )
            target.write(new_purchases.select(*PURCHASES.schema.names), batch_id)

    job.run(
        with_running_counts(purchases, ["purchase_id"]), deduplicate_batch, "update"
    )
    return target.read()


def purchase_dedup_bounded(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    retention: timedelta = DAY,
) -> DataFrame:
    """Deduplicate purchases by id, evicting ids from state after ``retention`` in event time.

    Unlike with a watermark, no purchase is dropped for being late: one whose id is not in state
    is emitted regardless of its age.
    """
    job = Job(spark, "purchase_dedup_bounded", data_dir, options)
    target = job.target(BatchLog)
    state_table = SnapshotTable(job.folder / "remembered")
    clock = EventClock(job.folder / "clock", retention)
    has_id = isnotnull("purchase_id")
    state_columns = ["purchase_id", "purchased_at"]

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        seen_ids = state_table.read_before(batch_id)
        observed, observation = observe_max_event_time(batch, "purchased_at")
        deduplicated = first_per_key(
            observed.where(has_id), ["purchase_id"], asc_nulls_last(*_VALUE_COLUMNS)
        )
        with cached(
            deduplicated.join(seen_ids, "purchase_id", "anti")
        ) as new_purchases:
            if options.target:
                # A custom target may not read the rows, but the clock blocks until they are read.
                consume(new_purchases.select())
            output = job.with_delivery(
                new_purchases.unionByName(batch.where(~has_id)), batch_id
            )
            target.write(output.select(*PURCHASES.schema.names), batch_id)
            retention_cutoff = clock.advance(
                batch_id, batch, "purchased_at", observation
            )
            # A union is written by its left side's session. The streaming session writes timestamps
            # with statistics, which let the next micro-batch skip row groups of expired ids.
            ids = new_purchases.select(*state_columns).union(seen_ids)
            state_table.write(
                ids.where(col("purchased_at") > retention_cutoff), batch_id
            )

    purchases = job.inputs.deliveries(PURCHASES, *PURCHASE.columns)
    state_table.create(purchases.select(*state_columns).schema)
    job.run(purchases, deduplicate_batch)
    return target.read()


def purchase_resend_audit(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """List duplicated purchases and the fields in which their duplicates conflict.

    The range from a purchase's first to last batch shows how long deduplication must retain ids.
    """
    purchases = Inputs(spark, data_dir, options).table(PURCHASES)
    row_count = count("*")

    def has_conflict(field: str) -> Column:
        return (F.min(field) != F.max(field)) | count(field).between(1, row_count - 1)

    conflicts = (
        when(has_conflict(name), name) for name in ("item", "purchased_at", "quantity")
    )
    return (
        purchases.dropna(subset="purchase_id")
        .groupBy("purchase_id")
        .agg(
            row_count.alias("copies"),
            F.min("batch_no").alias("first_batch_no"),
            F.max("batch_no").alias("last_batch_no"),
            nullif(concat_ws(",", *conflicts), lit("")).alias("conflicting_fields"),
        )
        .where(col("copies") > 1)
    )


def purchase_feed_outages(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    gap: timedelta = HOUR,
) -> DataFrame:
    """Publish the periods longer than ``gap`` with no purchases of any product.

    Such a gap usually indicates a producer outage. A late purchase may shorten or close it.
    """
    job = Job(spark, "purchase_feed_outages", data_dir, options, compact_state=True)
    purchases = job.inputs.stream(PURCHASES).dropna(subset="purchased_at")

    def find_outages(spans: DataFrame) -> DataFrame:
        return (
            find_inactivity_gaps(spans, [], gap)
            .dropna()
            .toDF("last_purchase_at", "next_purchase_at")
        )

    return job.publish(activity_spans(purchases, [], "purchased_at", gap), find_outages)
