"""Jobs that export a stream of car JSON files to topics, databases and data stores.

The ``car_lines`` feed is a directory of JSON files or a recording of their lines. Each job writes
to its own directory unless ``options.target`` specifies an external ``KafkaSink``, ``JdbcTable``,
``ConnectorTable`` or ``RowSink``, and returns the sink's contents after the run.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tidemill.functions.json import encode_record
from tidemill.functions.text import upper_case
from tidemill.operators.messages import to_messages
from tidemill.operators.parsing import (
    conform_to_schema,
    parse_json_file_records,
    parse_json_objects,
)
from tidemill.operators.ranking import latest_per_key
from tidemill.schemas import CAR, CAR_MESSAGE, RecordType
from tidemill.session import cached
from tidemill.sinks.adapters import ColumnMappingSink, DeduplicatingSink
from tidemill.sinks.base import BatchSink
from tidemill.sinks.jdbc import JdbcTable
from tidemill.sinks.row_writers import RowWriter
from tidemill.sinks.rows import ReadBack, RowSink
from tidemill.sinks.tables import BatchLog, UpsertTable
from tidemill.sources.feeds import CAR_LINES, CARS
from tidemill.streaming.feeding import LockstepPacing
from tidemill.streaming.job import Job
from tidemill.streaming.options import RUN_ONCE, RunOptions

logger = logging.getLogger(__name__)

CAR_TOPIC = "carsHistory"

# The subset of car fields written to the wide-column store.
STORED_CAR = CAR.only(["car_name", "horsepower"])
STORED_COLUMN_MAPPING = {field.column: field.name for field in STORED_CAR.fields}


def _read_car_stream(job: Job, record_type: RecordType = CAR) -> DataFrame:
    return parse_json_file_records(
        job.inputs.stream(CAR_LINES).select("line"), record_type
    )


def car_names_to_topic(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    topic: str = CAR_TOPIC,
) -> DataFrame:
    """Publish each car's name as a message, keyed by the name in upper case."""
    job = Job(spark, "car_names_to_topic", data_dir, options)
    cars = _read_car_stream(job, CAR.only(["car_name"]))
    name = col("car_name")
    return job.append(to_messages(cars, topic, upper_case(name), name), name=topic)


def car_json_to_topic(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    topic: str = CAR_TOPIC,
) -> DataFrame:
    """Publish each car's name, cylinders and horsepower as a JSON message, keyed by the name."""
    job = Job(spark, "car_json_to_topic", data_dir, options)
    cars = _read_car_stream(job, CAR_MESSAGE)
    messages = to_messages(cars, topic, col("car_name"), encode_record(CAR_MESSAGE))
    return job.append(messages, name=topic)


def cars_to_sql_table(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    url: str | None = None,
    table: str = "cars",
    user: str | None = None,
    password: str | None = None,
) -> DataFrame:
    """Append every micro-batch of cars to a relational table exactly once.

    ``url`` is the database's JDBC URL. If omitted, the job falls back to a Parquet table.
    """
    job = Job(spark, "cars_to_sql_table", data_dir, options)
    sink = (
        JdbcTable(spark, url, table, user, password)
        if url
        else job.target(BatchLog, table)
    )
    job.run(_read_car_stream(job), sink)
    return sink.read()


def cars_into_existing_table(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    columns: Mapping[str, str] = STORED_COLUMN_MAPPING,
) -> DataFrame:
    """Append streamed cars to an existing table using a column mapping.

    The table is ``options.target``, and ``columns`` maps each car column to load to its target
    column. The table's schema is preserved, and unmapped columns are set to null. An invalid
    mapping is rejected before any row is written.
    """
    if options.target is None:
        raise ValueError("name the existing table as the target")
    job = Job(
        spark, "cars_into_existing_table", data_dir, replace(options, target=None)
    )
    sink = ColumnMappingSink(options.target, CAR.table_schema, columns)
    job.run(
        _read_car_stream(job, CAR.only(columns)),
        DeduplicatingSink(sink, job.folder / "receipts"),
    )
    return sink.read()


def car_store_append(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Append the name and horsepower of each car to a store, one bulk write per micro-batch.

    For an external store, set the target to ``create_cassandra_sink(...)`` or any ``ConnectorTable``.
    """
    job = Job(spark, "car_store_append", data_dir, options)
    store = job.target(BatchLog, "store")
    job.run(_read_car_stream(job, STORED_CAR), store)
    return store.read()


def car_store_row_writer(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    writer: RowWriter | None = None,
    read_back: ReadBack | None = None,
) -> DataFrame:
    """Write each car's name and horsepower row by row, skipping cars with a null name.

    ``StatementWriter`` inserts into any DB-API database using bound parameters. ``writer`` must be
    passed with ``read_back``, which returns the store's contents. If both are omitted, the job
    falls back to JSON files.
    """
    if bool(writer) != bool(read_back):
        raise ValueError("give a writer together with a read_back for its store")
    job = Job(spark, "car_store_row_writer", data_dir, options)
    store = (
        RowSink(writer, read_back)
        if writer
        else job.target(RowSink.to_json_files, "store")
    )
    job.run(_read_car_stream(job, STORED_CAR).where(col("car_name").isNotNull()), store)
    return store.read()


def car_store_upsert(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE, *, runs: int = 2
) -> DataFrame:
    """Upsert cars into a store keyed by name, keeping the latest record for each name.

    Cars with a null or empty name go to the ``rejects`` table. Pending input batches are loaded
    over ``runs`` runs, each resuming from the previous run's checkpoint.
    """
    job = Job(spark, "car_store_upsert", data_dir, options)
    store = UpsertTable(
        job.folder / "store", lambda df: latest_per_key(df, ["car_name"], ["line_id"])
    )
    rejects = BatchLog(job.folder / "rejects")
    has_key = coalesce("car_name", lit("")) != ""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            store.write(batch.where(has_key), batch_id)
            rejects.write(batch.where(~has_key), batch_id)

    cars = parse_json_file_records(
        job.inputs.deliveries(CAR_LINES, "line_id", "line"), STORED_CAR
    )
    pacing = LockstepPacing(runs, one_by_one=False)
    job.run(cars.select(*STORED_CAR.columns, "line_id"), upsert_batch, feeding=pacing)
    return store.read()


def car_fanout(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    targets: Mapping[str, BatchSink] | None = None,
) -> DataFrame:
    """Fan out one car stream to a table, a store and a topic, and compare their contents.

    Committed micro-batches are tracked per sink. After a failure between two writes, the batch
    is retried only for sinks that have not committed it. ``targets`` overrides any of ``table``,
    ``store`` and ``topic``. Returns summary metrics per sink and input batch.
    """
    job = Job(spark, "car_fanout", data_dir, options)
    projections = {
        "table": CAR.columns,
        "store": STORED_CAR.columns,
        "topic": [
            col("car_name").alias("message_key"),
            encode_record(CAR_MESSAGE).alias("message_value"),
        ],
    }
    sinks = {
        name: (targets or {}).get(name) or BatchLog(job.folder / name)
        for name in projections
    }
    sinks = {
        name: DeduplicatingSink(sink, job.folder / "receipts" / name)
        for name, sink in sinks.items()
    }

    def write_to_sinks(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            for name, columns in projections.items():
                sinks[name].write(batch.select("batch_no", *columns), batch_id)

    lines = job.inputs.numbered(CAR_LINES).stream(CAR_LINES).select("batch_no", "line")
    job.run(parse_json_file_records(lines, CAR), write_to_sinks)

    sink_contents = {name: sink.read() for name, sink in sinks.items()}
    messages = sink_contents["topic"].withColumnRenamed("message_value", "line")
    sink_contents["topic"] = parse_json_objects(messages, STORED_CAR)
    labelled_dfs = (
        df.select(lit(name).alias("target"), "batch_no", *STORED_CAR.columns)
        for name, df in sink_contents.items()
    )
    return (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("target", "batch_no")
        .agg(
            count("*").alias("row_count"),
            count("car_name").alias("named_rows"),
            F.sum("horsepower").alias("horsepower_sum"),
        )
    )


def car_rows_replay(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Replay stored cars as a stream for reprocessing, one input batch per micro-batch.

    Rows are conformed to the car schema, which is logged. The replay ends when the queue is
    empty or ``options.time_limit_seconds`` has elapsed. Use an ``InMemorySource`` to replay rows
    supplied by the caller.
    """
    job = Job(spark, "car_rows_replay", data_dir, options)
    cars = conform_to_schema(
        job.inputs.deliveries(CARS, *CARS.schema.names), CARS.schema
    )
    logger.info("replaying cars with the schema\n%s", cars.schema.treeString())

    def add_batch_id(batch: DataFrame, batch_id: int) -> DataFrame:
        batch_id_col = lit(batch_id).cast("bigint").alias("micro_batch")
        return batch.select("car_id", batch_id_col, *CAR.columns)

    return job.append_batches(cars, add_batch_id)
