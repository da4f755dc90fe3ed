"""Schema inference, validation and drift detection for JSON feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tidemill.operators.inference import (
    profile_fields,
    find_schema_issues,
    schema_from_profile,
)
from tidemill.operators.parsing import parse_and_validate_json_lines
from tidemill.schemas import BAND, CAR, PLAYER
from tidemill.sinks.folders import OutcomePartitionedSink
from tidemill.sinks.tables import SnapshotTable
from tidemill.sources.feeds import BAND_LINES, CAR_LINES, GUITAR_LINES, PLAYER_LINES
from tidemill.storage import Location
from tidemill.streaming.job import Job
from tidemill.streaming.options import RUN_ONCE, RunOptions


def json_schema_inference(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Infer the fields of the band, player and guitar feeds from a full scan of each feed.

    The field profiles are saved so streams can load a schema with :func:`load_inferred_schema`.
    """
    job = Job(spark, "json_schema_inference", data_dir, options)
    profiles = []
    for feed in (BAND_LINES, PLAYER_LINES, GUITAR_LINES):
        profile_table = SnapshotTable(job.folder / feed.name)
        profile_table.write(
            profile_fields(job.inputs.table(feed)), profile_table.ledger.next_id
        )
        profiles.append(
            profile_table.read().select(lit(feed.name).alias("source_table"), "*")
        )
    return reduce(DataFrame.unionByName, profiles).drop("value_type")


def load_inferred_schema(
    spark: SparkSession, work_dir: str, feed_name: str
) -> StructType:
    """Load the latest schema that :func:`json_schema_inference` saved for a feed in ``work_dir``."""
    profile_table = SnapshotTable(
        Location(spark, work_dir) / "json_schema_inference" / feed_name
    )
    return schema_from_profile(profile_table.read())


def stream_schema_drift(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Publish, per input batch, the band and player fields that parsing ignores or sets to null."""
    job = Job(spark, "stream_schema_drift", data_dir, options)
    inputs = job.inputs.numbered(BAND_LINES, PLAYER_LINES)
    band_issues, player_issues = (
        find_schema_issues(inputs.stream(feed), schema).withColumn(
            "source_table", lit(feed.name)
        )
        for feed, schema in [(BAND_LINES, BAND), (PLAYER_LINES, PLAYER)]
    )
    drift_report = (
        band_issues.unionByName(player_issues)
        .groupBy("source_table", "batch_no", "field_name", "issue")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
    return job.publish(drift_report)


def car_schema_validation(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Validate streamed records against the car schema and quarantine invalid lines.

    Returns the validation result for every line. Typed records are written to
    ``cars/outcome=accepted`` and the raw text of invalid lines to ``cars/outcome=rejected``.
    """
    job = Job(spark, "car_schema_validation", data_dir, options)
    result_columns = ["line_id", "status", "bad_fields"]
    sink = OutcomePartitionedSink(
        job.folder / "cars",
        accept=col("status") == "ok",
        accepted=["line_id", "status", *CAR.columns],
        rejected=[*result_columns, "line"],
        skip=col("status") == "blank",
    )
    required_columns = ["car_name", "model_year", "origin"]
    lines = job.inputs.numbered(CAR_LINES).stream(CAR_LINES)
    job.run(parse_and_validate_json_lines(lines, CAR, required_columns), sink)
    return sink.read().select(*result_columns)
