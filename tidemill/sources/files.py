"""File-based sources: Parquet recordings and folders of text or JSON Lines files."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamReader

from tidemill.operators.parsing import parse_json_file_records
from tidemill.sources.base import Source
from tidemill.sources.feeds import Feed
from tidemill.storage import Location

# Limit the micro-batch size so that progress is checkpointed while processing a backlog.
_BATCH_BYTES_PER_CORE = 256 << 20


def _create_stream_reader(
    spark: SparkSession, options: Mapping[str, str]
) -> DataStreamReader:
    # By default, Spark ignores new files more than a week older than the latest file it has seen.
    defaults = {"maxFileAge": "100000d"}
    if "maxfilespertrigger" not in map(str.lower, options):
        num_cores = spark.sparkContext.defaultParallelism
        defaults["maxBytesPerTrigger"] = str(_BATCH_BYTES_PER_CORE * num_cores)
    return spark.readStream.options(**defaults).options(**options)


@dataclass(frozen=True)
class ParquetSource(Source):
    """Reads a Parquet file or landing folder. ``options`` are passed to the stream reader."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    is_recording = True

    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        reader = _create_stream_reader(spark, self.options).schema(feed.schema)
        location = Location(spark, self.path)
        if not location.is_file():
            return reader.parquet(self.path)
        # Streaming reads require a folder or a glob, so express the single file as a glob.
        escaped_name = re.sub(r"(\W)", r"\\\1", location.name)
        return reader.parquet((location.parent / f"{{{escaped_name}}}").path)

    def table(self, spark: SparkSession, feed: Feed) -> DataFrame:
        reader = spark.read if feed.is_inferred else spark.read.schema(feed.schema)
        return reader.parquet(self.path)

    def size(self, spark: SparkSession) -> int:
        return Location(spark, self.path).size()


@dataclass(frozen=True)
class LineFileSource(Source):
    """Reads a landing folder of text or JSON files with one record per line.

    Raw line feeds have the columns ``line`` and ``received_at`` (the file's modification time).
    Typed feeds are parsed into the columns of their record type.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        return _text_to_feed(
            _create_stream_reader(spark, self.options).text(self.path), feed
        )

    def arrivals(self, spark: SparkSession, feed: Feed) -> DataFrame:
        metadata_fields = ("file_modification_time", "file_path", "file_block_start")
        origin = struct(*(f"_metadata.{name}" for name in metadata_fields)).alias(
            "origin"
        )
        return _text_to_feed(
            _create_stream_reader(spark, self.options).text(self.path), feed, origin
        )

    def table(self, spark: SparkSession, feed: Feed) -> DataFrame:
        if not feed.is_inferred:
            return _text_to_feed(spark.read.text(self.path), feed)
        inferred_df = spark.read.json(self.path)
        return inferred_df.select(
            *(col(f.name).alias(f.column) for f in feed.record.fields)
        )

    def size(self, spark: SparkSession) -> int:
        return Location(spark, self.path).size()


def _text_to_feed(text: DataFrame, feed: Feed, *more: Column) -> DataFrame:
    line = col("value").alias("line")
    if feed.record:
        return parse_json_file_records(text.select(line, *more), feed.record)
    return text.select(
        col("_metadata.file_modification_time").alias("received_at"), line, *more
    )


def find_feed_source(data: Location, feed: Feed, options: Mapping[str, str]) -> Source:
    """Return a source for ``<feed>.parquet`` in ``data``, falling back to the ``<feed>`` folder."""
    recording = data / f"{feed.name}.parquet"
    folder = data / feed.name
    if recording.exists():
        return ParquetSource(recording.path, options)
    if folder.exists():
        return LineFileSource(folder.path, options)
    raise FileNotFoundError(f"found neither {recording.path} nor {folder.path}")
