"""Feed sources backed by a caller-provided DataFrame or in-memory rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidemill.operators.parsing import conform_to_schema
from tidemill.sources.base import Source
from tidemill.sources.feeds import Feed
from tidemill.storage import create_scratch_folder


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


@dataclass(frozen=True)
class InMemorySource(Source):
    """A source backed by a DataFrame or a list of tuples with the recorded feed's columns."""

    rows: DataFrame | Iterable[Sequence]

    is_recording = True

    def table(self, spark: SparkSession, feed: Feed) -> DataFrame:
        if isinstance(self.rows, DataFrame):
            return conform_to_schema(self.rows, feed.schema)
        return spark.createDataFrame(self.rows, feed.schema)

    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        folder = create_scratch_folder(spark, feed.name)
        self.table(spark, feed).write.parquet(folder.path)
        return spark.readStream.schema(feed.schema).parquet(folder.path)
