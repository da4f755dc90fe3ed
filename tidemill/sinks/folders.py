"""Append-only Parquet sinks that use Spark's built-in file sink for exactly-once writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidemill.sinks.base import Sink
from tidemill.storage import Location


class ParquetAppendSink(Sink):
    """Appends a stream to a Parquet folder, partitioned by the ``partition_by`` columns."""

    def __init__(self, folder: Location, partition_by: Sequence[str] = ()) -> None:
        self.folder = folder
        self._partition_by = list(partition_by)
        self._schema: StructType | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self._schema = stream.schema
        writer = stream.writeStream.format("parquet").option(
            "path", self.folder.make_folder().path
        )
        return writer.partitionBy(*self._partition_by)

    def read(self) -> DataFrame:
        reader = self.folder.spark.read
        if self._schema is None:
            return reader.parquet(self.folder.path)
        return (
            reader.schema(self._schema)
            .parquet(self.folder.path)
            .select(*self._schema.names)
        )


class OutcomePartitionedSink(ParquetAppendSink):
    """Two tables side by side: ``outcome=accepted`` and ``outcome=rejected``.

    One pass over the stream fills both and one commit covers both, so a row is never in both
    or in neither. Each table stores only its own columns. Accepted rows get a subfolder per
    value of ``partition_by``, which must be among them. Rows that meet ``skip`` need nobody's
    attention; they are only accounted for, under ``outcome=skipped``.
    """

    def __init__(
        self,
        folder: Location,
        accept: Column,
        accepted: Sequence[str],
        rejected: Sequence[str],
        partition_by: Sequence[str] = (),
        skip: Column | bool = False,
    ) -> None:
        super().__init__(folder, ["outcome", *partition_by])
        fallback_outcome = when(lit(skip), "skipped").otherwise("rejected")
        self._outcome = when(accept, "accepted").otherwise(fallback_outcome)
        self._columns = {
            "accepted": accepted,
            "rejected": rejected,
            "skipped": rejected,
        }

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        column_names = dict.fromkeys(
            name for columns in self._columns.values() for name in columns
        )
        df = stream.withColumn("outcome", self._outcome)
        df = df.select("outcome", *map(self._masked, column_names))
        if len(self._partition_by) > 1:
            # Stop every task writing to every partition: merge small partitions, split large ones.
            df = df.hint("rebalance", *self._partition_by)
        return super().writer(df)

    def accepted(self) -> DataFrame:
        return self._table("accepted")

    def rejected(self) -> DataFrame:
        return self._table("rejected")

    def _masked(self, name: str) -> Column:
        outcomes = [
            outcome for outcome, columns in self._columns.items() if name in columns
        ]
        return when(col("outcome").isin(outcomes), col(name)).alias(name)

    def _table(self, outcome: str) -> DataFrame:
        return (
            self.read().where(col("outcome") == outcome).select(*self._columns[outcome])
        )
