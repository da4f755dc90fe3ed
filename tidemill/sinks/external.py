"""Sinks for external systems accessed through Spark connectors, plus a console sink."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, get, lit, map_entries
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidemill.functions.text import decode_utf8
from tidemill.session import cached
from tidemill.sinks.base import BatchSink
from tidemill.sources.rows import create_empty_dataframe

_DELIVERY_COLUMN = "batch_no"


class ConnectorTable(BatchSink):
    """Writes to any batch data source with one bulk append per micro-batch.

    A replayed micro-batch is appended again. This is idempotent for stores that upsert by key,
    such as wide-column stores.
    """

    def __init__(
        self, spark: SparkSession, data_source: str, options: Mapping[str, str]
    ) -> None:
        self._spark = spark
        self.data_source = data_source
        self.options = dict(options)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.format(self.data_source).options(**self.options).mode(
            "append"
        ).save()

    def read(self) -> DataFrame:
        return self._spark.read.format(self.data_source).options(**self.options).load()


def create_cassandra_sink(
    spark: SparkSession,
    keyspace: str,
    table: str,
    options: Mapping[str, str] | None = None,
) -> ConnectorTable:
    """Create a Cassandra table sink. Requires the Spark Cassandra connector on the classpath."""
    connector_options = {"keyspace": keyspace, "table": table, **(options or {})}
    return ConnectorTable(spark, "org.apache.spark.sql.cassandra", connector_options)


class KafkaSink(BatchSink):
    """Writes ``message_key`` and ``message_value`` to a Kafka topic with at-least-once delivery.

    Requires the ``spark-sql-kafka-0-10`` package, which caches one producer per executor.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self.topic = topic
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def records(self, messages: DataFrame) -> DataFrame:
        """Convert ``messages`` to Spark's Kafka sink schema, with any ``batch_no`` as a header."""
        columns = [
            lit(self.topic).alias("topic"),
            col("message_key").alias("key"),
            col("message_value").alias("value"),
        ]
        if _DELIVERY_COLUMN in messages.columns:
            batch_no = col(_DELIVERY_COLUMN).cast("string").cast("binary")
            columns.append(
                map_entries(create_map(lit(_DELIVERY_COLUMN), batch_no)).alias(
                    "headers"
                )
            )
        return messages.select(*columns)

    def messages(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records back to messages; the inverse of :meth:`records`.

        For a given key, ``message_no`` increases over time.
        """
        header = get(
            F.filter("headers", lambda header: header["key"] == _DELIVERY_COLUMN), 0
        )
        return records.select(
            "topic",
            decode_utf8(col("key")).alias("message_key"),
            decode_utf8(col("value")).alias("message_value"),
            col("offset").alias("message_no"),
            header["value"].cast("string").try_cast("int").alias(_DELIVERY_COLUMN),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.records(stream).writeStream.format("kafka").options(**self.options)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.records(batch).write.format("kafka").options(**self.options).mode(
            "append"
        ).save()

    def read(self) -> DataFrame:
        options = self.options | {"subscribe": self.topic, "includeHeaders": "true"}
        return self.messages(self._spark.read.format("kafka").options(**options).load())


class ConsoleSink(BatchSink):
    """Prints the first rows of every micro-batch without storing any data."""

    def __init__(self, spark: SparkSession, num_rows: int = 20) -> None:
        self._spark = spark
        self._rows = num_rows
        self._schema = StructType()

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self._schema = batch.schema
        with cached(batch):
            # count() forces full evaluation; show() alone would leave the state partially updated.
            print(f"Micro-batch {batch_id}: {batch.count()} rows")
            batch.show(self._rows, truncate=False)

    def read(self) -> DataFrame:
        return create_empty_dataframe(self._spark, self._schema)
