"""Network sources: TCP text sockets and Kafka."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemill.functions.text import decode_utf8
from tidemill.operators.parsing import parse_json_objects
from tidemill.sources.base import Source, Subscription
from tidemill.sources.feeds import TOPIC_RECORDS, Feed

# Maps Spark's Kafka source columns to their names in the topic records feed.
KAFKA_COLUMN_MAPPING = {
    "key": "record_key",
    "value": "record_value",
    "topic": "topic",
    "partition": "partition_no",
    "offset": "record_offset",
    "timestamp": "record_time",
    "timestampType": "time_type",
}

# Matches all topics except Kafka's internal ones, whose names begin with two underscores.
_ALL_TOPICS_PATTERN = "(?!__).*"

_ALL_TOPICS_FROM_EARLIEST = Subscription(starting_offsets="earliest")


@dataclass(frozen=True)
class SocketSource(Source):
    """Reads lines from a TCP socket. Sockets are not replayable, so use this only for testing."""

    host: str
    port: int

    def reader_options(self) -> dict[str, str]:
        return {"host": self.host, "port": str(self.port), "includeTimestamp": "true"}

    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        socket_df = (
            spark.readStream.format("socket").options(**self.reader_options()).load()
        )
        return _lines_to_feed(socket_df.toDF("line", "received_at"), feed)


@dataclass(frozen=True)
class KafkaSource(Source):
    """Reads records from a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to Spark's Kafka source. Both ``options`` and ``topic`` override a
    job's subscription. Feeds other than ``TOPIC_RECORDS`` require ``topic`` and read its record
    values as input lines.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    topic: str | None = None

    def reader_options(self, subscription: Subscription) -> dict[str, str]:
        topic = self.topic or subscription.topic
        group_id = subscription.group_id
        return {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": subscription.starting_offsets,
            **(
                {"subscribe": topic}
                if topic
                else {"subscribePattern": _ALL_TOPICS_PATTERN}
            ),
            **({"kafka.group.id": group_id} if group_id else {}),
            **self.options,
        }

    def subscribe(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.reader_options(subscription)
        )
        return as_topic_records(reader.load())

    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        return self.as_feed(self.subscribe(spark, _ALL_TOPICS_FROM_EARLIEST), feed)

    def table(self, spark: SparkSession, feed: Feed) -> DataFrame:
        reader = spark.read.format("kafka").options(
            **self.reader_options(_ALL_TOPICS_FROM_EARLIEST)
        )
        return self.as_feed(as_topic_records(reader.load()), feed)

    def as_feed(self, records_df: DataFrame, feed: Feed) -> DataFrame:
        """Convert topic records to ``feed`` rows, dropping tombstones when decoding lines."""
        if feed == TOPIC_RECORDS:
            return records_df
        if not self.topic:
            raise ValueError(f"name the topic that holds {feed.name}")
        line = decode_utf8(col("record_value")).alias("line")
        lines_df = records_df.select(line, col("record_time").alias("received_at"))
        return _lines_to_feed(lines_df.dropna(subset="line"), feed)


def _lines_to_feed(lines_df: DataFrame, feed: Feed) -> DataFrame:
    return (
        parse_json_objects(lines_df.select("line"), feed.record)
        if feed.record
        else lines_df
    )


def as_topic_records(df: DataFrame) -> DataFrame:
    """Rename Spark's Kafka source columns to match the topic records schema."""
    return df.select(
        *(col(name).alias(alias) for name, alias in KAFKA_COLUMN_MAPPING.items())
    )
