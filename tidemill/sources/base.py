"""The common interface for data sources."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemill.sources.feeds import TOPIC_RECORDS, Feed


@dataclass(frozen=True)
class Subscription:
    """Consumer subscription settings. ``topic`` is a comma-separated list, or None for all topics.

    ``starting_offsets`` applies only to a job's first run; restarts resume from the checkpoint.
    """

    topic: str | None = None
    group_id: str | None = None
    starting_offsets: str = "latest"


class Source(ABC):
    """Base class for sources that a feed can be read from."""

    #: Whether rows include the ingestion metadata needed to replay them.
    is_recording = False

    @abstractmethod
    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read the feed as a streaming DataFrame."""

    def arrivals(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Stream the feed with an ``origin`` column that orders each batch's splits by arrival."""
        return self.stream(spark, feed).withColumn("origin", lit(0))

    def table(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read the feed's current contents as a static DataFrame."""
        raise ValueError(
            f"{feed.name} can only be streamed from a {type(self).__name__}"
        )

    def subscribe(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        """Stream topic records. Recordings are read in full, regardless of starting offsets."""
        df = self.stream(spark, TOPIC_RECORDS)
        topic = subscription.topic
        return df if topic is None else df.where(col("topic").isin(topic.split(",")))

    def size(self, spark: SparkSession) -> int | None:
        """Return the input size in bytes, or None if it is unknown."""
        return None
