"""Base classes and shared helpers for sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidemill.session import scoped_settings

BatchHandler = Callable[[DataFrame, int], None]

#: Sentinel batch ID for rows that exist in a table before the stream's first micro-batch.
BEFORE_FIRST_BATCH = -1

# Stateful queries disable adaptive query execution, but processing after the stateful operator
# is ordinary batch work that benefits from coalescing small partitions and splitting skewed ones.
_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def for_each_batch(stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Return a writer that calls ``handler(batch, batch_id)`` for every micro-batch."""

    def process_batch_with_aqe(batch: DataFrame, batch_id: int) -> None:
        with scoped_settings(batch.sparkSession, _BATCH_SETTINGS):
            handler(batch, batch_id)

    return stream.writeStream.foreachBatch(process_batch_with_aqe)


def consume(batch: DataFrame) -> None:
    """Evaluate a micro-batch with a no-op write. Query state advances only if the batch is read."""
    batch.write.format("noop").mode("append").save()


class Sink(ABC):
    """Base class for streaming output destinations."""

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer for ``stream``. The caller sets the output mode, trigger and checkpoint."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the sink."""


class BatchSink(Sink):
    """A sink that performs one bulk write per micro-batch."""

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. The same batch may be replayed after a failure."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream, self.write)
