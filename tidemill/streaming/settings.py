"""Spark settings for streaming queries: late data policies, state stores and checkpoints."""

from __future__ import annotations

import math
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import SparkSession

from tidemill.storage import Location

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_MULTIPLE_STATEFUL_KEY = "spark.sql.streaming.statefulOperator.allowMultiple"
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
_TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# RocksDB keeps state off-heap, so it can exceed available memory, and checkpoints only changes.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    _TRACK_STATE_ROWS_KEY: "false",
    # With this format, a join needs one RocksDB instance per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

#: Tracking row counts costs RocksDB a read before every write, so only monitored queries enable it.
TRACK_STATE_ROWS_SETTINGS = {_TRACK_STATE_ROWS_KEY: "true"}

# On a mounted file system, the default checkpoint file manager spawns several processes per
# rename. Spark's checksums are redundant because Hadoop already writes one for every file.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Each state partition writes files every micro-batch, so it needs enough data to justify the cost.
_MIN_BYTES_PER_PARTITION = 256 << 10
_MAX_BYTES_PER_PARTITION = 256 << 20
_MAX_PARTITIONS = 1 << 15


class LateDataPolicy(Enum):
    """Determines which watermark is used to drop late rows.

    ``STRICT``: use the current watermark, computed from all earlier micro-batches.

    ``GRACE``: use the previous watermark, so late rows are accepted for one extra micro-batch.

    ``STRICT_CHAINED``: like ``STRICT``, for queries with multiple stateful operators. Spark only
    supports ``GRACE`` semantics for these, so a no-data micro-batch after each input batch lets the
    watermark catch up. On a live feed that is never idle, this behaves like ``GRACE``.
    """

    STRICT = "strict"
    GRACE = "grace"
    STRICT_CHAINED = "strict_chained"

    def has_idle_batches(self, in_lockstep: bool) -> bool:
        """Return whether windows close in a no-data micro-batch before the next input."""
        return self is LateDataPolicy.STRICT_CHAINED or (
            self is LateDataPolicy.STRICT and not in_lockstep
        )

    def settings(self, in_lockstep: bool) -> dict[str, str]:
        return {
            _MULTIPLE_STATEFUL_KEY: str(self is not LateDataPolicy.STRICT).lower(),
            _NO_DATA_BATCHES_KEY: str(self.has_idle_batches(in_lockstep)).lower(),
        }


@dataclass(frozen=True)
class StateLayout:
    """The partition count and state store backend (on-heap or RocksDB) for a query."""

    partitions: int
    on_heap: bool = False

    @classmethod
    def for_input(
        cls, spark: SparkSession, input_bytes: int, num_batches: int, is_compact: bool
    ) -> StateLayout:
        """Choose a layout for ``input_bytes`` of input split across ``num_batches`` micro-batches.

        *Compact* state receives only a few rows per task, so it stays on-heap and needs far fewer
        partitions.
        """
        min_partitions = max(1, math.ceil(input_bytes / _MAX_BYTES_PER_PARTITION))
        if is_compact:
            return cls(math.isqrt(min_partitions), on_heap=True)
        cores = spark.sparkContext.defaultParallelism
        parallelism = min(
            cores, math.ceil(input_bytes / num_batches / _MIN_BYTES_PER_PARTITION)
        )
        return cls(min(max(min_partitions, parallelism), _MAX_PARTITIONS))

    def store_settings(self, checkpoint: Location) -> dict[str, str]:
        """Return the Spark settings for the state store and for checkpointing to ``checkpoint``."""
        checkpoint_settings = (
            _MOUNTED_CHECKPOINT_SETTINGS if checkpoint.scheme == "file" else {}
        )
        return checkpoint_settings | ({} if self.on_heap else _ROCKSDB_SETTINGS)
