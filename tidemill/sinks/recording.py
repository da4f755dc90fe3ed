"""A sink that records a raw feed along with its ingestion metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tidemill.operators.joins import lookup_join
from tidemill.session import cached
from tidemill.sinks.base import BatchSink
from tidemill.sinks.ledger import CommitLog
from tidemill.sources.feeds import Feed
from tidemill.sources.files import ParquetSource
from tidemill.storage import Location

# Sequence number columns that record the arrival order of a feed's rows.
_SEQUENCE_COLUMNS = ("line_id", "car_id")


class RecordingSink(BatchSink):
    """Records a :meth:`Source.arrivals` stream as Parquet.

    Each micro-batch is published atomically to its own folder. Rows get sequence numbers that
    increase across batches, in file and line order. The next sequence number is persisted in
    ``log_folder``.
    """

    def __init__(self, feed: Feed, folder: Location, log_folder: Location) -> None:
        self.source = ParquetSource(folder.make_folder().path)
        self._feed = feed
        self._folder = folder
        self._numbers = CommitLog(log_folder)
        if folder.has_children() and not self._numbers.batch_ids:
            raise FileExistsError(
                f"{folder.path} was not recorded from {log_folder.parent.path}"
            )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch_folder = self._folder / f"batch_no={batch_id}"
        if batch_folder.exists():
            return
        start_id = (self._numbers.latest(before=batch_id) or {}).get("next", 0)
        staging_folder = self._folder.new_child("_draft")
        columns = [name for name in self._feed.schema.names if name != "batch_no"]
        order_columns = {
            "_task": spark_partition_id(),
            "_place": monotonically_increasing_id(),
        }
        with cached(batch.withColumns(order_columns)) as df:
            self._numbers.save(batch_id, {"next": start_id + df.count()})
            _add_sequence_numbers(df, start_id).select(*columns).write.parquet(
                staging_folder.path
            )
        staging_folder.move_to(batch_folder)

    def read(self) -> DataFrame:
        return self.source.table(self._folder.spark, self._feed)


def _add_sequence_numbers(df: DataFrame, start_id: int) -> DataFrame:
    """Assign sequence numbers from ``start_id``, sorting only one row per origin and partition."""
    keys = ["origin", "_task"]
    row_count = count("*")
    offset = (
        start_id
        + F.sum(row_count).over(Window.orderBy(*keys))
        - row_count
        - F.min("_place")
    )
    joined_df = lookup_join(df, df.groupBy(*keys).agg(offset.alias("_shift")), keys)
    return joined_df.withColumns(
        dict.fromkeys(_SEQUENCE_COLUMNS, col("_place") + col("_shift"))
    )
