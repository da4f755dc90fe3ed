"""Replay a recorded table as a stream, with control over the contents of each micro-batch."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, percentile_approx, when

from tidemill.functions.time import floor_divide
from tidemill.session import default_settings
from tidemill.storage import (
    PARQUET_SETTINGS,
    Location,
    ManagedFolder,
    create_scratch_folder,
)

# Small row groups let many tasks read a batch in parallel even if only a few tasks wrote it.
_STAGING_OPTIONS = {"parquet.block.size": str(8 << 20), "compression": "zstd"}

# Fraction of rows at each end of a range treated as outliers, such as those with a wrong year.
_OUTLIER_FRACTION = 0.005


class ReplayRelease(NamedTuple):
    """Metadata for partitions moved into the inbox together, encoded in their directory name.

    As of this release, all rows with ``batch_no <= last_delivery`` and ``parcel <= until`` have
    been released.
    """

    number: int
    last_delivery: int
    parcels: int
    until: int = 0

    @classmethod
    def from_name(cls, name: str) -> ReplayRelease:
        return cls(*map(int, name.rpartition("-")[0].split("_")))

    @property
    def label(self) -> str:
        return "_".join(map(str, self))


class TimeOrder(NamedTuple):
    """Replay pending rows by the integer ``position``, in approximately ``slices`` time slices."""

    position: Column
    slices: int


class Replay:
    """A queue of staged partitions that feeds the input directory (inbox) of a file stream.

    :meth:`stage` writes the rows partitioned by ``parcel``. :meth:`release` moves partitions into
    the inbox as one *release*, which the stream reads as a unit. Release names record which source
    batches have been consumed, so a later run on the same ``folder`` stages only new ones.

    Each partition is one source batch (``batch_no``) of ``table``, or one time slice if ``order``
    is set.
    """

    def __init__(
        self,
        table: DataFrame,
        order: TimeOrder | None = None,
        folder: Location | None = None,
    ) -> None:
        self._table = table
        self._order = order
        self._scratch = (
            None if folder else create_scratch_folder(table.sparkSession, "replay")
        )
        folder = folder or self._scratch
        self.inbox = (folder / "inbox").make_folder()
        self._staged = folder.new_child("staged")
        self._queue: list[int] = []
        self._last_sliced: int | None = None
        self._drops = sorted(map(ReplayRelease.from_name, self.inbox.children()))
        self._own_drops: list[ManagedFolder] = []

    @property
    def has_begun(self) -> bool:
        return bool(self._drops)

    @property
    def waiting(self) -> int:
        """The number of staged partitions that have not been released yet."""
        return len(self._queue)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the released rows."""
        reader = self.inbox.spark.readStream.schema(self._table.schema)
        return reader.option("recursiveFileLookup", "true").parquet(self.inbox.path)

    def delivery_of(self, release_id: int) -> int | None:
        """Return the last ``batch_no`` of a release. In lockstep, its ID is the micro-batch ID."""
        return next(
            (r.last_delivery for r in reversed(self._drops) if r.number == release_id),
            None,
        )

    @property
    def is_overtaken(self) -> bool:
        """Whether a new source batch contains rows older than the current replay position."""
        if not (self._order and self._drops):
            return False
        last_release = self._drops[-1]
        is_new = col("batch_no") > last_release.last_delivery
        return not self._table.where(
            is_new & (self._order.position < last_release.until)
        ).isEmpty()

    def stage(self) -> None:
        """Stage all rows that previous runs have not released."""
        df, batch_no = self._table, col("batch_no")
        if self._drops:
            last_release = self._drops[-1]
            is_pending = (
                self._order.position > last_release.until if self._order else lit(False)
            )
            df = df.where((batch_no > last_release.last_delivery) | is_pending)
        df = self._sliced(df) if self._order else df.withColumn("parcel", batch_no)
        with default_settings(df.sparkSession, PARQUET_SETTINGS):
            df.write.partitionBy("parcel").options(**_STAGING_OPTIONS).parquet(
                self._staged.path
            )
        self._queue = sorted(
            int(name.partition("=")[2]) for name in self._staged.children()
        )

    def release(self, count: int = 1) -> None:
        """Move the next ``count`` staged partitions into the inbox as a single release."""
        partition_ids, self._queue = self._queue[:count], self._queue[count:]
        release_dir, *other_dirs = (
            self._staged / f"parcel={partition_id}" for partition_id in partition_ids
        )
        for partition_dir in other_dirs:
            partition_dir.move_to(release_dir / partition_dir.name)
        last_batch_no = self._last_sliced if self._order else partition_ids[-1]
        self._hand_over(
            release_dir, last_batch_no, len(partition_ids), partition_ids[-1]
        )

    def release_nothing(self) -> None:
        """Trigger one empty micro-batch so that the query applies its latest watermark."""
        if self._drops and (last_release := self._drops[-1]).parcels:
            release_dir = self._staged / "nothing"
            (release_dir / "empty").write_text("")
            self._hand_over(
                release_dir, last_release.last_delivery, 0, last_release.until
            )

    def close(self, is_processed: bool) -> None:
        """Delete this run's copies of the data. All queries reading the inbox must be stopped.

        Later runs need the last two releases, which record the position, and any unprocessed ones.
        """
        obsolete_dirs = [self._staged, *(self._own_drops[:-2] if is_processed else [])]
        for folder in [self._scratch] if self._scratch else obsolete_dirs:
            folder.discard()

    def _hand_over(
        self, release_dir: Location, last_batch_no: int, num_partitions: int, until: int
    ) -> None:
        release = ReplayRelease(
            self._drops[-1].number + 1 if self._drops else 0,
            last_batch_no,
            num_partitions,
            until,
        )
        self._drops.append(release)
        self._own_drops.append(self.inbox.new_child(release.label))
        release_dir.move_to(self._own_drops[-1])

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add a ``parcel`` column holding the upper bound of each row's time slice.

        Boundaries are based on percentiles, so a few outliers cannot widen the slices. Low
        outliers go into the first slice, and high outliers into an extra slice at the end.
        """
        position, num_slices = self._order
        bounds, max_position, self._last_sliced = df.agg(
            percentile_approx(position, [_OUTLIER_FRACTION, 1 - _OUTLIER_FRACTION]),
            F.max(position),
            F.max("batch_no"),
        ).first()
        low, high = bounds or (0, 0)
        slice_width = (high - low) // num_slices + 1
        slices_from_end = floor_divide(
            lit(high) - greatest(position, lit(low)), slice_width
        )
        slice_end = when(position > high, max_position).otherwise(
            lit(high) - slices_from_end * slice_width
        )
        # Slices span input files, so without a rebalance every task would write to every partition.
        return df.withColumn("parcel", slice_end).hint("rebalance", "parcel")
