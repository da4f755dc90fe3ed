"""Parquet tables that support streaming appends, overwrites and merges.

Spark's file sink can only append. These tables write each micro-batch to a new folder and
then register that folder in a commit log. Readers follow the log, so they never see partial
writes, and replaying a micro-batch is idempotent.
"""

from __future__ import annotations

from abc import abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType

from tidemill.operators.joins import broadcast_if_small
from tidemill.sinks.base import BEFORE_FIRST_BATCH, BatchSink, consume
from tidemill.sinks.ledger import CommitEntry, CommitLog
from tidemill.sources.rows import create_empty_dataframe
from tidemill.storage import Location, ManagedFolder

#: Reduces a DataFrame to one row per key, keeping its columns. Must accept its own output as input.
Combine = Callable[[DataFrame], DataFrame]


class TableParts:
    """Manages a table's Parquet folders (*parts*), identified by paths relative to ``folder``."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._own_folders: dict[str, ManagedFolder] = {}

    def scan(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        spark = self.folder.spark
        if not parts:
            return create_empty_dataframe(spark, schema)
        return spark.read.schema(schema).parquet(
            *((self.folder / part).path for part in parts)
        )

    def write(self, df: DataFrame, batch_id: int) -> str:
        folder = self._new_folder(batch_id)
        df.write.parquet(folder.path)
        return folder.name

    def write_days(self, df: DataFrame, day: str, batch_id: int) -> list[str]:
        """Write ``df`` partitioned by the date column ``day`` and return the partition paths."""
        folder = self._new_folder(batch_id)
        output_df = df.withColumn("part_day", self.day_name(day))
        output_df.write.partitionBy("part_day").parquet(folder.path)
        return [f"{folder.name}/{name}" for name in folder.children()]

    @staticmethod
    def day_name(day: str) -> Column:
        return coalesce(col(day).cast("string"), lit("none"))

    @staticmethod
    def day_of(part: str) -> str:
        return part.partition("=")[2]

    def attempts(self, batch_ids: Iterable[int]) -> dict[int, list[str]]:
        """Map each batch ID to the folders of its write attempts, using one directory listing."""
        folders_by_prefix = defaultdict(list)
        for name in self.folder.children():
            folders_by_prefix[name.rpartition("-")[0]].append(name)
        return {
            batch_id: folders_by_prefix[f"batch{batch_id}"] for batch_id in batch_ids
        }

    def retire(self, active_parts: Iterable[str]) -> None:
        """Delete folders created by this run that contain none of the ``active_parts``."""
        active_folders = {part.partition("/")[0] for part in active_parts}
        for name in self._own_folders.keys() - active_folders:
            self._own_folders.pop(name).discard()

    def keep_all(self) -> None:
        self._own_folders.clear()

    def _new_folder(self, batch_id: int) -> ManagedFolder:
        folder = self.folder.new_child(f"batch{batch_id}")
        self._own_folders[folder.name] = folder
        return folder


class StoredTable(BatchSink):
    """Base class for tables that track their folders (*parts*) in a per-micro-batch commit log."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.ledger = CommitLog(folder / "ledger")
        self._parts = TableParts(folder)

    def create(self, schema: StructType) -> None:
        """Initialize an empty table so it can be read before the first write."""
        self.ledger.save(
            BEFORE_FIRST_BATCH,
            {"parts": [], "schema": _strip_watermark_metadata(schema).jsonValue()},
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.has_reached(batch_id):
            consume(batch)
            return
        prev_parts = (self.ledger.latest(before=batch_id) or {}).get("parts", [])
        parts = self._store(batch, batch_id, prev_parts)
        self.ledger.save(
            batch_id,
            {
                "parts": parts,
                "schema": _strip_watermark_metadata(batch.schema).jsonValue(),
            },
        )
        self._retire([*prev_parts, *parts])

    def read(self) -> DataFrame:
        entry = self.ledger.latest()
        if entry is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self._content(entry)

    def read_before(self, batch_id: int) -> DataFrame | None:
        """Return the table as it was before ``batch_id``, or None if it did not exist."""
        entry = self._entry_before(batch_id)
        return None if entry is None else self._content(entry)

    @abstractmethod
    def _store(
        self, batch: DataFrame, batch_id: int, prev_parts: list[str]
    ) -> list[str]:
        """Write a micro-batch and return the parts to commit, given the previous commit's parts."""

    def _entry_before(self, batch_id: int) -> CommitEntry | None:
        """Return the previous commit. The initial commit also precedes a no-input job's batch."""
        return self.ledger.latest(before=max(batch_id, 0))

    def _content(self, entry: CommitEntry) -> DataFrame:
        return self._parts.scan(entry["parts"], StructType.fromJson(entry["schema"]))

    def _retire(self, active_parts: Iterable[str]) -> None:
        """Delete folders created by this run that the last two versions do not reference."""
        self._parts.retire(active_parts)


def _strip_watermark_metadata(schema: StructType) -> StructType:
    """Return ``schema`` without field metadata, such as watermarks on event-time columns."""
    stripped_schema = StructType()
    for field in schema:
        stripped_schema.add(field.name, field.dataType)
    return stripped_schema


class SnapshotTable(StoredTable):
    """A table that each micro-batch fully overwrites. Reads are sorted by ``order``."""

    def __init__(self, folder: Location, order: Sequence[Column | str] = ()) -> None:
        super().__init__(folder)
        self._order = order

    def _store(
        self, batch: DataFrame, batch_id: int, prev_parts: list[str]
    ) -> list[str]:
        return [self._parts.write(batch, batch_id)]

    def _content(self, entry: CommitEntry) -> DataFrame:
        df = super()._content(entry)
        return df.orderBy(*self._order) if self._order else df


class BatchLog(StoredTable):
    """An append-only table. Each commit lists only the part that its micro-batch added."""

    def read(self) -> DataFrame:
        if not self.ledger.batch_ids:
            return super().read()
        return self._read_all(self.ledger.batch_ids)

    def read_before(self, batch_id: int) -> DataFrame | None:
        prev_ids = [
            commit_id for commit_id in self.ledger.batch_ids if commit_id < batch_id
        ]
        return self._read_all(prev_ids) if prev_ids else None

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._content(self.ledger[batch_id])

    def _read_all(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read committed batches, skipping the log lookup for those with a single write attempt."""
        parts = []
        for batch_id, folders in self._parts.attempts(batch_ids).items():
            has_single_attempt = len(folders) == 1 and batch_id != BEFORE_FIRST_BATCH
            parts += folders if has_single_attempt else self.ledger[batch_id]["parts"]
        return self._content({**self.ledger[batch_ids[-1]], "parts": parts})

    def _store(
        self, batch: DataFrame, batch_id: int, prev_parts: list[str]
    ) -> list[str]:
        return [self._parts.write(batch, batch_id)]

    def _retire(self, active_parts: Iterable[str]) -> None:
        self._parts.keep_all()


class UpsertTable(StoredTable):
    """A merge-on-read table with one row per key.

    Each upsert writes only the keys in its micro-batch, and ``combine`` merges duplicate keys
    at read time. Once the table reaches ``max_parts``, the next upsert compacts them into one.
    """

    def __init__(self, folder: Location, combine: Combine, max_parts: int = 16) -> None:
        super().__init__(folder)
        self._combine = combine
        self._max_parts = max_parts

    def read_keys(
        self, keys_df: DataFrame, before: int | None = None
    ) -> DataFrame | None:
        """Look up ``keys_df`` in the latest version, or the one preceding micro-batch ``before``.

        Return None if there is no such version. The scan filters by key hash, so a rare hash
        collision may return extra rows.
        """
        entry = self.ledger.latest() if before is None else self._entry_before(before)
        if entry is None:
            return None
        key_hash = xxhash64(*keys_df.columns)
        hashes_df = broadcast_if_small(
            keys_df.select(key_hash.alias("_wanted")).distinct()
        )
        df = super()._content(entry)
        return self._combine(df.join(hashes_df, key_hash == col("_wanted"), "semi"))

    def _store(
        self, batch: DataFrame, batch_id: int, prev_parts: list[str]
    ) -> list[str]:
        if len(prev_parts) >= self._max_parts:
            batch = batch.unionByName(self._parts.scan(prev_parts, batch.schema))
            prev_parts = []
        return [*prev_parts, self._parts.write(self._combine(batch), batch_id)]

    def _content(self, entry: CommitEntry) -> DataFrame:
        df = super()._content(entry)
        return self._combine(df) if len(entry["parts"]) > 1 else df


class DailyMergeTable(StoredTable):
    """A table partitioned by the date column ``day``, which must not be null.

    A merge reads and rewrites only the partitions that the micro-batch has rows for. It
    evaluates the batch twice, so a batch that is expensive to compute should be cached.
    """

    def __init__(self, folder: Location, day: str, combine: Combine) -> None:
        super().__init__(folder)
        self._day = day
        self._combine = combine

    def read_changed(self, batch_id: int) -> DataFrame:
        """Return all rows in the date partitions that a micro-batch rewrote."""
        entry = self.ledger[batch_id]
        prev_parts = set((self.ledger.latest(before=batch_id) or {}).get("parts", []))
        return self._content(
            {**entry, "parts": [p for p in entry["parts"] if p not in prev_parts]}
        )

    def _store(
        self, batch: DataFrame, batch_id: int, prev_parts: list[str]
    ) -> list[str]:
        parts_by_day = {TableParts.day_of(part): part for part in prev_parts}
        if parts_by_day:
            batch_days = (
                batch.select(TableParts.day_name(self._day)).distinct().collect()
            )
            affected_parts = [
                parts_by_day[day] for (day,) in batch_days if day in parts_by_day
            ]
            batch = batch.unionByName(self._parts.scan(affected_parts, batch.schema))
        merged_df = self._combine(batch).hint("rebalance", self._day)
        new_parts = self._parts.write_days(merged_df, self._day, batch_id)
        return list(
            (
                parts_by_day | {TableParts.day_of(part): part for part in new_parts}
            ).values()
        )
