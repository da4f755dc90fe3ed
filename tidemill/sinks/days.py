"""An append-only table partitioned by day, with small-file compaction."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, map_from_arrays, pmod, xxhash64
from pyspark.sql.types import StructType

from tidemill.sinks.base import BatchSink, consume
from tidemill.sinks.ledger import CommitEntry, CommitLog
from tidemill.sinks.tables import TableParts
from tidemill.storage import Location


class DayPartitionFiles(NamedTuple):
    """The directories, data file count and total size in bytes of one day partition."""

    parts: list[str]
    file_count: int
    byte_count: int


class DailyAppendTable(BatchSink):
    """Appends micro-batches partitioned by the date column ``day``; nulls get their own partition.

    Appends and compactions write new directories, then commit a full table manifest as the next
    version in the commit log. An interrupted operation therefore leaves the table unchanged. If
    two run concurrently, the later commit fails and can be retried.
    """

    def __init__(self, folder: Location, day: str) -> None:
        self._parts = TableParts(folder)
        self._versions = CommitLog(folder / "ledger")
        self._day = day

    def write(self, batch: DataFrame, batch_id: int) -> None:
        current = self._versions.catch_up().latest()
        if current and current["batch_id"] >= batch_id:
            consume(batch)
            return
        new_parts = self._parts.write_days(
            batch.hint("rebalance", self._day), self._day, batch_id
        )
        parts = [*(current or {}).get("parts", []), *new_parts]
        self._commit(
            {"batch_id": batch_id, "schema": batch.schema.jsonValue(), "parts": parts}
        )

    def read(self) -> DataFrame:
        return self._scan(self._current(), self._current()["parts"])

    def files(self) -> dict[str, DayPartitionFiles]:
        """Return each day partition's directories and file statistics, keyed by partition name."""
        partitions: dict[str, DayPartitionFiles] = {}
        for part in self._current()["parts"]:
            day = TableParts.day_of(part)
            sizes = (self._parts.folder / part).file_sizes()
            parts, count, size = partitions.get(day, ([], 0, 0))
            partitions[day] = DayPartitionFiles(
                [*parts, part], count + len(sizes), size + sum(sizes)
            )
        return partitions

    def compact(self, target_file_bytes: int) -> None:
        """Rewrite day partitions that have more files than needed at ``target_file_bytes`` per file.

        Compacted files are smaller than their combined inputs, so a partition may need more than
        one pass.
        """
        self._versions.catch_up()
        while fragmented_partitions := {
            day: stats
            for day, stats in self.files().items()
            if stats.file_count > 1 + stats.byte_count // target_file_bytes
        }:
            self._rewrite(fragmented_partitions, target_file_bytes)

    def _rewrite(
        self, partitions: dict[str, DayPartitionFiles], target_file_bytes: int
    ) -> None:
        current = self._current()
        old_parts = {part for stats in partitions.values() for part in stats.parts}
        file_counts = {
            day: max(stats.byte_count // target_file_bytes, 1)
            for day, stats in partitions.items()
        }
        file_count_map = map_from_arrays(
            lit(list(file_counts)), lit(list(file_counts.values()))
        )
        row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
        df = self._scan(current, sorted(old_parts))
        df = df.withColumn(
            "_file", pmod(row_hash, file_count_map[TableParts.day_name(self._day)])
        )
        df = df.repartition(sum(file_counts.values()), self._day, "_file").drop("_file")
        new_parts = self._parts.write_days(df, self._day, current["batch_id"])
        self._commit(
            current
            | {
                "parts": [
                    *(p for p in current["parts"] if p not in old_parts),
                    *new_parts,
                ]
            }
        )

    def _current(self) -> CommitEntry:
        if (current := self._versions.latest()) is None:
            raise FileNotFoundError(
                f"nothing has been written to {self._parts.folder.path}"
            )
        return current

    def _scan(self, version: CommitEntry, parts: list[str]) -> DataFrame:
        return self._parts.scan(parts, StructType.fromJson(version["schema"]))

    def _commit(self, version: CommitEntry) -> None:
        prev_parts = (self._versions.latest() or {}).get("parts", [])
        self._versions.save(self._versions.next_id, version)
        self._parts.retire([*prev_parts, *version["parts"]])
