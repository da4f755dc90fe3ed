"""A commit log for a job's per-micro-batch metadata."""

from __future__ import annotations

import bisect
import json
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemill.storage import Location

CommitEntry = dict[str, Any]


class CommitLog:
    """Stores one small, immutable JSON file per micro-batch.

    A micro-batch retried after a failure can read both its own entry and the previous one.
    Concurrent writers are not supported.
    """

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self.batch_ids = sorted(
            int(name.removesuffix(".json")) for name in folder.children()
        )

    def __contains__(self, batch_id: int) -> bool:
        index = bisect.bisect_left(self.batch_ids, batch_id)
        return self.batch_ids[index : index + 1] == [batch_id]

    def __getitem__(self, batch_id: int) -> CommitEntry:
        return json.loads(self._file(batch_id).read_text())

    @property
    def next_id(self) -> int:
        """The next sequential ID, for entries that are not tied to a micro-batch."""
        return self.batch_ids[-1] + 1 if self.batch_ids else 0

    def catch_up(self) -> CommitLog:
        """Refresh the log with consecutive entries appended by another writer."""
        while self._file(self.next_id).exists():
            self.batch_ids.append(self.next_id)
        return self

    def has_reached(self, batch_id: int) -> bool:
        """Return whether this micro-batch or a later one has been committed."""
        return bool(self.batch_ids) and self.batch_ids[-1] >= batch_id

    def save(self, batch_id: int, entry: CommitEntry) -> None:
        """Write ``entry``, unless this micro-batch already has one."""
        if batch_id not in self:
            self._file(batch_id).write_text(json.dumps(entry) + "\n")
            bisect.insort(self.batch_ids, batch_id)

    def latest(self, before: int | None = None) -> CommitEntry | None:
        """Return the latest entry, optionally limited to batch IDs less than ``before``."""
        ids = self.batch_ids
        count = len(ids) if before is None else bisect.bisect_left(ids, before)
        return self[ids[count - 1]] if count else None

    def table(self, schema: StructType | str) -> DataFrame:
        """Return all entries as a DataFrame."""
        return self._folder.spark.read.schema(schema).json(
            self._folder.make_folder().path
        )

    def _file(self, batch_id: int) -> Location:
        return self._folder / f"{batch_id}.json"
