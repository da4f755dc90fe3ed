"""Row-by-row ``foreach`` writers that run on the executors.

Spark gives each partition of a micro-batch its own copy of the writer, and calls ``open``
once, ``process`` for each row, and ``close`` once, even after an error. This module is pickled
by value and sent to the executors with the writer, so it imports nothing else from the package.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Callable, Sequence
from typing import Any, Protocol

from pyspark import cloudpickle
from pyspark.sql import Row

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RowWriter(Protocol):
    def open(self, partition_id: int, batch_id: int) -> bool:
        """Prepare to write a partition. Return False to skip its rows."""

    def process(self, row: Row) -> None:
        """Write one row."""

    def close(self, error: Exception | None) -> None:
        """Finalize the partition. ``error`` is the exception that interrupted it, if any."""


class StatementWriter:
    """Executes a statement for each row over a DB-API connection, one transaction per partition.

    The values of ``columns`` are bound as parameters to prevent SQL injection. A retried
    partition is inserted again, which is safe if the target upserts by key.
    """

    def __init__(
        self, connect: Callable[[], Any], statement: str, columns: Sequence[str]
    ) -> None:
        self._connect = connect
        self._statement = statement
        self._columns = list(columns)

    def open(self, partition_id: int, batch_id: int) -> bool:
        self._connection = self._connect()
        self._cursor = self._connection.cursor()
        return True

    def process(self, row: Row) -> None:
        self._cursor.execute(
            self._statement, tuple(row[column] for column in self._columns)
        )

    def close(self, error: Exception | None) -> None:
        try:
            if error is None:
                self._connection.commit()
            else:
                self._connection.rollback()
        finally:
            self._connection.close()


class JsonFileWriter:
    """Writes each partition as a JSON Lines file in the shared folder ``uri``.

    The file is moved to its final path only when the partition is complete, and a retry keeps
    the first complete file, so task failures neither lose nor duplicate rows.
    """

    def __init__(self, uri: str) -> None:
        self._uri = uri

    def open(self, partition_id: int, batch_id: int) -> bool:
        self._files, folder = _resolve_file_system(self._uri)
        self._draft = f"{folder}/_draft-{uuid.uuid4().hex}"
        self._final = f"{folder}/batch{batch_id}-slice{partition_id}.json"
        self._stream = self._files.open_output_stream(self._draft, buffer_size=1 << 20)
        return True

    def process(self, row: Row) -> None:
        self._stream.write(json.dumps(row.asDict()).encode() + b"\n")

    def close(self, error: Exception | None) -> None:
        self._stream.close()
        if error is None and not self._files.get_file_info(self._final).is_file:
            self._files.move(self._draft, self._final)
        else:
            self._files.delete_file(self._draft)


def _resolve_file_system(uri: str):
    """Return the Arrow file system and path for a Hadoop URI."""
    from pyarrow import fs

    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
