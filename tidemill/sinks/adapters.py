"""Sink adapters that wrap another sink."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, FractionalType, NumericType, StructType

from tidemill.sinks.base import BatchSink
from tidemill.sinks.ledger import CommitLog
from tidemill.storage import Location


class DeduplicatingSink(BatchSink):
    """Skips micro-batches already written to ``sink``, tracked by a commit log in ``folder``.

    A non-transactional sink then gets duplicate rows only if the job fails mid-write.
    """

    def __init__(self, sink: BatchSink, folder: Location) -> None:
        self._sink = sink
        self._receipts = CommitLog(folder)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if not self._receipts.has_reached(batch_id):
            self._sink.write(batch, batch_id)
            self._receipts.save(batch_id, {})

    def read(self) -> DataFrame:
        return self._sink.read()


class ColumnMappingSink(BatchSink):
    """Writes rows with ``schema`` to an existing table, matching its columns and column order.

    ``mapping`` maps source column names to target column names; unmapped target columns are set
    to null. An invalid mapping raises ``ValueError`` on construction.
    """

    def __init__(
        self, table: BatchSink, schema: StructType, mapping: Mapping[str, str]
    ) -> None:
        self._table = table
        self._layout = table.read().schema
        self._sources = {target: source for source, target in mapping.items()}
        if not mapping or len(self._sources) < len(mapping):
            raise ValueError("map at least one column, and no two to the same one")
        for source, target in mapping.items():
            if source not in schema.names:
                raise ValueError(
                    f"the rows have no column {source}, only {', '.join(schema.names)}"
                )
            if target not in self._layout.names:
                available_columns = ", ".join(self._layout.names)
                raise ValueError(
                    f"the table has no column {target}, only {available_columns}"
                )
            if not _is_type_compatible(
                self._layout[target].dataType, schema[source].dataType
            ):
                raise ValueError(f"the table's column {target} cannot hold {source}")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        values = {target: batch[source] for target, source in self._sources.items()}
        columns = (
            lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in self._layout
        )
        self._table.write(batch.select(*columns), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


def _is_type_compatible(target_type: DataType, source_type: DataType) -> bool:
    """Return whether ``source_type`` values can be written to a ``target_type`` column.

    Numeric types may be widened or narrowed, since overflow raises an error, but fractional
    types may not be cast to integral types.
    """
    if isinstance(source_type, NumericType):
        required_type = (
            FractionalType if isinstance(source_type, FractionalType) else NumericType
        )
        return isinstance(target_type, required_type)
    return target_type == source_type
