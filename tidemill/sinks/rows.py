"""A sink for data stores that have no bulk connector."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidemill.sinks.base import Sink
from tidemill.sinks.row_writers import JsonFileWriter, RowWriter
from tidemill.storage import Location

ReadBack = Callable[[StructType], DataFrame]


class RowSink(Sink):
    """Writes each row with ``row_writer`` using Spark's ``foreach`` sink.

    ``read_back`` takes the stream's schema and returns the contents of the data store.
    """

    def __init__(self, row_writer: RowWriter, read_back: ReadBack) -> None:
        self._row_writer = row_writer
        self._read_back = read_back
        self._stream: DataFrame | None = None

    @classmethod
    def to_json_files(cls, folder: Location) -> RowSink:
        writer = JsonFileWriter(folder.make_folder().uri)
        return cls(
            writer, lambda schema: folder.spark.read.schema(schema).json(folder.path)
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self._stream = stream
        return stream.writeStream.foreach(self._row_writer)

    def read(self) -> DataFrame:
        if self._stream is None:
            raise ValueError("no stream has been written to this sink")
        return self._read_back(self._stream.schema)
