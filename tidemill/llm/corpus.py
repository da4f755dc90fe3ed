"""Utilities for reading a corpus and passing its text to Python workers in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, crc32, lit, make_valid_utf8
from pyspark.sql.types import StructType

from tidemill.storage import ship_package

# Bytes of text a worker processes at once. Intermediate arrays use about 30 times as much memory.
BLOCK_BYTES = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` for rows with a non-null id."""
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.where(col("doc_id").isNotNull())


def assign_fold(num_folds: int) -> Column:
    """Assign each document a fold from 0 to ``num_folds - 1`` by the CRC-32 of its id string."""
    return crc32(col("doc_id").cast("string")) % num_folds


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` as an Arrow UDF to arrays of whole texts, about one block at a time."""
    ship_package(SparkSession.active())

    @arrow_udf(result_type)
    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        blocks = iter_block_slices([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(block["text"]) for block in blocks])

    return apply_in_blocks(sanitize_text())


def iter_block_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` that each contain about one block of ``text``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(run_bounds(end_offsets // BLOCK_BYTES)):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def strings_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all strings as one contiguous array, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def buffer_to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`strings_to_buffer`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
