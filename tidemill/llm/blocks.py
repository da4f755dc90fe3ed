"""Corpus-wide aggregation over word sequences without creating a Spark row per word.

Documents are hash-partitioned by id into *blocks*. Each block pre-aggregates its sequences by
fingerprint (the *key*) and shuffles the keys to the *shards* that own their hash ranges, as one
packed row per shard. Each shard reduces the values by key and returns results in request order.
This limits skew: even a sequence that makes up a third of the corpus is sent to its shard only
once per block, and no task holds more than one block or shard. Every step is deterministic, so
Spark can recompute partitions after losing an executor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tidemill.llm.corpus import (
    buffer_to_binary_array,
    select_texts_with_id,
    run_bounds,
    strings_to_buffer,
)
from tidemill.operators.joins import broadcast_if_small
from tidemill.storage import materialize, materialize_by, ship_package

KEY_SCHEMA = "block long, shard long, keys binary, values binary"
TABLE_SCHEMA = "shard long, keys binary, values binary, total long"
_LOOKUP_RESULT_SCHEMA = "block long, shard long, values binary"
JOINED_SCHEMA = f"{_LOOKUP_RESULT_SCHEMA}, total long"

# Added to each document's text size so that empty texts also count toward the block size.
_ROW_OVERHEAD_BYTES = 32

# Each bucket of stored blocks is read by one task, so scale the bucket count, not the bucket size.
_BLOCKS_PER_BUCKET = 32


class Block(NamedTuple):
    """One block's documents, sorted by id. Duplicate ids keep the text that sorts last."""

    number: int
    doc_ids: np.ndarray
    texts: pa.Array

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "descending")])
        rows = rows.take(run_bounds(rows["doc_id"].to_numpy())[:-1])
        texts = rows["text"].combine_chunks()
        return cls(rows["block"][0].as_py(), rows["doc_id"].to_numpy(), texts)


class Blocks:
    """Documents with a non-null id, split into ``count`` blocks of about ``block_bytes`` each."""

    def __init__(self, docs: DataFrame, block_bytes: int) -> None:
        ship_package(docs.sparkSession)
        texts, total_bytes = _deduplicate_skewed_ids(
            select_texts_with_id(docs), block_bytes
        )
        self.count = max(math.ceil(total_bytes / block_bytes), 1)
        self._rows = texts.withColumn(
            "block", pmod(xxhash64("doc_id"), lit(self.count))
        )

    def store(self) -> Blocks:
        """Materialize the blocks in scratch storage so that later passes avoid a text shuffle."""
        num_partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = max(num_partitions, math.ceil(self.count / _BLOCKS_PER_BUCKET))
        self._rows = materialize_by(self._rows, "block", num_buckets, "blocks")
        return self

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        blocks = self._rows.groupBy("block")
        return blocks.applyInArrow(lambda rows: func(Block.of(rows)), schema)

    def map_with(
        self, other: DataFrame, func: Callable[[Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the blocks with ``other`` by block number and apply ``func`` to each pair."""
        cogrouped = self._rows.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda left, right: func(Block.of(left), right), schema
        )

    def map_answered(
        self,
        answers: Sequence[DataFrame],
        func: Callable[[Block, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its values from each lookup result in ``answers``."""
        lookup_ids = range(len(answers))
        tagged = (answers[i].withColumn("question", lit(i)) for i in lookup_ids)

        def unpack_and_apply(block: Block, rows: pa.Table) -> pa.Table:
            rows_by_lookup = (
                rows.filter(pc.field("question") == i) for i in lookup_ids
            )
            return func(block, list(map(answered, rows_by_lookup)))

        return self.map_with(
            reduce(DataFrame.unionByName, tagged), unpack_and_apply, schema
        )


def _deduplicate_skewed_ids(
    texts: DataFrame, block_bytes: int
) -> tuple[DataFrame, int]:
    """Deduplicate ids whose duplicates exceed one block; return the texts and their size in bytes.

    All rows of an id hash to the same block, so skewed ids are first reduced to their
    lexicographically greatest text using map-side partial aggregation.
    """
    row_bytes = octet_length("text") + _ROW_OVERHEAD_BYTES
    is_skewed = F.sum(row_bytes) - F.max(row_bytes) > block_bytes
    retained_bytes = when(is_skewed, F.max(row_bytes)).otherwise(F.sum(row_bytes))
    id_stats = texts.groupBy("doc_id").agg(
        is_skewed.alias("is_crowd"), retained_bytes.alias("weight")
    )
    total_bytes, num_skewed = id_stats.agg(
        zeroifnull(F.sum("weight")), count_if("is_crowd")
    ).first()
    if num_skewed:
        skewed_ids = broadcast_if_small(
            materialize(id_stats.where("is_crowd").select("doc_id"), "crowds")
        )
        deduplicated = (
            texts.join(skewed_ids, "doc_id")
            .groupBy("doc_id")
            .agg(F.max("text").alias("text"))
        )
        texts = texts.join(skewed_ids, "doc_id", "anti").unionByName(
            materialize(deduplicated, "texts")
        )
    return texts, total_bytes


def answered(answers: pa.Table) -> np.ndarray:
    """Unpack one block's lookup results into an array of values in key order."""
    return _unpack(answers.sort_by("shard")["values"], 8).view(np.int64)


@dataclass(frozen=True)
class Shards:
    """``count`` equal ranges of 64-bit keys. Only the low ``key_bytes`` bytes are shuffled.

    The high bits select the shard. With one shard per block, each holds about 300,000 keys at any
    corpus size, so five-byte keys have a collision rate of about one in three million.
    """

    count: int
    key_bytes: int

    def rows(self, block_number: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        """Pack a block's sorted, distinct ``keys`` and their ``values`` as :data:`KEY_SCHEMA`."""
        shard_ids = (((keys >> 32) * np.uint64(self.count)) >> 32).astype(np.int64)
        bounds = run_bounds(shard_ids)
        return pa.table(
            {
                "block": np.full(len(bounds) - 1, block_number),
                "shard": shard_ids[bounds[:-1]],
                "keys": _pack(keys, bounds, self.key_bytes),
                "values": _pack(values, bounds, 8),
            }
        )

    def combine(self, key_rows: DataFrame, reducer: np.ufunc) -> DataFrame:
        """Reduce values by key across all blocks and return the result for each input key."""

        def reduce_shard(rows: pa.Table) -> pa.Table:
            _, reduced, key_indices = self._reduce(rows, reducer)
            return _build_lookup_results(rows, reduced[key_indices])

        return key_rows.groupBy("shard").applyInArrow(
            reduce_shard, _LOOKUP_RESULT_SCHEMA
        )

    def count_table(self, rows: pa.Table, least: int) -> pa.Table:
        """Sum one shard's values by key, keeping keys with a sum of ``least`` or more.

        Returns one :data:`TABLE_SCHEMA` row. ``total`` is the sum over all keys before filtering.
        """
        keys, totals, _ = self._reduce(rows, np.add)
        is_frequent = totals >= least
        bounds = np.array([0, is_frequent.sum()])
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "keys": _pack(keys[is_frequent], bounds, self.key_bytes),
                "values": _pack(totals[is_frequent], bounds, 8),
                "total": [totals.sum()],
            }
        )

    def join(self, rows: pa.Table, table: pa.Table) -> pa.Table:
        """Left join one shard's keys with its count ``table``, using 0 for unmatched keys.

        Each :data:`JOINED_SCHEMA` row includes the table's ``total`` (null for an empty table).
        """
        lookup_keys, table_keys = (
            _unpack(side["keys"], self.key_bytes) for side in (rows, table)
        )
        counts = pa.array(_unpack(table["values"], 8))
        matched_counts = counts.take(
            pc.index_in(lookup_keys, value_set=pa.array(table_keys))
        )
        results = _build_lookup_results(rows, matched_counts.fill_null(0).to_numpy())
        return results.append_column(
            "total", pa.repeat(pc.sum(table["total"]), len(rows))
        )

    def _reduce(
        self, rows: pa.Table, reducer: np.ufunc
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a shard's distinct keys, their reduced values, and the inverse key indices."""
        keys = _unpack(rows["keys"], self.key_bytes)
        values = _unpack(rows["values"], 8).view(np.int64)
        order = np.argsort(keys)
        bounds = run_bounds(keys[order])
        key_indices = np.empty_like(order)
        key_indices[order] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        return (
            keys[order[bounds[:-1]]],
            reducer.reduceat(values[order], bounds[:-1]),
            key_indices,
        )


def _build_lookup_results(requests: pa.Table, values: np.ndarray) -> pa.Table:
    bounds = strings_to_buffer(requests["values"].combine_chunks())[1] // 8
    return requests.select(["block", "shard"]).append_column(
        "values", _pack(values, bounds, 8)
    )


def _pack(values: np.ndarray, bounds: np.ndarray, width: int) -> pa.Array:
    """Pack the low ``width`` bytes of each integer into one binary value per group."""
    byte_matrix = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return buffer_to_binary_array(byte_matrix[:, :width].flatten(), bounds * width)


def _unpack(column: pa.ChunkedArray, width: int) -> np.ndarray:
    data, _ = strings_to_buffer(column.combine_chunks())
    byte_matrix = np.zeros((len(data) // width, 8), np.uint8)
    byte_matrix[:, :width] = data.reshape(-1, width)
    return byte_matrix.view("<u8").ravel()
