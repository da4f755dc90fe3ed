"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Pieces of equal length are interchangeable, so best-fit decreasing can run on the length histogram,
whose size depends on the capacity rather than the corpus size. The resulting plan allocates slots
for each length, and pieces are assigned to slots by joining on length and rank within that length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tidemill.llm.corpus import (
    iter_block_slices,
    sizes_to_bounds,
    buffer_to_binary_array,
    map_batches,
    concat_ranges,
    sanitize_text,
)
from tidemill.llm.tokens import CachingEncoder, encoder
from tidemill.storage import materialize

# Approximate maximum group size when ranking pieces of the same length.
_RANK_GROUP_SIZE = 200_000


class Slots(NamedTuple):
    """Slot allocation for ``pieces`` pieces of the same ``length``, starting at ``first_rank``.

    Consecutive sequences from ``first_sequence`` each hold ``per_sequence`` of these pieces,
    starting at ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, eos_token_id: int = 2
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into pieces that fit ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``. Only documents longer than ``capacity`` are
    split, and only their first piece may be shorter than ``capacity``. ``start`` is the piece's
    token offset in the document. ``ids`` holds little-endian unsigned 32-bit integers.
    ``tokenizer_file`` defines a byte-level BPE tokenizer and is read only on the driver.

    Null or empty text yields one piece containing only ``eos_token_id``, and long texts are not
    truncated. Rows are processed independently, so null and duplicate ids are preserved. Other
    columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    CachingEncoder.check(definition)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_block_slices(batches):
            ids, bounds = encoder(definition).encode(batch["text"])
            ids = np.insert(ids, bounds[1:], eos_token_id)
            doc_lengths = np.diff(bounds) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": buffer_to_binary_array(
                        ids.view(np.uint8), sizes_to_bounds(lengths) * 4
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others are passed through. Pieces of
    equal length are ordered by a hash of their ids, so the result is deterministic and each
    sequence mixes unrelated documents.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(Slots._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(slots.T), names=Slots._fields)
    )

    slot_index = col("rank") - col("first_rank")
    index_in_sequence = slot_index % col("per_sequence")
    return (
        _rank_within_length(pieces, max(histogram.values(), default=0))
        .join(broadcast(plan), "length")
        .where((slot_index >= 0) & (slot_index < col("pieces")))
        .select(
            "row.*",
            expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            (col("first_offset") + index_in_sequence * col("length")).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, ids, lengths)``, with one length per piece."""
    parts = sort_array(collect_list(struct("offset", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.length").alias("lengths"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with the same layout are tracked as a single run. Each length adds at most three
    runs, so the plan size is bounded by the capacity regardless of the piece counts.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    runs_by_free_space: list[list[range]] = [[] for _ in range(capacity)]
    runs_by_free_space.append([range(sum(histogram.values()))])
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        placed = 0
        while placed < count:
            free = next(
                free for free in range(length, capacity + 1) if runs_by_free_space[free]
            )
            run = runs_by_free_space[free].pop()
            per_sequence = min(free // length, count - placed)
            filled = run[: (count - placed) // per_sequence]
            plan.append(
                Slots(
                    length,
                    placed,
                    per_sequence * len(filled),
                    run[0],
                    per_sequence,
                    capacity - free,
                )
            )
            placed += per_sequence * len(filled)
            runs_by_free_space[free - per_sequence * length].append(filled)
            if remaining := run[len(filled) :]:
                runs_by_free_space[free].append(remaining)
    return plan


def _rank_within_length(pieces: DataFrame, max_pieces_per_length: int) -> DataFrame:
    """Return ``(row, length, rank)`` with a zero-based rank within each length.

    Lengths can be heavily skewed, so each is salted into groups that are ranked separately.
    """
    num_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_groups = max(num_partitions, max_pieces_per_length // _RANK_GROUP_SIZE)
    salted = pieces.select(
        struct("*").alias("row"), "length", xxhash64("doc_id", "piece").alias("draw")
    ).withColumn("group", pmod("draw", lit(num_groups)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    group_sizes = salted.groupBy("length", "group").count()
    offsets = group_sizes.select(
        "length", "group", (running_total - col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("draw", "row")
    )
    rank = (col("before") + row_number - 1).alias("rank")
    return salted.join(offsets, ["length", "group"]).select("row", "length", rank)
