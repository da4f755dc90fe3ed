"""Substring deduplication by prefix doubling (Karp, Miller and Rosenberg, 1972).

The first level fingerprints every short window and keeps those that occur more than once. A longer
window can repeat only if both its halves do, so each subsequent level combines the fingerprints of
two repeated windows into a candidate of twice the length. Only the first level reads the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, size

from tidemill.llm.blocks import KEY_SCHEMA, Block, Blocks, Shards, answered
from tidemill.llm.corpus import BLOCK_BYTES, sizes_to_bounds, run_bounds
from tidemill.llm.words import Words, combine_fingerprints
from tidemill.storage import ScratchTables, materialize

# Shorter windows repeat by chance too often to prune candidates effectively.
_MIN_WINDOW_LENGTH = 5

_WINDOW_SCHEMA = "block long, doc_id long, starts array<long>, prints array<long>"
_SPAN_SCHEMA = "block long, doc_id long, spans array<struct<start: long, end: long>>"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long,"
    " removed array<struct<start: long, end: long>>, kept_text string"
)


def remove_duplicate_substrings(
    docs: DataFrame, window_size: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove all words covered by a duplicate window of ``window_size`` consecutive words.

    Words are split on whitespace and compared without normalization. A window is a duplicate if it
    also occurs in a document with a lower id, or earlier in the same document. Duplicates are
    detected on the original input using 64-bit fingerprints. A longer duplicate is the union of
    its windows, so doubling stops at ``window_size``, or earlier if no candidates remain.

    Returns ``(doc_id, n_words, n_removed, removed, kept_text)``. ``removed`` lists spans as word
    offsets (end exclusive), and ``kept_text`` joins the remaining words with single spaces.

    Null or empty text has no words, and long texts are not truncated. Rows with a null id are
    dropped. Rows with the same id are deduplicated, keeping the text that sorts last. Other
    columns are ignored, and empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("window must be positive")
    lengths = [window_size]
    while (half := (lengths[0] + 1) // 2) >= _MIN_WINDOW_LENGTH:
        lengths.insert(0, half)

    blocks = Blocks(docs, block_bytes)
    with ScratchTables() as scratch:
        *_, (_, repeated_windows) = _iter_repeat_levels(blocks, lengths, scratch)
        spans = materialize(
            _find_duplicate_spans(
                repeated_windows, window_size, Shards(blocks.count, 8)
            ),
            "spans",
        )
    return blocks.map_with(spans, _remove_spans, _RESULT_SCHEMA)


def estimate_longest_repeats(
    docs: DataFrame,
    min_length: int = _MIN_WINDOW_LENGTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Estimate the length of each document's longest repeated substring, within a factor of 2.

    Returns ``(doc_id, length, n_windows)``. The window length doubles from ``min_length`` until no
    candidates remain. ``length`` is the largest length at which the document has windows that occur
    more than once in the corpus, and ``n_windows`` counts them. Documents with no repeats are
    omitted. Edge cases are handled as in :func:`remove_duplicate_substrings`.
    """
    blocks = Blocks(docs, block_bytes)
    with ScratchTables() as scratch:
        levels = _iter_repeat_levels(
            blocks, (min_length << level for level in count()), scratch, key_bytes=8
        )
        level_counts = (
            windows.select(
                "doc_id", lit(length).alias("length"), size("starts").alias("n")
            )
            for length, windows in levels
        )
        longest_repeats = (
            reduce(DataFrame.unionByName, level_counts)
            .groupBy("doc_id")
            .agg(
                F.max("length").alias("length"),
                max_by("n", "length").alias("n_windows"),
            )
        )
        return materialize(longest_repeats, "repeats")


class _Windows(NamedTuple):
    """Equal-length word windows in one block, sorted by document id and start offset."""

    block: int
    doc_ids: np.ndarray
    starts: np.ndarray
    prints: np.ndarray

    @classmethod
    def all_of(cls, block: Block, length: int) -> _Windows:
        words = Words.between_blanks(block.texts)
        starts = words.window_starts(length)
        doc_idx = words.owners[starts]
        fingerprints = words.fingerprints(starts, length)
        return cls(
            block.number,
            block.doc_ids[doc_idx],
            starts - words.bounds[doc_idx],
            fingerprints,
        )

    @classmethod
    def from_rows(cls, rows: pa.Table) -> _Windows:
        rows = rows.sort_by("doc_id")
        doc_ids = np.repeat(
            rows["doc_id"].to_numpy(), pc.list_value_length(rows["starts"])
        )
        starts, fingerprints = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("starts", "prints")
        )
        return cls(
            rows["block"][0].as_py(), doc_ids, starts, fingerprints.view(np.uint64)
        )

    def to_rows(self) -> pa.Table:
        list_columns = {"starts": self.starts, "prints": self.prints.view(np.int64)}
        return _group_by_document(self.block, self.doc_ids, list_columns)

    def where(self, mask: np.ndarray) -> _Windows:
        return _Windows(
            self.block, self.doc_ids[mask], self.starts[mask], self.prints[mask]
        )

    def extended(self, shift: int) -> _Windows:
        """Combine each window with the one ``shift`` words later, dropping unmatched windows."""
        position_keys = (
            np.searchsorted(self.doc_ids, self.doc_ids) << 32
        ) + self.starts
        match_idx = np.searchsorted(position_keys, position_keys + shift).clip(
            max=len(position_keys) - 1
        )
        combined = self._replace(
            prints=combine_fingerprints(self.prints, self.prints[match_idx])
        )
        return combined.where(position_keys[match_idx] == position_keys + shift)

    def counts(self, shards: Shards) -> pa.Table:
        return shards.rows(self.block, *np.unique(self.prints, return_counts=True))

    def repeated(self, global_counts: pa.Table) -> _Windows:
        _, inverse_idx = np.unique(self.prints, return_inverse=True)
        return self.where(answered(global_counts)[inverse_idx] > 1)


def _group_by_document(
    block: int, doc_ids: np.ndarray, list_columns: dict[str, object]
) -> pa.Table:
    bounds = run_bounds(doc_ids)
    return pa.table(
        {"block": np.full(len(bounds) - 1, block), "doc_id": doc_ids[bounds[:-1]]}
        | {
            name: pa.ListArray.from_arrays(bounds, values)
            for name, values in list_columns.items()
        }
    )


def _iter_repeat_levels(
    blocks: Blocks, lengths: Iterable[int], scratch: ScratchTables, key_bytes: int = 5
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length with its repeated windows, stopping after the first empty level.

    The first level shuffles only ``key_bytes`` bytes of each fingerprint. Any false positives are
    removed by the next step, which compares full fingerprints.
    """
    windows, prev_length = None, 0
    for length in lengths:
        if windows is None:
            repeated_windows = _compute_first_level(
                blocks, length, Shards(blocks.count, key_bytes)
            )
        else:
            repeated_windows = _compute_next_level(
                windows, length - prev_length, Shards(blocks.count, 8)
            )
        windows = scratch.table(repeated_windows, f"windows{length}")
        prev_length = length
        yield length, windows
        if windows.isEmpty():
            return


def _compute_first_level(blocks: Blocks, length: int, shards: Shards) -> DataFrame:
    build_windows = partial(_Windows.all_of, length=length)
    block_counts = blocks.map(
        lambda block: build_windows(block).counts(shards), KEY_SCHEMA
    )
    global_counts = shards.combine(block_counts, np.add)
    return blocks.map_with(
        global_counts,
        lambda block, counts: build_windows(block).repeated(counts).to_rows(),
        _WINDOW_SCHEMA,
    )


def _compute_next_level(
    repeated_windows: DataFrame, shift: int, shards: Shards
) -> DataFrame:
    def count_candidates(rows: pa.Table) -> pa.Table:
        return _Windows.from_rows(rows).extended(shift).counts(shards)

    def filter_repeated(rows: pa.Table, counts: pa.Table) -> pa.Table:
        return _Windows.from_rows(rows).extended(shift).repeated(counts).to_rows()

    by_block = repeated_windows.groupBy("block")
    global_counts = shards.combine(
        by_block.applyInArrow(count_candidates, KEY_SCHEMA), np.add
    )
    return by_block.cogroup(global_counts.groupBy("block")).applyInArrow(
        filter_repeated, _WINDOW_SCHEMA
    )


def _find_duplicate_spans(
    repeated_windows: DataFrame, length: int, shards: Shards
) -> DataFrame:
    """Merge repeated windows into spans, excluding the first occurrence of each window."""

    def get_first_doc_ids(rows: pa.Table) -> pa.Table:
        windows = _Windows.from_rows(rows)
        keys, first_idx = np.unique(windows.prints, return_index=True)
        return shards.rows(windows.block, keys, windows.doc_ids[first_idx])

    def build_spans(rows: pa.Table, min_doc_ids: pa.Table) -> pa.Table:
        windows = _Windows.from_rows(rows)
        _, first_idx = np.unique(windows.prints, return_index=True)
        is_duplicate = np.ones(len(windows.prints), bool)
        is_duplicate[first_idx] = windows.doc_ids[first_idx] != answered(min_doc_ids)
        block, doc_ids, starts, _ = windows.where(is_duplicate)

        is_span_start = np.diff(starts, prepend=0) > length
        is_span_start[run_bounds(doc_ids)[:-1]] = True
        bounds = run_bounds(np.cumsum(is_span_start))
        endpoints = [starts[bounds[:-1]], starts[bounds[1:] - 1] + length]
        merged = pa.StructArray.from_arrays(endpoints, ["start", "end"])
        return _group_by_document(block, doc_ids[bounds[:-1]], {"spans": merged})

    by_block = repeated_windows.groupBy("block")
    first_doc_ids = shards.combine(
        by_block.applyInArrow(get_first_doc_ids, KEY_SCHEMA), np.minimum
    )
    return by_block.cogroup(first_doc_ids.groupBy("block")).applyInArrow(
        build_spans, _SPAN_SCHEMA
    )


def _remove_spans(block: Block, spans: pa.Table) -> pa.Table:
    words = Words.between_blanks(block.texts)
    row_idx = pc.index_in(block.doc_ids, value_set=spans["doc_id"].combine_chunks())
    doc_spans = spans["spans"].combine_chunks().take(row_idx)
    span_counts = doc_spans.value_lengths().fill_null(0).to_numpy()
    removed = doc_spans.flatten()

    doc_offsets = np.repeat(words.bounds[:-1], span_counts)
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int64)
    coverage_deltas[doc_offsets + removed.field("start").to_numpy()] += 1
    coverage_deltas[doc_offsets + removed.field("end").to_numpy()] -= 1
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    bounds = sizes_to_bounds(keep_mask)[words.bounds]
    kept_words = pa.ListArray.from_arrays(
        bounds, words.vocabulary.take(words.codes[keep_mask])
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(bounds),
            "removed": pa.ListArray.from_arrays(sizes_to_bounds(span_counts), removed),
            "kept_text": pc.binary_join(kept_words, " "),
        }
    )
