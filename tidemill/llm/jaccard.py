"""An exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., 2017).

Shingles are globally ordered by ascending document frequency, then by fingerprint. The ordering is
partitioned into *fragments* wherever the document frequency doubles, which splits each document's
set into *segments*. The overlap of two documents is computed per fragment and summed per pair.
Prefix filtering limits the candidates: only pairs that share one of their rarest shingles can
reach the threshold.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from tidemill.llm.blocks import KEY_SCHEMA, Block, Blocks, Shards
from tidemill.llm.corpus import BLOCK_BYTES, sizes_to_bounds, run_bounds
from tidemill.llm.words import Words
from tidemill.operators.graph import connected_components
from tidemill.operators.joins import lookup_join
from tidemill.storage import ScratchTables, materialize

# Approximate number of documents per cell when comparing documents that share a shingle.
_CELL_SIZE = 500

_SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, digest binary,"
    " segments array<struct<fragment: long, shingles: array<long>>>"
)


class SimilarPairs(NamedTuple):
    """Edges between distinct shingle sets (``links``) and each document's set (``members``)."""

    links: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets with Jaccard similarity of at least ``threshold``.

    ``links`` is ``(a, b, overlap, jaccard)`` with ``a < b``, where each set is identified by its
    minimum document id. ``members`` is ``(doc_id, n_shingles, set_id)``. See
    :func:`cluster_near_duplicates` for shingling rules and edge cases.
    """
    with ScratchTables() as scratch:
        join = _SimilarityJoin(docs, words, threshold, block_bytes, scratch)
        links = join.links(
            join.pairs_across(join.prefixes.withColumn("known", col("set_id")))
        )
        return SimilarPairs(
            materialize(links, "links"), materialize(join.members, "members")
        )


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, n_shingles, component_id)``.

    A document's shingles are its distinct n-grams of ``words`` whitespace-separated words, after
    ASCII lowercasing; a shorter text is a single shingle. Shingles are compared by 64-bit
    fingerprint. Sets are linked if their exact Jaccard similarity is at least ``threshold``, and
    ``component_id`` is the minimum id in the connected component.

    Each set is first compared with one hub per rare shingle. After that, only pairs that are not
    yet connected are compared, so a large cluster of near-duplicates is never expanded into pairs.

    A null, empty or blank text has no shingles and forms a singleton cluster. Long texts are not
    truncated. Rows with a null id are dropped. Rows are deduplicated by id, keeping the maximum
    text. Other columns are ignored, and empty input yields empty output.
    """
    with ScratchTables() as scratch:
        join = _SimilarityJoin(docs, words, threshold, block_bytes, scratch)
        hub_components = connected_components(
            join.links(join.pairs_with_hubs()), "a", "b"
        )
        prefixes = scratch.table(
            _relabel(join.prefixes, "set_id", hub_components, "known"), "prefixes"
        )
        cross_edges = join.links(join.pairs_across(prefixes))
        cross_edges = _relabel(
            _relabel(cross_edges, "a", hub_components, "a"), "b", hub_components, "b"
        )
        merged_components = connected_components(cross_edges, "a", "b")

        clusters = _relabel(join.members, "set_id", hub_components, "known")
        clusters = _relabel(clusters, "known", merged_components, "component_id")
        return materialize(
            clusters.select("doc_id", "n_shingles", "component_id"), "classes"
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Drop rows whose near-duplicate cluster contains a smaller id, preserving all columns."""
    clusters = cluster_near_duplicates(docs, words, threshold)
    duplicates = clusters.where(col("doc_id") != col("component_id")).select("doc_id")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def _relabel(
    df: DataFrame, node_col: str, components: DataFrame, target: str
) -> DataFrame:
    """Set ``target`` to the component of ``node_col``, or to the node itself if it is isolated."""
    joined = df.join(components.toDF(node_col, "component"), node_col, "left")
    return joined.withColumn(target, coalesce("component", node_col)).drop("component")


class _SimilarityJoin:
    """Intermediate tables, candidate generation and verification for one similarity join."""

    def __init__(
        self,
        docs: DataFrame,
        words: int,
        threshold: float,
        block_bytes: int,
        scratch: ScratchTables,
    ) -> None:
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._scratch = scratch
        shingle_sets = scratch.table(
            _build_shingle_sets(Blocks(docs, block_bytes), words, self._threshold),
            "sets",
        )

        # Exact duplicates share all their shingles, so they always pass this filter.
        candidate_sets = shingle_sets.where(col("digest").isNotNull())
        canonical_ids = candidate_sets.groupBy("digest").agg(
            F.min("doc_id").alias("set_id")
        )
        canonical_ids = scratch.table(canonical_ids, "firsts")
        doc_to_set = candidate_sets.join(canonical_ids, "digest").select(
            "doc_id", "set_id"
        )
        self.members = shingle_sets.join(doc_to_set, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("set_id", "doc_id").alias("set_id"),
        )
        distinct_sets = candidate_sets.select(
            col("doc_id").alias("set_id"), "size", "segments"
        )
        distinct_sets = scratch.table(
            distinct_sets.join(canonical_ids, "set_id", "semi"), "distinct"
        )
        self._segments = distinct_sets.select("set_id", "size", inline("segments"))
        self.prefixes = self._prefixes(distinct_sets)

    def _reaches(self, overlap: Column, union_size: Column) -> Column:
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )

    def _may_link(
        self, max_overlap: Column, size: Column, other_size: Column
    ) -> Column:
        """Check whether sets of these sizes meet the threshold if they share ``max_overlap``."""
        return self._reaches(max_overlap, size + other_size - max_overlap)

    def _prefixes(self, shingle_sets: DataFrame) -> DataFrame:
        """Return ``(shingle, set_id, size, rest)`` for each shingle in a set's prefix.

        The prefix holds the shingles that could be a matching pair's first common shingle.
        ``rest`` counts the set's shingles from this one onward, an upper bound on the overlap.
        """
        shared_shingles = shingle_sets.select(
            "set_id", "size", flatten("segments.shingles").alias("shared")
        )
        with_counts = shared_shingles.withColumn("count", F.size("shared").cast("long"))
        exploded = with_counts.select("set_id", "size", "count", posexplode("shared"))
        max_overlap = (col("count") - col("pos")).alias("rest")
        prefixes = exploded.select(
            col("col").alias("shingle"), "set_id", "size", max_overlap
        )
        return prefixes.where(self._reaches(col("rest"), col("size")))

    def pairs_with_hubs(self) -> DataFrame:
        """Pair sets with each prefix shingle's hub, the set with the fewest rarer shingles."""
        hubs = self.prefixes.groupBy("shingle").agg(
            _select_hub("set_id", "size", "rest")
        )
        max_overlap = least("rest", "hub.rest")
        candidates = lookup_join(self.prefixes, hubs, ["shingle"]).where(
            (col("set_id") != col("hub.set_id"))
            & self._may_link(max_overlap, col("size"), col("hub.size"))
        )
        return _distinct_pairs(candidates, "set_id", "hub.set_id")

    def pairs_across(self, prefixes: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets are in different ``known`` components.

        At least one set in each pair is outside the component of the shingle's hub, so only those
        sets form the probe side. The join is salted: each shingle's sets are split into cells, and
        probe rows are replicated to every cell.
        """
        shingle_stats = prefixes.groupBy("shingle").agg(
            _select_hub("known"),
            F.min("size").alias("least_size"),
            ceil(count("*") / _CELL_SIZE).alias("cells"),
            (F.min("known") < F.max("known")).alias("is_mixed"),
        )
        mixed_prefixes = self._scratch.table(
            lookup_join(prefixes, shingle_stats.where("is_mixed"), ["shingle"]), "mixed"
        )
        probe_side = mixed_prefixes.where(
            (col("known") != col("hub.known"))
            & self._may_link(col("rest"), col("size"), col("least_size"))
        ).withColumn("cell", explode(sequence(lit(0), col("cells") - 1)))
        index_side = mixed_prefixes.select(
            "shingle",
            pmod(xxhash64("set_id"), col("cells")).alias("cell"),
            struct("set_id", "known", "size", "rest").alias("host"),
        )
        candidates = probe_side.join(index_side, ["shingle", "cell"]).where(
            (col("known") != col("host.known"))
            & self._may_link(least("rest", "host.rest"), col("size"), col("host.size"))
        )
        return _distinct_pairs(candidates, "set_id", "host.set_id")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` that meet the threshold after summing per-fragment overlaps."""
        left_segments = self._segments.toDF("a", "a_size", "fragment", "a_shingles")
        right_segments = self._segments.toDF("b", "b_size", "fragment", "b_shingles")
        partial_overlap = F.size(array_intersect("a_shingles", "b_shingles"))
        overlaps = (
            pairs.join(left_segments, "a")
            .join(right_segments, ["b", "fragment"])
            .groupBy("a", "b", "a_size", "b_size")
            .agg(F.sum(partial_overlap).alias("overlap"))
        )
        union_size = col("a_size") + col("b_size") - col("overlap")
        matches = overlaps.where(self._reaches(col("overlap"), union_size))
        return matches.select(
            "a", "b", "overlap", (col("overlap") / union_size).alias("jaccard")
        )


def _select_hub(*fields: str) -> Column:
    return F.min(struct((col("size") - col("rest")).alias("rarer"), *fields)).alias(
        "hub"
    )


def _distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return df.select(
        least(left_col, right_col).alias("a"), greatest(left_col, right_col).alias("b")
    ).distinct()


def _build_shingle_sets(blocks: Blocks, words: int, threshold: Fraction) -> DataFrame:
    """Return each document's set size, plus digest and segments if it shares enough to match."""
    # Key collisions only affect the shingle ordering, not the result.
    shards = Shards(blocks.count, key_bytes=5)

    def count_shingles(block: Block) -> pa.Table:
        keys, _, key_indices = _fingerprint_shingles(block, words)
        return shards.rows(block.number, keys, np.bincount(key_indices))

    frequencies = shards.combine(blocks.map(count_shingles, KEY_SCHEMA), np.add)
    return blocks.map_answered(
        [frequencies],
        partial(_segment_shingle_sets, words, threshold),
        _SHINGLE_SET_SCHEMA,
    )


def _fingerprint_shingles(
    block: Block, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct fingerprints, and each set element's document and fingerprint index."""
    words = Words.between_blanks(pc.ascii_lower(block.texts))
    starts_by_size = {
        size: words.bounds[:-1][words.counts == size] for size in range(1, length)
    }
    starts_by_size[length] = words.window_starts(length)
    fingerprints = np.concatenate(
        [words.fingerprints(starts, size) for size, starts in starts_by_size.items()]
    )
    keys, key_indices = np.unique(fingerprints, return_inverse=True)
    encoded_pairs = np.sort(
        words.owners[np.concatenate(list(starts_by_size.values()))] * len(keys)
        + key_indices
    )
    return keys, *np.divmod(encoded_pairs[run_bounds(encoded_pairs)[:-1]], len(keys))


def _segment_shingle_sets(
    words: int, threshold: Fraction, block: Block, answers: list[np.ndarray]
) -> pa.Table:
    keys, doc_indices, key_indices = _fingerprint_shingles(block, words)
    frequencies = answers[0][key_indices]
    num_docs = len(block.doc_ids)
    sizes = np.bincount(doc_indices, minlength=num_docs)
    shared_counts = np.bincount(doc_indices[frequencies > 1], minlength=num_docs)
    candidate_mask = (sizes > 0) & (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    fingerprints = keys[key_indices].view(np.int64)
    digests = [
        xxhash.xxh3_128_digest(fingerprints[start:end]) if is_candidate else None
        for is_candidate, (start, end) in zip(
            candidate_mask, pairwise(sizes_to_bounds(sizes))
        )
    ]

    selected = np.flatnonzero(candidate_mask[doc_indices] & (frequencies > 1))
    selected = selected[
        np.lexsort(
            (fingerprints[selected], frequencies[selected], doc_indices[selected])
        )
    ]
    fragments = np.log2(frequencies[selected]).astype(np.int64)
    segment_offsets = run_bounds(doc_indices[selected] * 64 + fragments)
    segments = pa.StructArray.from_arrays(
        [
            fragments[segment_offsets[:-1]],
            pa.ListArray.from_arrays(segment_offsets, fingerprints[selected]),
        ],
        ["fragment", "shingles"],
    )
    set_offsets = sizes_to_bounds(
        np.bincount(doc_indices[selected[segment_offsets[:-1]]], minlength=num_docs)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "segments": pa.ListArray.from_arrays(set_offsets, segments),
        }
    )
