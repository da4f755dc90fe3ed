"""Near-duplicate vector detection with Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, high cosine similarity means small Euclidean distance. Each hash table quantises
a few Gaussian projections into a bucket, so similar vectors collide in at least one table with
high probability. Vectors in a bucket are then compared exactly, tile by tile. Each tile emits only
a neighbour count and a local component root per vector, never the individual pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tidemill.llm.corpus import sizes_to_bounds, map_batches, run_bounds
from tidemill.operators.graph import connected_components
from tidemill.operators.joins import lookup_join
from tidemill.storage import ScratchTables, materialize

# A bucket is split into cells of about this many vectors; a tile compares two cells.
_CELL_SIZE = 400
_VECTOR_BATCH_SIZE = 2_000

# Target average number of collisions with unrelated vectors, per vector and hash table.
_RANDOM_COLLISION_BUDGET = 0.1


@dataclass(frozen=True)
class HashFamily:
    """An LSH family: ``tables`` hash tables of ``projections`` projections binned by ``width``."""

    width: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def reaching(
        cls, recall: float, threshold: float, num_vectors: int, seed: int
    ) -> HashFamily:
        """Size a family to achieve ``recall`` at ``threshold`` within the collision budget."""
        distance = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = 4 * distance
        inverse_collision_rate = max(num_vectors, 1) / _RANDOM_COLLISION_BUDGET
        projections = math.ceil(
            math.log(inverse_collision_rate)
            / -math.log(_collision_probability(width / math.sqrt(2)))
        )
        log_miss_prob = math.log1p(
            -(_collision_probability(width / distance) ** projections)
        )
        return cls(
            width, projections, math.ceil(math.log1p(-recall) / log_miss_prob), seed
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Hash the quantised projections into bucket ids of shape ``(vectors, tables)``."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        count = self.tables * self.projections
        directions = rng.normal(size=(unit_vectors.shape[1], count))
        shifts = rng.random(count)
        bins = np.floor(unit_vectors @ directions / self.width + shifts).astype(
            np.int64
        )
        hashes = bins * rng.integers(1 << 62, size=count) + rng.integers(
            1 << 62, size=count
        )
        return hashes.reshape(len(unit_vectors), self.tables, self.projections).sum(
            axis=2
        )


def _collision_probability(ratio: float) -> float:
    """Return the per-projection collision probability; ``ratio`` is bin width over distance."""
    tail = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - tail


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.93, recall: float = 0.97, seed: int = 0
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``(vec_id, n_links, component_id, kept)``.

    The input schema is ``(vec_id, embedding, label)``. Vectors with the same label and dimension
    are linked if their double-precision cosine similarity is at least ``threshold``. A pair exactly
    at the threshold is found with probability ``recall`` regardless of input size. Closer pairs are
    more likely to be found, and identical vectors always are. ``component_id`` is the minimum id in
    the connected component, and that vector is marked ``kept``.

    A vector is never linked if it is unlabelled, null, empty or all zeros, or contains a null or
    non-finite value. Rows with a null id are dropped. Rows are deduplicated by id, keeping the
    maximum ``(label, embedding)``. Other columns are ignored, and empty input yields empty output.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie from 0.5 to 1, and recall between 0 and 1")
    with ScratchTables() as scratch:
        vectors = scratch.table(_deduplicate_by_id(embeddings), "vectors")
        valid_vectors = vectors.where(col("digest").isNotNull())
        copy_counts = valid_vectors.groupBy("digest").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies")
        )
        copy_counts = scratch.table(copy_counts, "copies")
        distinct_vectors = valid_vectors.withColumnRenamed("vec_id", "id").join(
            copy_counts.drop("digest"), "id"
        )

        max_label_count = (
            valid_vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
        )
        family = HashFamily.reaching(recall, threshold, max_label_count, seed)
        hashed_vectors = scratch.table(
            _assign_lsh_buckets(distinct_vectors, family), "hashed"
        )
        tiles = scratch.table(_assign_tiles(hashed_vectors), "tiles")
        matches = scratch.table(
            _compare_tiles(tiles, hashed_vectors, threshold), "found"
        )
        neighbour_counts = matches.groupBy("id").agg(
            F.sum("partners").alias("partners")
        )
        components = connected_components(matches, "id", "root").toDF("id", "component")

        digest_lookup = copy_counts.join(neighbour_counts, "id", "left").join(
            components, "id", "left"
        )
        link_count = col("copies") - 1 + zeroifnull("partners")
        members = lookup_join(valid_vectors, digest_lookup, ["digest"]).select(
            "vec_id",
            link_count.alias("n_links"),
            coalesce("component", "id").alias("component"),
        )
        component = coalesce("component", "vec_id")
        result = vectors.join(members, "vec_id", "left").select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component.alias("component_id"),
            (component == col("vec_id")).alias("kept"),
        )
        return materialize(result, "duplicates")


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Return ``(vec_id, label, embedding, digest)`` per id; invalid vectors get a null digest."""
    deduplicated = (
        embeddings.where(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    digest = struct(xxhash64("label", "embedding"), xxhash64("embedding", "label"))
    return deduplicated.withColumn("digest", when(is_valid, digest))


def _normalize_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened L2-normalized values and the offsets of each vector."""
    sizes = vectors.value_lengths().to_numpy()
    offsets = sizes_to_bounds(sizes)
    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), sizes)
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), sizes),
        offsets,
    )


def _assign_lsh_buckets(vectors: DataFrame, family: HashFamily) -> DataFrame:
    """Return ``(id, copies, embedding, buckets)``, with buckets scoped by label and dimension."""

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                same_dim_rows = batch.filter(dims == dim)
                for start in range(0, len(same_dim_rows), _VECTOR_BATCH_SIZE):
                    chunk = same_dim_rows.slice(start, _VECTOR_BATCH_SIZE)
                    buckets = family.buckets(
                        _normalize_vectors(chunk["embedding"])[0].reshape(-1, dim)
                    )
                    buckets += chunk["label"].to_numpy()[:, None]
                    offsets = np.arange(len(chunk) + 1) * family.tables
                    bucket_lists = pa.ListArray.from_arrays(offsets, buckets.ravel())
                    yield chunk.drop_columns("label").append_column(
                        "buckets", bucket_lists
                    )

    embedding_type = vectors.schema["embedding"].dataType.simpleString()
    return map_batches(
        vectors.select("id", "copies", "embedding", xxhash64("label").alias("label")),
        add_buckets,
        f"id long, copies long, embedding {embedding_type}, buckets array<long>",
    )


def _assign_tiles(hashed_vectors: DataFrame) -> DataFrame:
    """Return ``(id, table, tile, side)`` for each tile that a vector is assigned to.

    A tile within one cell has only side 0. A tile of two cells compares side 1 with side 2.
    """
    entries = hashed_vectors.select(
        "id", posexplode("buckets").alias("table", "bucket")
    )
    candidate_buckets = (
        entries.groupBy("table", "bucket")
        .agg(F.count("*").alias("size"), bit_xor(xxhash64("id")).alias("content"))
        .where(col("size") > 1)
        # Similar vectors produce identical buckets in many tables; keep only the first.
        .groupBy("size", "content")
        .agg(F.min("table").alias("table"), min_by("bucket", "table").alias("bucket"))
        .select("table", "bucket", ceil(col("size") / _CELL_SIZE).alias("cells"))
    )
    own_cell = pmod(xxhash64("id"), col("cells"))
    other_cell = col("other")
    return (
        lookup_join(entries, candidate_buckets, ["table", "bucket"])
        .withColumn("other", explode(sequence(lit(0), col("cells") - 1)))
        .select(
            "id",
            "table",
            xxhash64("table", "bucket", sort_array(array(own_cell, other_cell))).alias(
                "tile"
            ),
            when(own_cell < other_cell, 1)
            .when(own_cell > other_cell, 2)
            .otherwise(0)
            .alias("side"),
        )
    )


def _compare_tiles(
    tiles: DataFrame, hashed_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(id, root, partners)``: each match's local component root and neighbour count."""

    def compare_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("tile", "ascending"), ("id", "ascending")])
        ids, copy_counts, sides = (
            rows[name].to_numpy() for name in ("id", "copies", "side")
        )
        unit_values, vector_offsets = _normalize_vectors(
            rows["embedding"].combine_chunks()
        )
        earlier_buckets = pc.list_flatten(rows["earlier"]).to_numpy()
        bucket_offsets = sizes_to_bounds(
            pc.list_value_length(rows["earlier"]).to_numpy()
        )
        neighbour_counts = np.zeros_like(copy_counts)
        roots = ids.copy()
        for start, end in pairwise(run_bounds(rows["tile"].to_numpy())):
            vectors = unit_values[vector_offsets[start] : vector_offsets[end]].reshape(
                end - start, -1
            )
            adjacency = vectors @ vectors.T >= threshold
            np.fill_diagonal(adjacency, False)
            if adjacency.any():
                buckets = earlier_buckets[
                    bucket_offsets[start] : bucket_offsets[end]
                ].reshape(end - start, -1)
                adjacency = _deduplicate_tile_edges(
                    adjacency, sides[start:end], buckets
                )
                neighbour_counts[start:end], roots[start:end] = (
                    adjacency @ copy_counts[start:end],
                    ids[start:end][_find_component_roots(adjacency)],
                )
        matches = pa.table(
            {"id": ids, "root": roots, "partners": neighbour_counts}
        ).filter(neighbour_counts > 0)
        totals = matches.group_by(["id", "root"], use_threads=False).aggregate(
            [("partners", "sum")]
        )
        return totals.rename_columns(matches.column_names)

    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_groups = max(num_partitions, tiles.count() // _VECTOR_BATCH_SIZE)
    return (
        tiles.join(hashed_vectors, "id")
        .withColumn("earlier", F.slice("buckets", 1, col("table")))
        .withColumn("load", pmod("tile", lit(num_groups)))
        .drop("buckets")
        .groupBy("load")
        .applyInArrow(compare_group, "id long, root long, partners long")
    )


def _deduplicate_tile_edges(
    adjacency: np.ndarray, sides: np.ndarray, earlier_buckets: np.ndarray
) -> np.ndarray:
    """Keep only this tile's edges, counting each pair in the first table where it collides."""
    adjacency = np.triu(adjacency)
    if sides[0]:
        adjacency &= sides[:, None] != sides
    for buckets in earlier_buckets.T:
        if not adjacency.any():
            break
        adjacency &= buckets[:, None] != buckets
    return adjacency | adjacency.T


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
