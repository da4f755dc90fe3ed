"""Test LSH near-duplicate detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpora import reference_components, with_conflicting_columns
from tests.support import multiset, rows
from tidemill.llm import embeddings
from tidemill.llm.embeddings import HashFamily, find_near_duplicate_vectors


def table(spark, vectors):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(spark.createDataFrame(list(vectors), schema))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_cosine(cosine: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    anchors, noise = np.random.default_rng(17).normal(size=(2, count, 32))
    anchors = normalize_vectors(anchors)
    orthogonal = normalize_vectors(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def test_link_counts_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_CELL_SIZE", 25)
    rng = np.random.default_rng(18)
    centroids = rng.normal(size=(30, 16))[[*[0] * 150, *rng.integers(30, size=250)]]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.1, 0.3], (400, 1)
    )
    vectors *= rng.choice([1, 1, 50], (400, 1))
    labels = rng.integers(2, size=400)
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = reference_components(range(400), np.argwhere(adjacency).tolist())

    df = table(spark, zip(range(400), vectors.tolist(), labels.tolist()))
    expected = (
        (n, adjacency[n].sum() - 1, min_id, min_id == n)
        for n, min_id in components.items()
    )
    assert rows(find_near_duplicate_vectors(df, recall=1 - 1e-6)) == multiset(*expected)


def test_finds_most_pairs_just_above_threshold_and_none_below(spark):
    vectors = np.concatenate(
        [*make_pairs_with_cosine(0.9301, 400), *make_pairs_with_cosine(0.9299, 400)]
    ).tolist()
    result_df = find_near_duplicate_vectors(
        table(spark, ((n, v, n // 800) for n, v in enumerate(vectors)))
    )
    linked_ids = [row.vec_id for row in result_df.where("n_links > 0").collect()]
    assert max(linked_ids) < 800 and len(linked_ids) >= 0.93 * 800


@pytest.mark.parametrize("table_size", [100, 10**6, 10**9])
def test_recall_holds_at_every_table_size(table_size):
    family = HashFamily.reaching(0.97, 0.93, table_size, seed=1)
    left_buckets, right_buckets = map(family.buckets, make_pairs_with_cosine(0.93, 400))
    assert (left_buckets == right_buckets).any(axis=1).mean() >= 0.93


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singleton_rows = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 1.0], None)
    ] * 2
    singleton_rows += [([1.0, 1.0], 2), ([1.0, 1.0, 0.0], 1)]
    linked_rows = [(50, [1.0, 1.0], 1)] * 2 + [
        (51, [1e200, 1e200], 1),
        (None, [1.0, 1.0], 1),
    ]
    df = table(
        spark, [*((n, *row) for n, row in enumerate(singleton_rows)), *linked_rows]
    )
    assert rows(find_near_duplicate_vectors(df)) == multiset(
        *((n, 0, n, True) for n in range(len(singleton_rows))),
        (50, 1, 50, True),
        (51, 1, 50, False),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).isEmpty()
