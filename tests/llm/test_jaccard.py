"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    split_on_whitespace,
    documents,
    apply_random_edits,
    reference_components,
    deduplicate_by_id,
    random_words,
)
from tests.support import multiset, rows
from tidemill.llm import jaccard
from tidemill.llm.jaccard import find_similar_pairs, cluster_near_duplicates


def shingle_sets(corpus) -> dict[int, frozenset]:
    def extract_shingles(text: str) -> frozenset:
        words = split_on_whitespace(text.encode().lower().decode())
        starts = range(max(len(words) - 4, bool(words)))
        return frozenset(tuple(words[start : start + 5]) for start in starts)

    return {
        doc_id: extract_shingles(text)
        for doc_id, text in deduplicate_by_id(corpus).items()
    }


def brute_force_similar_pairs(sets: dict[int, frozenset]) -> list[tuple[int, int]]:
    pairs = combinations(sets.items(), 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if x and 4 * len(x & y) >= 3 * len(x | y)
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    texts = []
    for size in (12, 40, 90, 150):
        base = random_words(rng, size)
        for _ in range(25):
            texts.append(
                apply_random_edits(rng, base, rng.randrange(5))[rng.randrange(4) :]
            )
    # A chain of overlapping windows with disjoint ends, and texts dominated by a shared passage.
    chain_words = random_words(rng, 400)
    passage = random_words(rng, 60)
    long_text = random_words(rng, 30_000)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 12)]
    texts += [
        random_words(rng, prefix_length) + passage for prefix_length in range(0, 40, 2)
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 300)]
    # Pairs exactly at and just below the threshold, and short texts that differ in case.
    texts += [list("abcdefg"), list("abcdefgh"), list("stuvwx"), list("stuvwxy")]
    texts += [["A", "b"], ["a", "\tB"], ["É"], ["é"], ["x"] * 5, ["x"] * 50, ["x"] * 4]
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS]


def test_clusters_match_brute_force(spark, corpus):
    sets = shingle_sets(corpus)
    components = reference_components(sets, brute_force_similar_pairs(sets))
    clusters_df = cluster_near_duplicates(documents(spark, corpus), block_bytes=40_000)
    assert rows(clusters_df) == multiset(
        *((n, len(sets[n]), components[n]) for n in sets)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, corpus, monkeypatch):
    monkeypatch.setattr(jaccard, "_CELL_SIZE", 4)
    sets = shingle_sets(corpus)
    min_id_by_set = {
        shingles: doc_id for doc_id, shingles in reversed(sets.items()) if shingles
    }
    distinct_sets = {doc_id: sets[doc_id] for doc_id in sorted(min_id_by_set.values())}

    pairs_df, members_df = find_similar_pairs(documents(spark, corpus))
    expected = (
        (a, b, len(sets[a] & sets[b]))
        for a, b in brute_force_similar_pairs(distinct_sets)
    )
    assert rows(pairs_df.drop("jaccard")) == multiset(*expected)
    assert rows(members_df) == multiset(
        *((n, len(s), min_id_by_set.get(s, n)) for n, s in sets.items())
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard._SimilarityJoin.links

    def counting_links(join, pairs):
        pair_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard._SimilarityJoin, "links", counting_links)
    rng = Random(2)
    base = random_words(rng, 200)
    near_duplicates = enumerate(
        " ".join(apply_random_edits(rng, base, rng.randint(1, 2))) for _ in range(1500)
    )
    clusters_df = cluster_near_duplicates(documents(spark, near_duplicates))
    assert rows(clusters_df.select("component_id")) == {(0,): 1500}
    assert sum(pair_counts) < 10 * 1500


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
