"""Test benchmark contamination detection against a brute-force search."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)
from tests.support import multiset, physical_plan, rows
from tidemill.llm import decontamination
from tidemill.llm.decontamination import FINGERPRINT_BITS, find_contamination, simhash
from tidemill.operators import joins


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(list(items), "item_id long, text string")
    )


def shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def test_simhash_is_bitwise_majority_of_hashes(spark):
    rng = Random(9)
    windows = [
        [rng.randrange(-(2**63), 2**63) for _ in range(size)] for size in range(1, 46)
    ]
    windows.append([-1] * 45)

    def reference_simhash(hashes: list[int]) -> int:
        bit_counts = (
            sum(h >> bit & 1 for h in hashes) for bit in range(FINGERPRINT_BITS)
        )
        return sum(
            1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
        )

    df = spark.createDataFrame([(window,) for window in windows], "hashes array<long>")
    assert rows(df.select(simhash("hashes"))) == multiset(
        *((reference_simhash(w),) for w in windows)
    )


def test_index_matches_every_fingerprint_within_hamming_radius(spark):
    rng = Random(10)
    item_df = spark.createDataFrame(
        [(1, random_words(rng, 6))], "item long, words array<string>"
    )
    index = decontamination._build_index(item_df, radius=9, blocks=5).collect()
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(60), 9)) for _ in range(3000)
    )
    probes = {(index[0].size, index[0].item_print ^ mask) for mask in flip_masks}
    keys_df = spark.createDataFrame(list(probes), "size int, print long").select(
        "print", decontamination._explode_block_keys(5).alias("key")
    )
    matched_df = keys_df.where(col("key").isin([entry.key for entry in index]))
    assert matched_df.select("print").distinct().count() == len(probes)


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 25, -1], ids=["broadcast", "shuffled"]
)
def test_finds_items_at_any_offset_without_false_positives(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(11)
    shared_prefix = random_words(rng, 7)
    items = [
        random_words(rng, size)
        for size in (5, 6, 9, 13, 14, 18, 19, 29, 39, 56, 57, 300)
    ]
    items += [shared_prefix + random_words(rng, 50) for _ in range(3)]
    placements = ((item, offset) for item in items for offset in range(13))
    texts = [
        random_words(rng, offset) + item + random_words(rng, offset % 3)
        for item, offset in placements
    ]
    texts += [item[:-2] + ["changed", item[-1]] for item in items[7:]]
    texts += [
        items[11][:150] + ["inserted"] + items[11][150:],
        items[11][30:],
        items[11][:150],
    ]
    texts += [
        random_words(rng, 40_000) + items[4] + items[8],
        shared_prefix + random_words(rng, 50),
    ]

    frequencies = Counter(shingle for item in items for shingle in shingles(item))

    def sum_idf(shingle_set: set) -> float:
        return sum(
            math.log1p(len(items) / frequencies[shingle]) for shingle in shingle_set
        )

    expected = {
        (doc_id, item_id): similarity
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(map(shingles, items))
        if (
            similarity := sum_idf(doc_shingles & item_shingles) / sum_idf(item_shingles)
        )
        >= 0.75
    }
    formatted_texts = (
        rng.choice([" ", ",\n", " — "]).join(text).upper() for text in texts
    )
    edge_case_items = [(90, None), (91, ""), (92, "one"), (0, " ".join(items[0]))]
    matches = find_contamination(
        documents(spark, [*enumerate(formatted_texts), *EDGE_CASE_ROWS]),
        benchmark(spark, [*enumerate(map(" ".join, items)), *edge_case_items]),
    ).collect()
    assert len(matches) == len(expected)
    assert {row[:2]: row.similarity for row in matches} == pytest.approx(expected)
    exact_matches = [row for row in matches if row.doc_id < 13 * len(items)]
    assert not [row for row in exact_matches if row.start != row.doc_id % 13]


def test_finds_edited_copies_at_every_offset(spark):
    # The items and their edited copies are synthetic test data.
    rng = Random(12)
    items = [
        random_words(rng, size) for size in (24, 29, 30, 31, 32, 39, 40, 57, 58, 59)
    ]
    copies = []
    for item in items:
        middle = len(item) // 2
        head, tail = item[:middle], item[middle:]
        copies += [
            head + ["changed"] + tail[1:],
            head + ["inserted"] + tail,
            head + tail[1:],
        ]
        copies += [
            item[-6:] + item[:-6],
            apply_random_edits(rng, item, 2),
            apply_random_edits(rng, item, 3),
        ]
    texts = [
        random_words(rng, offset) + copy + random_words(rng, 9)
        for copy in copies
        for offset in range(24)
    ]

    item_shingle_sets = list(map(shingles, items))
    assert len(set().union(*item_shingle_sets)) == sum(map(len, item_shingle_sets))
    expected = {
        (doc_id, item_id): similarity
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(item_shingle_sets)
        if (similarity := len(doc_shingles & item_shingles) / len(item_shingles))
        >= 0.75
    }
    matches = find_contamination(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
    ).collect()
    assert len(matches) == len(expected)
    assert {row[:2]: row.similarity for row in matches} == pytest.approx(expected)


def test_items_shorter_than_a_shingle_require_full_match(spark):
    # The questions are synthetic test data.
    items = [
        "Name Zorland's capital",
        "在这些河流之中，哪一条最长？",
        "哪一座山最高",
        "Why?",
        "?",
    ]
    texts = [
        items[0],
        "Now: NAME Zorland's capital, please.",
        f"问题：{items[1]}请回答。",
        items[2],
        "Name Zorland's old capital",
        "在这些河流之中，哪一条最短？",
        "and why not",
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, enumerate(items))
    expected = [(0, 0, 1.0, 0), (1, 0, 1.0, 1), (2, 1, 1.0, 1), (3, 2, 1.0, 0)]
    assert rows(find_contamination(docs_df, benchmark_df)) == multiset(*expected)
    assert rows(
        find_contamination(docs_df, benchmark_df, least_item_bytes=0)
    ) == multiset(*expected, (6, 3, 1.0, 1))


def test_deduplicates_documents_but_reports_identical_items_separately(spark):
    item = "which of these rivers is the longest one"
    docs_df = documents(spark, [(1, item), (1, item), (1, "other"), (None, item)])
    matches_df = find_contamination(
        docs_df, benchmark(spark, [(7, item), (None, item.title())])
    )
    assert rows(matches_df) == multiset((1, 7, 1.0, 0), (1, None, 1.0, 0))


def test_scores_candidate_only_against_its_own_document_version(spark):
    words = "a b c d e".split()
    texts_df = spark.range(50).selectExpr(
        "1L AS doc_id", "id AS version", "'a b c d e' AS text"
    )
    candidates_df = texts_df.selectExpr(
        "doc_id", "version", "7L AS item", "5 AS length", "0 AS start"
    )
    items_df = spark.createDataFrame([(7, words)], "item long, words array<string>")
    weights_df = decontamination._compute_shingle_weights(items_df, 5)
    scored_df = decontamination._score_candidates(
        texts_df, candidates_df.where("version = 3"), weights_df, 5
    )
    assert rows(scored_df.select("version", "similarity")) == multiset((3, 1.0))


def test_empty_input_returns_no_matches(spark):
    assert find_contamination(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).isEmpty()
    assert find_contamination(
        documents(spark, []), benchmark(spark, EDGE_CASE_ROWS)
    ).isEmpty()


def test_candidate_search_uses_no_python_udfs_or_cross_joins(spark):
    texts_df = spark.range(1).selectExpr(
        "id AS doc_id", "id AS version", "'a b c d e f' AS text"
    )
    items_df = texts_df.selectExpr("1L AS item", "split(text, ' ') AS words")
    index_df = decontamination._build_index(items_df, 9, 5)
    plan = physical_plan(decontamination._find_candidates(texts_df, index_df, 9, 5))
    for forbidden_operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop"):
        assert forbidden_operator not in plan
