"""Tests for prefix-doubling substring deduplication against a brute-force index of all windows."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    split_on_whitespace,
    documents,
    deduplicate_by_id,
    random_words,
)
from tests.support import multiset, rows
from tidemill.llm.substrings import (
    estimate_longest_repeats,
    remove_duplicate_substrings,
)


def windows(words: list[str], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = Random(3)
    passages = [random_words(rng, size) for size in (6, 12, 19, 20, 21, 39, 40, 75)]
    texts = [
        [
            word
            for _ in range(4)
            for word in random_words(rng, gap) + rng.choice(passages)
        ]
        for gap in (0, 1, 9) * 12
    ]
    texts += [
        ["la"] * 60,
        ["tick", "tock"] * 30,
        [word.upper() for word in passages[-1]],
    ]
    texts.append(random_words(rng, 30_000) + passages[-1])
    rng.shuffle(texts)
    return [
        *enumerate(rng.choice([" ", "\n ", "\t"]).join(text) for text in texts),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    "window, block_bytes", [(20, 20_000), (13, 1 << 20), (3, 50_000)]
)
def test_removes_duplicate_windows_after_first_occurrence(
    spark, corpus, window, block_bytes
):
    seen, expected = set(), {}
    for doc_id, text in deduplicate_by_id(corpus).items():
        words, removed_positions = split_on_whitespace(text), set()
        for start, ngram in enumerate(windows(words, window)):
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[doc_id] = (
            len(words),
            len(removed_positions),
            sorted(removed_positions),
            deduped_text,
        )

    result = remove_duplicate_substrings(
        documents(spark, corpus), window, block_bytes
    ).collect()
    assert len(result) == len(expected)
    for doc_id, n_words, n_removed, spans, deduped_text in result:
        positions = [position for span in spans for position in range(*span)]
        assert (n_words, n_removed, positions, deduped_text) == expected[doc_id]


def test_window_length_doubles_until_no_repeats_remain(spark, corpus):
    words_by_doc = {
        n: split_on_whitespace(text) for n, text in deduplicate_by_id(corpus).items()
    }
    expected = {}
    for length in (16, 32, 64, 128, 256):
        counts = Counter(
            ngram for words in words_by_doc.values() for ngram in windows(words, length)
        )
        for doc_id, words in words_by_doc.items():
            if n_repeated := sum(counts[ngram] > 1 for ngram in windows(words, length)):
                expected[doc_id] = (doc_id, length, n_repeated)
    assert rows(
        estimate_longest_repeats(documents(spark, corpus), 16, 50_000)
    ) == multiset(*expected.values())


def test_texts_without_duplicates_keep_all_words(spark):
    result_df = remove_duplicate_substrings(
        documents(spark, [(1, " a  b "), (2, None)])
    )
    assert rows(result_df) == multiset((1, 2, 0, (), "a b"), (2, 0, 0, (), ""))


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
