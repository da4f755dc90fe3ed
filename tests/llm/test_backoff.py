"""Test Stupid Backoff scores against a pure-Python reference model."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import udf

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    split_on_whitespace,
    documents,
    deduplicate_by_id,
    random_words,
)
from tests.support import physical_plan
from tidemill.llm import backoff
from tidemill.llm.backoff import count_ngrams, score_corpus, score_with_counts
from tidemill.llm.blocks import Blocks
from tidemill.storage import materialize


def lowercase_words(text: str) -> list[str]:
    return split_on_whitespace(text.lower())


def ngram_counts(words: list[str]) -> Counter:
    """Count n-grams of orders 1 to 3. The empty n-gram holds the total word count."""
    ngrams = (words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return Counter(map(tuple, ngrams)) + Counter({(): len(words)})


def expected_score(words: list[str], counts: Counter) -> tuple:
    def score_ngram(ngram: tuple) -> float:
        if len(ngram) == 1:
            return max(counts[ngram], 0.5) / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    ngrams = (tuple(words[max(end - 3, 0) : end]) for end in range(1, len(words) + 1))
    log_score = sum(math.log10(score_ngram(ngram)) for ngram in ngrams)
    oov_count = sum(not counts[word,] for word in words)
    perplexity = 10 ** (-log_score / len(words)) if words else None
    return pytest.approx((len(words), oov_count, log_score, perplexity))


def collect_sorted_scores(scores_df) -> list[tuple]:
    return sorted((row[0], row[1:]) for row in scores_df.collect())


@pytest.fixture(scope="module")
def corpus():
    rng = Random(4)
    texts = [
        random_words(rng, size, "a B c")
        for size in (1, 2, 3, 20_000, *range(5, 200, 15))
    ]
    texts += [texts[5], ["rare", "words", "said"] * 3]
    return [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS]


def test_scores_documents_with_leave_one_out_counts(spark, corpus):
    texts = {
        doc_id: lowercase_words(text)
        for doc_id, text in deduplicate_by_id(corpus).items()
    }
    counts = sum(map(ngram_counts, texts.values()), Counter())
    expected = [
        (n, expected_score(words, counts - ngram_counts(words)))
        for n, words in texts.items()
    ]
    assert (
        collect_sorted_scores(score_corpus(documents(spark, corpus), block_bytes=9_000))
        == expected
    )


def test_partitions_texts_into_blocks_once_for_all_ngram_orders(spark, corpus):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    scores_df = score_corpus(
        documents(spark, corpus).withColumn("text", count_reads("text"))
    )
    assert physical_plan(scores_df).count("Exchange hashpartitioning") == 1
    assert [doc_id for doc_id, _ in collect_sorted_scores(scores_df)] == list(
        deduplicate_by_id(corpus)
    )
    # One scan to measure the texts and one to partition them into blocks.
    assert read_count.value <= 2 * len(corpus)


def test_explodes_each_block_once_per_ngram_order(spark, corpus, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_map = Blocks.map

    def counting_map(blocks, compute, schema):
        def counting_compute(block):
            call_count.add(1)
            return compute(block)

        return original_map(blocks, counting_compute, schema)

    monkeypatch.setattr(Blocks, "map", counting_map)
    assert len(collect_sorted_scores(score_corpus(documents(spark, corpus)))) == len(
        deduplicate_by_id(corpus)
    )
    assert call_count.value == 3


def test_count_and_join_use_one_shuffle_per_ngram_order(spark, corpus, monkeypatch):
    shuffle_counts = []

    def materialize_spy(df, label):
        shuffle_counts.append(physical_plan(df).count("Exchange hashpartitioning"))
        return materialize(df, label)

    monkeypatch.setattr(backoff, "materialize", materialize_spy)
    score_corpus(documents(spark, corpus))
    assert shuffle_counts == [1, 1, 1]


def test_scoring_handles_blank_texts_and_empty_counts(spark):
    blank_df = documents(spark, [(1, None), (2, " ")])
    assert collect_sorted_scores(score_corpus(blank_df)) == [
        (n, expected_score([], Counter())) for n in (1, 2)
    ]
    scores_df = score_with_counts(
        count_ngrams(blank_df), documents(spark, [(1, "two words")])
    )
    assert collect_sorted_scores(scores_df) == [
        (1, expected_score(["two", "words"], Counter()))
    ]


def test_scores_documents_with_counts_from_another_corpus(spark, corpus):
    train_rows, test_rows = corpus[4:10], corpus[10:]
    counts = sum(
        (ngram_counts(lowercase_words(text)) for _, text in train_rows), Counter()
    )
    count_tables = count_ngrams(documents(spark, train_rows), block_bytes=400)
    expected = [
        (n, expected_score(lowercase_words(t), counts))
        for n, t in deduplicate_by_id(test_rows).items()
    ]
    assert (
        collect_sorted_scores(
            score_with_counts(count_tables, documents(spark, test_rows))
        )
        == expected
    )


def test_empty_input_returns_no_scores(spark):
    assert score_corpus(documents(spark, [])).isEmpty()
