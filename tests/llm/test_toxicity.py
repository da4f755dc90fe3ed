"""Tests for toxicity scoring and toxic passage detection. The insults are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words
from tests.support import multiset, rows
from tidemill.llm.toxicity import (
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)

INSULTS = ["zorkwit", "zorkface", "zorkbrain", "glürp"]
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_maximal_segments(scores: list[float], offset: int = 0) -> list[tuple]:
    """Find the shortest maximum-sum segment by brute force, then recurse on either side."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *reference_maximal_segments(scores[:start], offset),
        best,
        *reference_maximal_segments(scores[end:], offset + end),
    ]


@settings(max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores
    )


def example(rng: Random, is_toxic: bool) -> str:
    words = random_words(rng, 150)
    for position in rng.sample(range(150), 4 * is_toxic):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(5)
    docs_df = documents(
        spark, [*((n, example(rng, n % 5 == 0)) for n in range(150)), *EDGE_CASE_ROWS]
    )
    labels = [(n, int(n % 5 == 0)) for n in range(150)] + [
        (0, 0),
        (None, 1),
        (-1, 0),
        (-4, None),
    ]
    return fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_classifies_held_out_texts(spark, model):
    rng = Random(6)
    docs_df = documents(spark, [(n, example(rng, n % 2 == 1)) for n in range(60)])
    predictions_df = score_toxicity(docs_df, model).selectExpr("doc_id", "score >= 0.7")
    assert rows(predictions_df) == multiset(*((n, n % 2 == 1) for n in range(60)))


def test_finds_all_toxic_spans_in_long_text(spark, model):
    rng = Random(7)
    toxic_passages = ["GLÜRP, you zorkwit—zorkface", "zorkhead zorkmouth glürp"]
    filler = [" ".join(["😀", *random_words(rng, 20_000)]) for _ in range(2)]
    text = f"{filler[0]} “{toxic_passages[0]}!” {filler[1]} {toxic_passages[1]}"
    result = score_toxicity(documents(spark, [(1, text)]), model).first()
    assert [
        text[passage.start : passage.end] for passage in result.passages
    ] == toxic_passages
    assert result.score >= 0.7


def test_single_toxic_word_is_not_significant_in_long_text(spark, model):
    texts = [
        (size, " ".join([*random_words(Random(8), size), "glürp"]))
        for size in (5, 20_000)
    ]
    scores_df = score_toxicity(documents(spark, texts), model)
    assert rows(scores_df.selectExpr("doc_id", "size(passages)")) == multiset(
        (5, 1), (20_000, 0)
    )


def test_edge_case_rows_score_near_zero(spark, model):
    scores_df = score_toxicity(documents(spark, EDGE_CASE_ROWS), model)
    actual_df = scores_df.selectExpr("doc_id", "score between 0 and 0.05", "passages")
    assert rows(actual_df) == multiset(
        *((doc_id, True, ()) for doc_id, _ in EDGE_CASE_ROWS)
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(-4, 0)], [(-4, 0), (-6, 1)]])
def test_insufficient_labels_yield_no_toxic_predictions(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scores_df = score_toxicity(
        docs_df,
        fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)),
    )
    ((score,),) = rows(scores_df.select("score"))
    assert 0 < score < 0.7
