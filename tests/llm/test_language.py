"""Test language identification on synthetic languages."""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import upper

from tests.llm.corpora import documents, random_words, with_conflicting_columns
from tests.support import multiset, rows
from tidemill.llm.language import (
    fit_language_model,
    identify_languages,
    build_output_code,
)

SYLLABLES = {
    "aa": "ba ko mi tu ne sa",
    "bb": "ba ko rü sch en ung",
    "cc": "ba mi eau où que ti",
    "dd": "ка ро ни ст во ли",
    "ee": "山 川 の は 語 ー",
    "ff": "th er ing on sa wh",
}
LANGUAGES = list(SYLLABLES)


def random_text(rng: Random, language: str, num_words: int) -> str:
    return " ".join(random_words(rng, num_words, SYLLABLES[language]))


def make_labelled_df(spark, examples):
    return with_conflicting_columns(
        spark.createDataFrame(examples, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(12)
    imbalanced_labels = LANGUAGES * 20 + ["aa"] * 300
    examples = [
        (language, random_text(rng, language, 60)) for language in imbalanced_labels
    ]
    examples += [(None, "no language"), ("aa", None), ("zz", "123"), examples[0]]
    return fit_language_model(
        make_labelled_df(spark, examples), examples_per_language=50
    )


@pytest.fixture(scope="module")
def held_out(spark):
    rng = Random(13)
    sizes = [12] * 54 + [20_000] * 6
    texts = (random_text(rng, LANGUAGES[n % 6], size) for n, size in enumerate(sizes))
    return documents(spark, enumerate(texts))


def test_identifies_language_of_held_out_texts_case_insensitively(held_out, model):
    predictions_df = identify_languages(
        held_out.withColumn("text", upper("text")), model
    )
    result_df = predictions_df.selectExpr(
        "doc_id", "lang_pred", "score between 0.5 and 1"
    )
    assert rows(result_df) == multiset(
        *((n, LANGUAGES[n % 6], True) for n in range(60))
    )


def test_output_code_corrects_one_inverted_classifier(held_out, model):
    weights = model.weights.copy()
    weights[0] *= -1
    predictions_df = identify_languages(
        held_out.where("doc_id >= 54"), replace(model, weights=weights)
    )
    assert sorted(predictions_df.select("doc_id", "lang_pred").collect()) == list(
        enumerate(LANGUAGES, 54)
    )


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (3, 2), (4, 4), (20, 12), (150, 18)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    code = build_output_code(languages)
    assert min((a != b).sum() for a, b in combinations(code, 2)) >= distance
    assert code.shape[1] < 80


def test_mixed_language_and_very_short_texts_are_ambiguous(spark, model):
    rng = Random(14)
    mixed_text = " ".join(random_text(rng, language, 100) for language in LANGUAGES[1:])
    docs_df = documents(
        spark, [(1, mixed_text), (2, "ba"), (3, random_text(rng, "dd", 100))]
    )
    predictions_df = identify_languages(docs_df, model).select("doc_id", "ambiguous")
    assert rows(predictions_df) == multiset((1, True), (2, True), (3, False))


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [(1, None), (2, ""), (3, "12 + 😀́"), (3, "12 + 😀́"), (None, " ")]
    predictions_df = identify_languages(documents(spark, texts), model)
    assert rows(predictions_df) == multiset(
        *((doc_id, "und", 0.0, True) for doc_id, _ in texts)
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "examples, expected", [([], ("und", 0)), ([("aa", "ba")], ("aa", 1))]
)
def test_model_trained_on_zero_or_one_language(spark, examples, expected):
    model = fit_language_model(make_labelled_df(spark, examples))
    predictions_df = identify_languages(documents(spark, [(1, "ko")]), model)
    assert rows(predictions_df.select("lang_pred", "score")) == multiset(expected)
