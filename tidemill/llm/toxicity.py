"""Detect toxic passages as maximal-scoring segments of per-token log-odds.

Token log-odds are estimated from labelled documents with a Dirichlet prior (Monroe et al., 2008).
A linear scan finds all maximal-scoring segments (Ruzzo and Tompa, 1999). In clean text, the top
segment score follows an extreme-value distribution (Karlin and Altschul, 1990), which gives each
segment a p-value adjusted for text length. This detects short toxic passages in long texts while
ignoring the isolated matches that occur by chance in any long text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    log,
    substring,
    when,
    xxhash64,
)

from tidemill.llm.corpus import (
    iter_block_slices,
    sizes_to_bounds,
    select_texts_with_id,
    map_batches,
    run_bounds,
    apply_text_udf,
)
from tidemill.llm.words import Words
from tidemill.storage import ScratchTables

TOXICITY_THRESHOLD = 0.7

# Token lookup tries an exact match, then falls back to the longest known stem of these lengths.
_STEM_LENGTHS = (7, 6, 5, 4)

# Cues with lower log-odds mostly reflect the topic or language of the toxic examples.
_MIN_LOG_ODDS = 2.0

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_ASSESSMENT_SCHEMA = (
    "struct<score: double, evidence: double,"
    " passages: array<struct<start: long, end: long, log_odds: double, p_value: double>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon of ``cues`` and ``log_odds``; other tokens get the negative ``background`` score."""

    cues: list[str]
    log_odds: np.ndarray
    background: float
    cue_rate: float
    significance: float
    slope: float = 0.0
    intercept: float = 0.0

    def assessment(self) -> Column:
        """Return a ``(score, evidence, passages)`` struct computed from the ``text`` column."""
        return apply_text_udf(self._assess, _ASSESSMENT_SCHEMA)

    def _assess(self, texts: pa.Array) -> pa.Array:
        token_lists = _tokenize(texts)
        tokens = Words(token_lists)
        scores = self._token_scores(tokens.vocabulary)[tokens.codes]
        evidence = np.zeros(len(texts))
        passages: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row in np.unique(tokens.owners[scores > 0]):
            row_scores = scores[tokens.bounds[row] : tokens.bounds[row + 1]]
            starts, ends = _token_spans(token_lists[row].values)
            for start_idx, end_idx, log_odds in find_maximal_segments(row_scores):
                # Clean text averages at most cue_rate * length * exp(-log_odds) such segments.
                normalized_score = log_odds - math.log(self.cue_rate * len(row_scores))
                p_value = -math.expm1(-math.exp(-normalized_score))
                if p_value <= self.significance:
                    evidence[row] += normalized_score
                    passages[row].append(
                        (starts[start_idx], ends[end_idx - 1], log_odds, p_value)
                    )
        probabilities = _logistic(self.slope * np.log1p(evidence) + self.intercept)
        fields = [probabilities, evidence, pa.array(passages, pa.list_(_PASSAGE_TYPE))]
        return pa.StructArray.from_arrays(fields, ["score", "evidence", "passages"])

    def _token_scores(self, vocabulary: pa.Array) -> np.ndarray:
        cues = pa.array(self.cues, vocabulary.type)
        cue_idx = pc.coalesce(
            *(
                pc.index_in(form, value_set=cues)
                for form in _iter_token_forms(vocabulary)
            )
        )
        return np.append(self.log_odds, self.background)[
            cue_idx.fill_null(len(cues)).to_numpy()
        ]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_cues: int = 50_000,
    prior: float = 0.5,
    significance: float = 0.05,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Up to ``max_examples`` labelled documents are sampled by id hash, then deduplicated by text.
    Null labels are ignored, and conflicting labels resolve to toxic. ``prior`` is the Dirichlet
    pseudo-count per token and class. The model keeps the ``max_cues`` most significant tokens and
    stems, and reports passages with a p-value of at most ``significance``. If either class has no
    examples, the model has no cues and gives every text the same score.
    """
    sampled_labels = (
        labels.where(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = select_texts_with_id(docs).join(broadcast(sampled_labels), "doc_id")
    with ScratchTables() as scratch:
        examples = scratch.table(
            labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        counts = scratch.table(
            map_batches(
                examples, _count_token_forms, "form string, toxic long, clean long"
            )
            .groupBy("form")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        )
        model = _build_lexicon(counts, max_cues, prior, significance)
        scored_df = examples.select(
            model.assessment()["evidence"].alias("evidence"), "toxic"
        )
        scored_table = scored_df.toArrow()
    evidence, toxic = scored_table.sort_by(
        [("evidence", "ascending"), ("toxic", "ascending")]
    ).columns
    slope, intercept = _fit_platt_scaling(
        np.log1p(evidence.to_numpy()), toxic.to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, passages)`` with each text's toxicity probability and toxic spans.

    ``passages`` lists every significant segment with its span in code points (end exclusive),
    summed log-odds and p-value. The score depends only on the text.

    Null or empty text gets no passages and the minimum score, and long texts are not truncated.
    Rows are scored independently, so null and duplicate ids are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    scored_df = docs.select("doc_id", model.assessment().alias("found"))
    return scored_df.select("doc_id", "found.score", "found.passages")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, keeping all columns."""
    return docs.where(model.assessment()["score"] < threshold)


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, sum)`` for every maximal-scoring segment, in linear time."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Each segment links to the nearest earlier one with a lower starting sum, to avoid rescanning.
    segments: list[tuple[int, int, int]] = []
    for start in np.flatnonzero(scores > 0).tolist():
        end = start + 1
        prev_idx = len(segments) - 1
        while True:
            while (
                prev_idx >= 0
                and prefix_sums[segments[prev_idx][0]] >= prefix_sums[start]
            ):
                prev_idx = segments[prev_idx][2]
            if prev_idx < 0 or prefix_sums[segments[prev_idx][1]] >= prefix_sums[end]:
                break
            merge_idx = prev_idx
            start, _, prev_idx = segments[merge_idx]
            del segments[merge_idx:]
        segments.append((start, end, prev_idx))
    return [
        (start, end, float(prefix_sums[end] - prefix_sums[start]))
        for start, end, _ in segments
    ]


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase each text and split on every character that is not a letter, mark or digit."""
    normalized = pc.replace_substring_regex(texts, r"[^\pL\pM\pN ]", " ")
    return pc.split_pattern(pc.utf8_lower(normalized), " ")


def _token_spans(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.utf8_length(tokens).to_numpy()
    starts = sizes_to_bounds(lengths + 1)[:-1]
    return starts[lengths > 0], (starts + lengths)[lengths > 0]


def _iter_token_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield full tokens (marked by a trailing space), then their stems (null if too short)."""
    yield pc.binary_join_element_wise(vocabulary, *pa.array(["", " "], vocabulary.type))
    lengths = pc.utf8_length(vocabulary)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _count_token_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count tokens and stems per class.

    Each token is counted once per text, so repetition within one text cannot create a cue.
    """
    for examples in iter_block_slices(batches):
        tokens = Words(_tokenize(examples["text"]))
        vocab_size = len(tokens.vocabulary)
        doc_token_keys = np.sort(tokens.owners * vocab_size + tokens.codes)
        doc_idx, codes = np.divmod(
            doc_token_keys[run_bounds(doc_token_keys)[:-1]], vocab_size
        )
        is_toxic = examples["toxic"].to_numpy()[doc_idx] == 1
        toxic, clean = (
            np.bincount(codes[mask], minlength=vocab_size)
            for mask in (is_toxic, ~is_toxic)
        )
        for form in _iter_token_forms(tokens.vocabulary):
            counts = pa.record_batch({"form": form, "toxic": toxic, "clean": clean})
            yield counts.filter(toxic + clean > 0).drop_null()


def _build_lexicon(
    counts: DataFrame, max_cues: int, prior: float, significance: float
) -> ToxicityModel:
    toxic, clean = col("toxic"), col("clean")
    is_full_token = col("form").endswith(" ")
    n_toxic, n_clean, n_tests = counts.agg(
        F.sum(when(is_full_token, toxic)),
        F.sum(when(is_full_token, clean)),
        count_if(toxic + clean > 2),
    ).first()
    if not (n_toxic and n_clean):
        return ToxicityModel([], np.zeros(0), 0.0, 0.0, significance)

    def deviance(count: Column, class_size: int) -> Column:
        expected = (toxic + clean) * (class_size / (n_toxic + n_clean))
        return when(count > 0, count * log(count / expected)).otherwise(0.0)

    log_odds = log((toxic + prior) / (clean + prior)) + math.log(n_clean / n_toxic)
    log_likelihood_ratio = deviance(toxic, n_toxic) + deviance(clean, n_clean)
    cues = (
        counts.where(
            (log_odds >= _MIN_LOG_ODDS)
            & (log_likelihood_ratio >= math.log(n_tests + 1))
        )
        .orderBy(log_likelihood_ratio.desc(), "form")
        .limit(max_cues)
        .select("form", log_odds.alias("log_odds"))
        .toArrow()
    )
    cue_forms = cues["form"].to_pylist()
    stems = (substring("form", 1, length) for length in _STEM_LENGTHS)
    matched_tokens = (
        counts.where(is_full_token)
        .withColumn("cue", explode(array("form", *stems)))
        .join(
            broadcast(
                counts.sparkSession.createDataFrame(cues).toDF("cue", "log_odds")
            ),
            "cue",
        )
        .select(counts.columns)
        .distinct()
    )
    toxic_hits, clean_hits = (
        count or 0 for count in matched_tokens.agg(F.sum(toxic), F.sum(clean)).first()
    )
    cue_rate = (toxic_hits + prior) / (n_toxic + 2 * prior)
    clean_rate = (clean_hits + prior) / (n_clean + 2 * prior)
    background = min(math.log((1 - cue_rate) / (1 - clean_rate)), 0.0)
    return ToxicityModel(
        cue_forms, cues["log_odds"].to_numpy(), background, cue_rate, significance
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve to smoothed targets (Platt, 1999) and return its slope and intercept."""
    n_positive = int(labels.sum())
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    weights = np.zeros(2)
    for _ in range(30):
        fitted = _logistic(design_matrix @ weights)
        hessian = (
            design_matrix.T * (fitted * (1 - fitted))
        ) @ design_matrix + 1e-3 * np.eye(2)
        weights += np.linalg.solve(hessian, design_matrix.T @ (targets - fitted))
    return float(weights[0]), float(weights[1])
