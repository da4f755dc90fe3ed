"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword. Each bit of the code splits the languages in two and has its own
binary classifier over hashed character n-grams. Loss-weighted decoding (Escalera et al., 2008)
selects the language whose codeword is nearest to the classifier outputs. This tolerates a few bit
errors, and the number of classifiers grows only logarithmically with the number of languages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from tidemill.llm.corpus import (
    iter_block_slices,
    sizes_to_bounds,
    map_batches,
    concat_ranges,
    strings_to_buffer,
    apply_text_udf,
    sanitize_text,
)
from tidemill.storage import ScratchTables

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_SPACE_CODE_POINT = ord(" ")
# Fibonacci hashing multiplier: an odd number close to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Interpolation weight of the all-language mean in each language's n-gram distribution.
_SMOOTHING = 0.01
# Text length in characters at which classifier outputs are halved; short texts are weak evidence.
_HALF_CONFIDENCE_LENGTH = 20

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, ambiguous: boolean>"


@dataclass(frozen=True)
class LanguageModel:
    """A +1/-1 ``code`` matrix with one row per language and one linear classifier per column.

    ``reliability`` has the same shape as ``code`` and weights each bit in a language's loss.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    hash_bits: int

    def _outputs(self, ngrams: _NGrams) -> np.ndarray:
        """Return classifier outputs of shape ``(texts, bits)``.

        A typical text's outputs approximate its language's codeword or exceed it in magnitude.
        """
        sums = np.zeros((len(ngrams.sizes), len(self.weights)))
        for buckets in ngrams.buckets(self.hash_bits):
            for bit, weights in enumerate(self.weights):
                sums[:, bit] += np.add.reduceat(weights[buckets], ngrams.bounds[:-1])
        return (
            sums
            / (_MAX_NGRAM_LENGTH * (ngrams.sizes + _HALF_CONFIDENCE_LENGTH))[:, None]
        )

    def _bits(self, texts: pa.Array) -> pa.Array:
        bits = self._outputs(_NGrams(texts)) > 0
        return pa.ListArray.from_arrays(
            np.arange(len(bits) + 1) * bits.shape[1], bits.ravel()
        )

    def _predict(self, min_margin: float, texts: pa.Array) -> pa.Array:
        ngrams = _NGrams(texts)
        outputs = self._outputs(ngrams).clip(-20, 20)
        pos_weights, neg_weights = (
            self.reliability * (self.code == sign) for sign in (1, -1)
        )
        losses = np.exp(-outputs) @ pos_weights.T + np.exp(outputs) @ neg_weights.T

        # Pad with two zero columns so the top two scores exist even with fewer than two languages.
        scores = np.pad(losses**-4.0, [(0, 0), (0, 2)]) * ngrams.has_letter[:, None]
        scores /= np.maximum(scores.sum(axis=1, keepdims=True), 1e-300)
        runner_up, best = np.sort(scores, axis=1)[:, -2:].T
        best_indices = np.where(best > 0, scores.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        fields = [labels, best, best - runner_up < min_margin]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "ambiguous"])


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 5_000, hash_bits: int = 16
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and a ``text`` containing at least one letter.

    Languages with more than ``examples_per_language`` rows are downsampled by text hash to about
    that many. Duplicate texts count once. Spark aggregates the n-gram counts into
    ``2 ** hash_bits`` buckets per language, so only aggregates are collected to the driver.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    lang_counts = labelled.groupBy("lang").count().collect()
    rate_entries = [
        lit(value)
        for lang, count in lang_counts
        for value in (lang, examples_per_language / count)
    ]
    sample_rate = create_map(*rate_entries)[col("lang")] if rate_entries else lit(0.0)
    is_sampled = pmod(xxhash64("text"), lit(1 << 40)) < sample_rate * (1 << 40)

    with ScratchTables() as scratch:
        sampled = labelled.where(is_sampled & col("text").rlike(r"\p{L}"))
        examples = scratch.table(sampled.distinct(), "examples")
        bucket_counts = (
            map_batches(
                examples,
                partial(_count_ngrams, hash_bits),
                "lang string, bucket long, n long",
            )
            .groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages = sorted(bucket_counts["lang"].unique().to_pylist())
        counts = np.zeros((len(languages), 1 << hash_bits))
        lang_indices = pc.index_in(
            bucket_counts["lang"], value_set=pa.array(languages, pa.string())
        )
        counts[lang_indices.to_numpy(), bucket_counts["bucket"].to_numpy()] = (
            bucket_counts["n"].to_numpy()
        )

        code = build_output_code(len(languages))
        model = LanguageModel(
            languages, code, _fit_classifiers(counts, code), code * 0.0, hash_bits
        )
        return replace(model, reliability=_estimate_reliability(model, examples))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, ambiguous)``, using only each document's full text.

    ``score`` is the similarity to the nearest codeword, normalized over all languages, from 0 to 1.
    A text is ``ambiguous`` if its top two scores differ by less than ``min_margin``, as with
    mixed-language and very short texts. Ties go to the language whose name sorts first.

    A text that is null or has no letters is labelled ``und`` with a score of 0, as is every text if
    the model has no languages. Rows are scored independently, so null and duplicate ids are
    preserved. Other columns are ignored, and empty input yields empty output.
    """
    prediction = apply_text_udf(partial(model._predict, min_margin), _PREDICTION_SCHEMA)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def build_output_code(num_languages: int) -> np.ndarray:
    """Sample dense +1/-1 codes and return the one with the largest minimum Hamming distance."""
    if num_languages < 2:
        return np.ones((num_languages, 1), np.int64)
    rng = np.random.default_rng(0)

    def sample_code() -> np.ndarray:
        splits = rng.choice(
            [-1, 1], (math.ceil(10 * math.log2(num_languages)), num_languages)
        )
        splits = np.unique(splits * splits[:, :1], axis=0)
        return splits[splits.min(axis=1) < 0].T

    def min_hamming_distance(code: np.ndarray) -> int:
        return (
            code.shape[1] - (code @ code.T)[np.triu_indices(num_languages, 1)].max()
        ) // 2

    return max((sample_code() for _ in range(200)), key=min_hamming_distance)


class _NGrams:
    """Character n-grams over lowercased letters and marks, with one space around each word."""

    def __init__(self, texts: pa.Array) -> None:
        empty, space = pa.array(["", " "], texts.type)
        padded = pc.binary_join_element_wise(empty, texts, empty, space)
        joined = strings_to_buffer(padded)[0].tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        offsets = sizes_to_bounds(pc.utf8_length(padded).to_numpy())

        char_counts = np.bincount(code_points)
        char_map = np.full(len(char_counts), _SPACE_CODE_POINT, np.uint32)
        is_letter = np.zeros(len(char_counts), bool)
        for code_point in np.flatnonzero(char_counts):
            if (major_category := category(chr(code_point))[0]) in "LM":
                char_map[code_point], is_letter[code_point] = (
                    ord(chr(code_point).lower()[0]),
                    major_category == "L",
                )
        self.has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])

        code_points = char_map[code_points]
        keep_mask = code_points != _SPACE_CODE_POINT
        keep_mask[1:] |= code_points[:-1] != _SPACE_CODE_POINT
        keep_mask[offsets[:-1]] = True
        self._points = code_points[keep_mask]
        self.sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        self.bounds = sizes_to_bounds(self.sizes)

    def buckets(self, hash_bits: int) -> Iterator[np.ndarray]:
        """Yield each position's bucket per n-gram length; 0 if the n-gram overruns its text."""
        hashes = np.zeros(len(self._points), np.uint32)
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes = (
                (hashes >> 15) ^ hashes ^ np.roll(self._points, -shift)
            ) * _HASH_MULTIPLIER
            buckets = (hashes >> (32 - hash_bits)).astype(np.intp)
            num_incomplete = np.minimum(self.sizes, shift)
            buckets[concat_ranges(self.bounds[1:] - num_incomplete, num_incomplete)] = 0
            yield buckets


def _count_ngrams(
    hash_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for examples in iter_block_slices(batches):
        for language in examples["lang"].unique():
            ngrams = _NGrams(
                examples["text"].filter(pc.equal(examples["lang"], language))
            )
            counts = sum(
                np.bincount(b, minlength=1 << hash_bits)
                for b in ngrams.buckets(hash_bits)
            )
            used_buckets = np.flatnonzero(counts[1:]) + 1
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(used_buckets)),
                    "bucket": used_buckets,
                    "n": counts[used_buckets],
                }
            )


def _fit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return classifier weights of shape ``(bits, buckets)``.

    Each weight is an n-gram's log-odds between the most likely positive and negative languages,
    shifted and scaled so that the hardest language in each class averages +1 and -1 respectively.
    """
    weights = np.zeros((code.shape[1], counts.shape[1]), np.float32)
    if len(code) < 2:
        return weights
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (
        (1 - _SMOOTHING) * frequencies + _SMOOTHING * frequencies.mean(axis=0) + 1e-12
    )
    for bit, is_positive in enumerate(code.T > 0):
        log_odds = np.log(
            smoothed[is_positive].max(axis=0) / smoothed[~is_positive].max(axis=0)
        )
        means = frequencies @ log_odds
        min_pos = means[is_positive].min()
        max_neg = means[~is_positive].max()
        weights[bit] = (
            (2 * log_odds - min_pos - max_neg)
            / max(min_pos - max_neg, 0.01)
            * counts.any(axis=0)
        )
    return weights


def _estimate_reliability(model: LanguageModel, examples: DataFrame) -> np.ndarray:
    """Return each classifier's accuracy per language, normalized so that each row sums to 1."""
    bits = examples.select(
        "lang", posexplode(apply_text_udf(model._bits, "array<boolean>"))
    )
    rates = bits.groupBy("lang", "pos").agg(
        (count_if("col") + 0.5) / (F.count("*") + 1)
    )
    positive_rates = np.zeros(model.code.shape)
    for language, bit, rate in rates.collect():
        positive_rates[model.languages.index(language), bit] = rate
    accuracy = np.where(model.code > 0, positive_rates, 1 - positive_rates)
    return accuracy / accuracy.sum(axis=1, keepdims=True)
