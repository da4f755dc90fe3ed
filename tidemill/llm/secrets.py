"""Detect and redact credentials in text using known patterns and sliding-window entropy."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tidemill.llm.corpus import apply_text_udf


class SecretPattern(NamedTuple):
    """A known secret format. The last capture group of ``pattern`` is the secret value."""

    kind: str
    pattern: str
    least_length: int


class CharacterClass(NamedTuple):
    """Flags runs of ``characters`` where any ``window`` has at least ``least_bits`` of entropy."""

    kind: str
    characters: str
    window: int
    least_bits: float

    @property
    def pattern(self) -> str:
        return f"[{self.characters}]{{{self.window},}}"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{12,})", 16),
    SecretPattern("hex", r"([0-9a-f]{32,})", 32),
)

# About 98% of random windows in each character class meet its entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass("random_hex", "0-9a-fA-F", window=24, least_bits=3.05),
    CharacterClass("random_base64", "A-Za-z0-9+/_-", window=20, least_bits=3.7),
)

# Strings that may look random but are not secret. Candidates fully covered by a match are dropped.
ALLOW_LIST = (
    # UUIDs
    r"[\w/-]{0,40}[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    # Integrity hashes and embedded files
    r"(sha(1|256|384|512)[-:]|;base64,)[\w+/-]+",
    # Placeholders and alphabets
    r"(?i)[\w+/-]{0,40}(example|placeholder|abcdefgh|01234567)[\w+/-]*",
)

# An allow-list match may start up to this many characters before a candidate.
_CONTEXT_CHARS = 16

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]{3,}")
_CHARACTER_TYPE_PATTERNS = tuple(map(re.compile, ("[a-z]", "[A-Z]", "[0-9]")))
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST, whole_matches: bool = False
) -> DataFrame:
    """Return ``(doc_id, spans)`` with each secret's kind and code point range (end exclusive).

    A match of :data:`SECRET_PATTERNS` is reported if its secret meets the minimum length. For
    assignments, the span covers the value, or the keyword through the value if ``whole_matches``
    is set. A run from :data:`CHARACTER_CLASSES` is also reported if any of its windows has high
    entropy, unless it consists mostly of words or is covered by ``allow_list`` or another span.
    Spans are sorted by start, then by kind in the order of those two lists.

    Null or empty text has no spans, and long texts are not truncated. Rows are scanned
    independently, so null and duplicate ids are preserved. Other columns are ignored, and empty
    input produces empty output.
    """
    scan = partial(_scan, tuple(allow_list), whole_matches=whole_matches)
    spans = apply_text_udf(
        lambda texts: pa.array(scan(texts), _SPANS_TYPE),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each contiguous run of secrets in ``text`` with ``mask``, leaving the rest intact."""

    def redact(texts: pa.Array) -> pa.Array:
        row_spans = enumerate(_scan(allow_list, texts))
        masked = [
            _masked(texts[i].as_py(), spans, mask) if spans else None
            for i, spans in row_spans
        ]
        return pa.array(masked, pa.string())

    return docs.withColumn("text", coalesce(apply_text_udf(redact, "string"), "text"))


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, using rolling character counts."""
    terms = [0.0, *(count * math.log2(count) for count in range(1, window_size + 1))]
    counts: Counter[str] = Counter()
    total = 0.0
    for index, incoming in enumerate(text):
        if index >= window_size:
            outgoing = text[index - window_size]
            total += terms[counts[outgoing] - 1] - terms[counts[outgoing]]
            counts[outgoing] -= 1
        total += terms[counts[incoming] + 1] - terms[counts[incoming]]
        counts[incoming] += 1
        if index >= window_size - 1:
            yield math.log2(window_size) - total / window_size


def _scan(
    allow_list: Sequence[str], texts: pa.Array, whole_matches: bool = False
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for secret_pattern in SECRET_PATTERNS:
        for row, matches in _find_matches(texts, secret_pattern.pattern):
            valid_matches = (
                m for m in matches if len(m[m.lastindex]) >= secret_pattern.least_length
            )
            ranges = (
                m.span(0 if whole_matches else m.lastindex) for m in valid_matches
            )
            spans_by_row[row] += (
                Span(secret_pattern.kind, *bounds) for bounds in ranges
            )
    for rule in CHARACTER_CLASSES:
        for row, matches in _find_matches(texts, rule.pattern):
            candidates = [
                m
                for m in matches
                if _has_high_entropy(m[0], rule) and not _is_allowlisted(m, allow_list)
            ]
            spans_by_row[row] += _drop_covered_spans(
                [Span(rule.kind, *m.span()) for m in candidates], spans_by_row[row]
            )
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _find_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Return the matches for each row, prefiltering rows with Arrow's faster regex engine."""
    matching_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist()
    return (
        (row, re.finditer(pattern, texts[row].as_py(), re.ASCII))
        for row in matching_rows
    )


def _has_high_entropy(candidate: str, rule: CharacterClass) -> bool:
    # Long words, paths and names also have high entropy, so exclude them by character mix first.
    if sum(1 for pattern in _CHARACTER_TYPE_PATTERNS if pattern.search(candidate)) < 2:
        return False
    if sum(map(len, _WORD_PATTERN.findall(candidate))) >= 0.65 * len(candidate):
        return False
    return any(
        entropy >= rule.least_bits
        for entropy in window_entropies(candidate, rule.window)
    )


def _is_allowlisted(candidate: re.Match, allow_list: Sequence[str]) -> bool:
    prefix_length = min(candidate.start(), _CONTEXT_CHARS)
    context = candidate.string[candidate.start() - prefix_length : candidate.end()]
    matches = (
        match for pattern in allow_list for match in re.finditer(pattern, context)
    )
    return any(
        match.start() <= prefix_length and match.end() == len(context)
        for match in matches
    )


def _drop_covered_spans(spans: list[Span], existing_spans: list[Span]) -> list[Span]:
    if not (spans and existing_spans):
        return spans
    is_covered = np.zeros(spans[-1].end, bool)
    for _, start, end in existing_spans:
        is_covered[start:end] = True
    return [span for span in spans if not is_covered[span.start : span.end].all()]


def _masked(text: str, spans: list[Span], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not unmasked_parts:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])
