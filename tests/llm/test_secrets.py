"""Tests for secret detection and redaction. All credentials are synthetic."""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import multiset, rows
from tidemill.llm.jobs import secret_findings
from tidemill.llm.secrets import find_secrets, redact_secrets, window_entropies

RANDOM_KEY = "q7Zp2Lk9Xv4Rt8Bn3Wm6Yc1Hd5Jf0Gs"


def collect_secret_spans(spark, texts: list[str], **options) -> list[list[tuple]]:
    findings = sorted(
        find_secrets(documents(spark, enumerate(texts)), **options).collect()
    )
    return [list(map(tuple, spans)) for _, spans in findings]


@settings(max_examples=200)
@given(st.text("abcdefg", max_size=60), st.integers(1, 12))
def test_sliding_window_entropy_matches_reference(text, window_size):
    def entropy(substring: str) -> float:
        return -sum(
            n / window_size * math.log2(n / window_size)
            for n in Counter(substring).values()
        )

    expected = [
        entropy(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


def test_known_patterns_return_leftmost_matches_meeting_min_length(spark):
    patterns = {
        "assign": (
            r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
            8,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    fragments = ["ToKen", "api_key", "ſecret", "=", ": ", '"', " ", "😀", "x"]
    fragments += ["AKIA", "Q7ZP2L", "0a" * 8]
    rng = Random(20)
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(200)]

    def find_expected_spans(text: str) -> list[tuple]:
        spans = [
            (kind, *match.span(1))
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        return sorted(spans, key=lambda span: span[1])

    pattern_spans = [
        [span for span in spans if span[0] in patterns]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert pattern_spans == list(map(find_expected_spans, texts))
    assert {span[0] for spans in pattern_spans for span in spans} == set(patterns)


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = [
        ("😀 my_PassWord = 'hunter22'", (1, 0, 0), "assign:5:25"),
        (f'token: "{"0a" * 16}"', (1, 0, 1), "assign:0:40,hex:8:40"),
        (f"apikey=AKIA{'Q' * 12}", (1, 1, 0), "assign:0:23,access:7:23"),
        (f"{'0' * 31}api_key=hunter22", (1, 0, 1), "hex:0:32,assign:31:47"),
        ("password=hunter2", (0, 0, 0), ""),
        ("secret:token:hunter22", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    docs_df = documents(spark, enumerate(text for text, _, _ in cases))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = (
        (n, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for n, (_, counts, spans) in enumerate(cases)
    )
    assert rows(secret_findings(spark, str(tmp_path))) == multiset(*expected)


def test_detects_high_entropy_strings_without_known_pattern(spark):
    rng = Random(21)
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(200)]
    keys += [rng.randbytes(16).hex().upper() for _ in range(200)]
    findings = collect_secret_spans(spark, [f"é {key}." for key in keys])
    detected = [
        [span[1:] for span in spans] == [(2, 2 + len(key))]
        for key, spans in zip(keys, findings)
    ]
    assert sum(detected) >= 0.98 * len(keys)


def test_detects_high_entropy_window_in_low_entropy_token_at_end_of_long_text(spark):
    text = "word " * 500_000 + "_" * 300 + RANDOM_KEY
    assert collect_secret_spans(spark, [text]) == [
        [("random_base64", 2_500_000, len(text))]
    ]


def test_ignores_words_and_allowlisted_strings(spark):
    benign_texts = [
        "quickbrownfoxjumpsoverthelazydog",
        "src/main/java/org/HttpClientBuilderFactory2",
        "see /orders/123e4567-e89b-12d3-a456-4266a4174f00",
        f"integrity=sha384-{RANDOM_KEY}",
        f"data:image/png;base64,{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert not any(collect_secret_spans(spark, benign_texts))
    texts = [f"pk_{RANDOM_KEY}", f"sk_{RANDOM_KEY}", f"token=pk_{RANDOM_KEY}"]
    expected = [[], [("random_base64", 0, 34)], [("assign", 6, 40)]]
    assert collect_secret_spans(spark, texts, allow_list=[r"pk_\w+"]) == expected


def test_edge_case_rows_have_no_secrets(spark):
    assert rows(find_secrets(documents(spark, EDGE_CASE_ROWS))) == multiset(
        *((n, ()) for n, _ in EDGE_CASE_ROWS)
    )
    assert find_secrets(documents(spark, [])).isEmpty()


def test_redaction_merges_overlapping_spans_and_preserves_other_rows(spark):
    secret_row = (1, f'{RANDOM_KEY} and token = "{"0a" * 20}" too')
    expected_row = (1, '[SECRET] and token = "[SECRET]" too')
    redacted_df = redact_secrets(documents(spark, [secret_row, *EDGE_CASE_ROWS]))
    assert rows(redacted_df) == rows(documents(spark, [expected_row, *EDGE_CASE_ROWS]))
