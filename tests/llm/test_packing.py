"""Test token ids against the reference tokenizer, and packing plans against best-fit decreasing."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words
from tests.support import multiset, rows
from tidemill.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from tidemill.llm.tokens import encoder

FRAGMENTS = [*" \n\t\r.,'!sé1²字😀  　\u0085\x1ć", "  ", "the", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_cached_word_encoding_matches_reference_tokenizer(
    tokenizer_file, plain_ids, texts
):
    ids, offsets = encoder(Path(tokenizer_file).read_text()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(
        map(plain_ids, texts)
    )


@settings(max_examples=300)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max((load for load in loads if load + length <= 24), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)

    planned_loads = Counter()
    for slots in plan_slots(Counter(lengths), 24):
        for index in range(slots.pieces):
            planned_loads[
                slots.first_sequence + index // slots.per_sequence
            ] += slots.length
    assert sorted(planned_loads.values()) == sorted(loads)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = Random(15)
    histogram = {length: rng.randrange(1, 2 * 10**9) for length in range(1, 1025)}
    assert len(plan_slots(histogram, 1024)) < 10_000


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer_file, plain_ids
):
    rng = Random(16)
    texts = [" ".join(random_words(rng, size)) for size in (*range(0, 90, 3), 5000)]
    corpus = [
        *enumerate([*texts, " a" * 63, " a" * 64, " a" * 127, *["same"] * 80]),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, corpus), tokenizer_file, 64), 64
    )

    expected = []
    for doc_id, text in corpus:
        ids = [*plain_ids(text), 2]
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected += [
            (doc_id, n, a, tuple(ids[a:b]))
            for n, (a, b) in enumerate(pairwise(boundaries))
        ]

    sequences = {
        n: np.frombuffer(ids, "<u4")
        for n, ids, _ in assemble_sequences(packed_df).collect()
    }
    actual = []
    offsets_by_sequence = defaultdict(list)
    for piece in packed_df.collect():
        span = range(piece.offset, piece.offset + piece.length)
        actual.append((*piece[:3], tuple(sequences[piece.sequence_id][span].tolist())))
        offsets_by_sequence[piece.sequence_id] += span
    assert multiset(*actual) == multiset(*expected)
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_sequence.values()
    )
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= sum(map(len, sequences.values())) / 64 + 2


def test_packing_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    schema = (
        "doc_id long, piece int, length long, rank string, row string, offset string"
    )
    pieces_df = spark.createDataFrame([(1, 0, 3, "r", "w", "old")], schema)
    assert rows(pack_pieces(pieces_df)) == multiset((1, 0, 3, "r", "w", 0, 0))
    with pytest.raises(ValueError, match="1 to 2 tokens"):
        pack_pieces(pieces_df, capacity=2)


def test_empty_input_returns_no_sequences(spark, tokenizer_file):
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), tokenizer_file)
    ).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(
            documents(spark, []),
            str(Path(tokenizer_file).with_name("word_bpe_49k.json")),
        )
