"""Tests for the corpus pipeline stages. The toxic terms and the password are synthetic."""

from __future__ import annotations

import os
import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    random_words,
)
from tests.support import multiset, rows
from tidemill.llm.packing import assemble_sequences
from tidemill.storage import materialize

TOXIC_DOC_IDS = set(range(0, 60, 5))
COPIES, LEAKY, SECRET = {61, 62}, {63}, 64


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rng = Random(22)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_item = random_words(rng, 30)
    texts = [
        random_words(rng, 120) + ["zorkwit", "glurp"] * (n in TOXIC_DOC_IDS)
        for n in range(61)
    ]
    texts += [
        texts[1],
        apply_random_edits(rng, texts[2], 1),
        texts[3][:50] + benchmark_item,
    ]
    texts.append(["password=hunter2hunter2"])
    docs_df = documents(spark, [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS])
    tables = {
        "documents": docs_df.withColumn("n_chars", length("text").cast("long")),
        "labels": spark.createDataFrame(
            [(n, int(n in TOXIC_DOC_IDS)) for n in range(60)], ["doc_id", "toxic"]
        ),
        "benchmark": spark.createDataFrame(
            [(0, " ".join(benchmark_item))], ["item_id", "text"]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_changes_only_targeted_documents(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    for (_, stage), affected_ids in zip(
        corpus_pipeline.STAGES, [TOXIC_DOC_IDS, COPIES, LEAKY, {SECRET}]
    ):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, corpus))
        assert docs_df.schema == input_df.schema
        assert {row[0] for row in rows(input_df) - rows(docs_df)} == affected_ids
    assert rows(docs_df.exceptAll(input_df).select("text", "n_chars")) == multiset(
        ("password=[SECRET]", 17)
    )


def test_pipeline_packs_all_documents_that_pass_filters(spark, corpus):
    expected_ids = [
        *(set(range(65)) - TOXIC_DOC_IDS - COPIES - LEAKY),
        *(doc_id for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert rows(corpus_pipeline.run(spark, corpus).select("doc_id")) == multiset(
        *((n,) for n in expected_ids)
    )


def test_packed_sequences_decode_to_redacted_text(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    tokens_by_doc = {}
    for chunk in packed_df.collect():
        token_ids = np.frombuffer(
            sequences[chunk.sequence_id], "<u4", chunk.length, 4 * chunk.offset
        )
        assert zlib.crc32(token_ids) == chunk.ids_crc32
        tokens_by_doc[chunk.doc_id] = token_ids.tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    assert tokenizer.decode(tokens_by_doc[SECRET][:-1]) == "password=[SECRET]"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, corpus, name, stage):
    empty_df = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    assert stage(spark, empty_df, corpus).isEmpty()
