"""Stupid Backoff scoring (Brants et al., 2007) using joins with hash-partitioned count tables.

For each order, documents are exploded into n-grams, which are grouped by hash to build a count
table and then joined with it to look up their counts. Counts for all orders are regrouped by
document, and the per-word scores are summed. The model is never collected or broadcast, so it
scales with the corpus.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tidemill.llm.blocks import (
    JOINED_SCHEMA,
    KEY_SCHEMA,
    TABLE_SCHEMA,
    Block,
    Blocks,
    Shards,
)
from tidemill.llm.corpus import BLOCK_BYTES
from tidemill.llm.words import Words
from tidemill.storage import materialize

_SCORE_SCHEMA = "doc_id long, n_words long, n_unknown long, log10_score double"


class NGramCounts(NamedTuple):
    """N-gram counts for a corpus: one materialized table per order, starting with unigrams."""

    shards: Shards
    tables: list[DataFrame]


def count_ngrams(
    docs: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> NGramCounts:
    """Count all n-grams in a trusted reference corpus for scoring other documents."""
    blocks = Blocks(docs, block_bytes)
    shards = _make_shards(blocks)
    tables = []
    for n in _ngram_orders(order):
        ngrams = _count_block_ngrams(blocks, n, shards).groupBy("shard")
        table = ngrams.applyInArrow(
            lambda rows: shards.count_table(rows, least=1), TABLE_SCHEMA
        )
        tables.append(materialize(table, "ngrams"))
    return NGramCounts(shards, tables)


def score_with_counts(
    counts: NGramCounts,
    docs: DataFrame,
    discount: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score documents as in :func:`score_corpus`, using ``counts`` from another corpus."""
    blocks = Blocks(docs, block_bytes)
    shards = counts.shards
    joined = []
    for n, count_table in enumerate(counts.tables, 1):
        cogrouped = (
            _count_block_ngrams(blocks, n, shards)
            .groupBy("shard")
            .cogroup(count_table.groupBy("shard"))
        )
        joined.append(
            cogrouped.applyInArrow(
                lambda rows, table: shards.join(rows, table), JOINED_SCHEMA
            )
        )
    return _aggregate_scores(
        blocks, joined, counts.tables[0], discount, leave_own_out=False
    )


def score_corpus(
    docs: DataFrame,
    order: int = 3,
    discount: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document against the n-gram counts of all other documents (leave-one-out).

    Text is lowercased and split on whitespace. A word's score is the relative frequency of the
    longest known n-gram ending at it, multiplied by ``discount`` per backoff step. Unknown words
    get a pseudocount of 0.5. A document's own n-grams are subtracted from the counts so that it
    cannot predict itself. N-grams are compared by hash, with a collision rate of about one in
    three million at any corpus size.

    Returns ``(doc_id, n_words, n_unknown, log10_score, perplexity)``; fluent text has low
    perplexity. Null or empty text scores 0 with null perplexity, and long text is not truncated.
    Duplicate texts with different ids count as separate documents. Rows with a null id are dropped.
    Rows sharing an id are deduplicated, keeping the lexicographically greatest text. Other columns
    are ignored, and empty input produces empty output.
    """
    blocks = Blocks(docs, block_bytes).store()
    shards = _make_shards(blocks)

    # Build and join each shard's count table in one task to avoid fetching either side again.
    def count_and_join(rows: pa.Table) -> pa.Table:
        # An n-gram that occurs once appears in no other document, so it can be pruned.
        return shards.join(rows, shards.count_table(rows, least=2))

    joined = []
    for n in _ngram_orders(order):
        ngrams = _count_block_ngrams(blocks, n, shards).groupBy("shard")
        joined.append(
            materialize(ngrams.applyInArrow(count_and_join, JOINED_SCHEMA), "counts")
        )
    # Every shard with unigram counts also emits join results, so these contain all shard totals.
    unigram_totals = joined[0].select("shard", "total").distinct()
    return _aggregate_scores(
        blocks, joined, unigram_totals, discount, leave_own_out=True
    )


def _ngram_orders(order: int) -> range:
    if order < 1:
        raise ValueError("order must be positive")
    return range(1, order + 1)


def _make_shards(blocks: Blocks) -> Shards:
    return Shards(blocks.count, key_bytes=5)


def _tokenize_block(block: Block) -> Words:
    return Words.between_blanks(pc.utf8_lower(block.texts))


def _count_block_ngrams(blocks: Blocks, n: int, shards: Shards) -> DataFrame:
    """Count the occurrences of each n-gram per block."""

    def count_block(block: Block) -> pa.Table:
        words = _tokenize_block(block)
        ngram_hashes = words.fingerprints(words.window_starts(n), n)
        return shards.rows(block.number, *np.unique(ngram_hashes, return_counts=True))

    return blocks.map(count_block, KEY_SCHEMA)


def _aggregate_scores(
    blocks: Blocks,
    joined: list[DataFrame],
    unigram_totals: DataFrame,
    discount: float,
    leave_own_out: bool,
) -> DataFrame:
    corpus_words = unigram_totals.agg(F.sum("total")).first()[0] or 0
    score_func = partial(_score_block, corpus_words, discount, leave_own_out)
    perplexity = F.pow(10.0, try_divide(-col("log10_score"), "n_words"))
    lookup_results = [df.drop("total") for df in joined]
    return blocks.map_answered(lookup_results, score_func, _SCORE_SCHEMA).withColumn(
        "perplexity", perplexity
    )


def _score_block(
    corpus_words: int,
    discount: float,
    leave_own_out: bool,
    block: Block,
    joined: list[np.ndarray],
) -> pa.Table:
    words = _tokenize_block(block)
    positions = np.arange(len(words.codes)) - words.bounds[words.owners]
    reference_sizes = np.maximum(corpus_words - words.counts * leave_own_out, 1)[
        words.owners
    ]

    unigram_counts = lower_order_counts = _counts_ending_at(
        words, 1, joined[0], leave_own_out
    )
    scores = np.maximum(unigram_counts, 0.5) / reference_sizes
    for n, table_counts in enumerate(joined[1:], 2):
        counts = _counts_ending_at(words, n, table_counts, leave_own_out)
        context_counts = np.maximum(np.roll(lower_order_counts, 1), counts)
        scores[positions >= n - 1] *= discount
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        lower_order_counts = counts

    num_docs = len(block.doc_ids)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": words.counts,
            "n_unknown": np.bincount(
                words.owners[unigram_counts == 0], minlength=num_docs
            ),
            "log10_score": np.bincount(words.owners, np.log10(scores), num_docs).astype(
                float
            ),
        }
    )


def _counts_ending_at(
    words: Words, n: int, table_counts: np.ndarray, leave_own_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, or 0 if there is none."""
    starts = words.window_starts(n)
    keys, key_indices = np.unique(words.fingerprints(starts, n), return_inverse=True)
    is_known = table_counts[key_indices] > 0
    starts = starts[is_known]
    key_indices = key_indices[is_known]
    counts = np.zeros(len(words.codes), np.int64)
    counts[starts + n - 1] = table_counts[key_indices]
    if leave_own_out:
        doc_ngram_keys = words.owners[starts] * len(keys) + key_indices
        _, inverse, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        counts[starts + n - 1] -= in_doc_counts[inverse]
    return counts
