"""Jobs that run each operator on a corpus directory and report one row per item.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``pages``. Reports contain digests instead of texts and tokens, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    length,
    sha1,
    sha2,
    size,
    transform,
    zeroifnull,
)

from tidemill.llm.backoff import score_corpus
from tidemill.llm.corpus import assign_fold, read_table
from tidemill.llm.decontamination import find_contamination
from tidemill.llm.embeddings import find_near_duplicate_vectors
from tidemill.llm.jaccard import cluster_near_duplicates
from tidemill.llm.language import fit_language_model, identify_languages
from tidemill.llm.packing import tokenize_and_split, pack_pieces
from tidemill.llm.secrets import SECRET_PATTERNS, find_secrets
from tidemill.llm.substrings import remove_duplicate_substrings
from tidemill.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tidemill.llm.warc import read_archives, resolve_revisits, write_archives
from tidemill.storage import materialize, create_scratch_folder


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by their five-word shingles, with a Jaccard threshold of 0.75."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def _is_toxicity_holdout() -> Column:
    return assign_fold(3) == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_toxicity_holdout())
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark match count and maximum similarity."""
    docs = read_table(spark, data_dir, "documents")
    contamination = (
        find_contamination(docs, read_table(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    report = docs.select("doc_id").join(contamination, "doc_id", "left")
    return report.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("similarity").alias("similarity"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = assign_fold(5) == 0
    predictions = identify_languages(docs, fit_language_model(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a leave-one-out trigram model."""
    return score_corpus(read_table(spark, data_dir, "documents"))


def _pieces_with_checksums(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = tokenize_and_split(docs, os.path.join(folder, "byte_bpe_50k.json"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "piece", "start", "length", checksum, "ids")


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in the 1024-token sequences and the CRC-32 of its token ids."""
    return pack_pieces(_pieces_with_checksums(docs, tokenizer_dir).drop("ids"))


def packed_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the :func:`packing_plan` rows with the token ``ids`` needed to assemble sequences."""
    return pack_pieces(_pieces_with_checksums(docs, tokenizer_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors at cosine similarity >= 0.93 and mark one per cluster as kept."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and list the resulting records."""
    folder = folder or create_scratch_folder(spark, "archives").path
    write_archives(read_table(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder).select(
        col("headers")["page-id"].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_id",
        "record_type",
        "refers_to",
        "problem",
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return resolve_revisits(
        materialize(records.distinct(), "records"), "page_id", *payload_cols
    ).select(
        "page_id",
        *(coalesce(name, f"original.{name}").alias(name) for name in payload_cols),
        "record_type",
        col("original.page_id").alias("refers_to"),
        col("problem").isNull().alias("intact"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and hash the remaining text."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of known-pattern matches."""
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = transform(
            spans, lambda span: concat_ws(":", *(span[f] for f in fields))
        )
        return array_join(entries, ",")

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
