"""Convert raw documents into packed training sequences in five stages.

Each stage takes ``(spark, docs, data_dir)``. Its result is written as Parquet to shared storage and
read back as the next stage's ``docs``, so upstream stages are never recomputed.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from tidemill import build_session
from tidemill.llm.corpus import read_table
from tidemill.llm.decontamination import drop_contaminated
from tidemill.llm.jaccard import drop_near_duplicates
from tidemill.llm.jobs import packed_tokens, train_toxicity_model
from tidemill.llm.secrets import redact_secrets
from tidemill.llm.toxicity import drop_toxic
from tidemill.storage import ScratchTables, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train on the labels in ``data_dir`` and drop toxic documents. Keep null and empty texts."""
    return drop_toxic(docs, train_toxicity_model(spark, data_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster, plus all rows with no words or a null id."""
    return drop_near_duplicates(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Keep all rows with no words or a null id."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` by the change in text length. No rows are dropped."""
    text_length = zeroifnull(length("text"))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack every row's token ids into sequences. A null or empty text yields only the EOS token."""
    return packed_tokens(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_leaks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the materialized final result.

    Every stage processes long texts without truncation and returns empty output for empty input.
    All but the last pass extra columns through, and keep or drop all duplicates of a row together.
    """
    *filter_stages, (final_name, final_stage) = STAGES
    docs = read_table(spark, data_dir, "documents")
    with ScratchTables() as scratch:
        for name, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, data_dir), name)
        return materialize(final_stage(spark, docs, data_dir), final_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
