"""Test that blocks stay close to their target size regardless of id skew."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, documents, deduplicate_by_id
from tests.support import physical_plan
from tidemill.llm.blocks import Blocks


def test_skewed_id_is_deduplicated_before_partitioning_into_blocks(spark):
    records = [
        (n if n % 3 else 0, f"é text {n * 7919 % 1000}") for n in range(3000)
    ] + EDGE_CASE_ROWS
    blocks = Blocks(documents(spark, records), block_bytes=8000)

    assert blocks._rows.groupBy("block").count().agg(F.max("count")).first()[0] < 300
    texts_df = blocks.map(
        lambda block: pa.table({"doc_id": block.doc_ids, "text": block.texts}),
        "doc_id long, text string",
    )
    assert sorted(texts_df.collect()) == list(deduplicate_by_id(records).items())


def test_stored_blocks_are_read_intact_without_shuffle_and_scale_task_count(spark):
    records = [(n, f"text {n}") for n in range(1000)] + EDGE_CASE_ROWS
    tables_before = spark.catalog.listTables()
    blocks = Blocks(documents(spark, records), block_bytes=200).store()
    assert spark.catalog.listTables() == tables_before

    def list_block_contents(block):
        ids = block.doc_ids.tolist()
        texts = block.texts.to_pylist()
        return pa.table({"block": [block.number], "ids": [ids], "texts": [texts]})

    contents_df = blocks.map(
        list_block_contents, "block long, ids array<long>, texts array<string>"
    )
    assert "Exchange" not in physical_plan(contents_df)
    assert contents_df.rdd.getNumPartitions() > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    block_rows = contents_df.collect()
    assert len({row.block for row in block_rows}) == len(block_rows)
    texts = sorted(
        pair for row in block_rows for pair in zip(row.ids, row.texts, strict=True)
    )
    assert texts == list(deduplicate_by_id(records).items())
