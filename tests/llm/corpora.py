"""Helpers for small synthetic corpora, and edge-case rows that every operator must handle."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

EDGE_CASE_ROWS: list[Row] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "one"),
    (-5, "Ünï cödé 字 😀 \x00 İ"),
    (2**62, "the same row twice"),
    (2**62, "the same row twice"),
    (-6, "one id with a first text"),
    (-6, "one id with a second text"),
    (None, "a text without an id"),
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "a at block component component_id count digest draw found group hashes id ids item key length"
    " offset piece rank row score sequence_id set_id shingle size spans start toxic words"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("extra")))


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def deduplicate_by_id(rows: Iterable[Row]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null id, in ascending id order."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def split_on_whitespace(text: str) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text)


def random_words(
    rng: Random, num_words: int, syllables: str = "ba ko mi tu ne sa li ro da fe"
) -> list[str]:
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return words


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
