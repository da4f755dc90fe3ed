"""Convert between DataFrame rows and topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tidemill.functions.text import decode_utf8


def decode_records(records: DataFrame) -> DataFrame:
    """Replace the binary key and value with UTF-8 decoded ``message_key`` and ``message_value``."""
    decoded_cols = {
        "message_key": decode_utf8(col("record_key")),
        "message_value": decode_utf8(col("record_value")),
    }
    return records.withColumns(decoded_cols).drop("record_key", "record_value")


def to_messages(
    df: DataFrame, topic: str, key: Column | None, value: Column
) -> DataFrame:
    """Build one message per row for ``topic``. Unkeyed messages spread evenly across partitions."""
    return df.select(
        lit(topic).alias("topic"),
        lit(key).cast("string").alias("message_key"),
        value.alias("message_value"),
    )
