"""Named job inputs and the schemas of their Parquet recordings.

A recorded row has ingestion metadata in addition to its payload: ``batch_no`` identifies the
input batch (file drop or poll), ``line_id`` is a unique sequence number in arrival order, and
``received_at`` is the ingestion time according to the receiver's clock.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemill.schemas import BAND, CAR, PLAYER, PURCHASE, RecordType


@dataclass(frozen=True)
class Feed:
    """A named input.

    Attributes:
        record: The record type, if the feed contains typed records rather than raw lines.
        is_inferred: Whether batch reads infer the schema from the files.
    """

    name: str
    schema: StructType
    record: RecordType | None = None
    is_inferred: bool = False


_LINE_ID = StructField("line_id", LongType())
_BATCH_NO = StructField("batch_no", IntegerType())
_RECEIVED_AT = StructField("received_at", TimestampType())
_LINE = StructField("line", StringType())

_LINES_SCHEMA = StructType([_LINE_ID, _BATCH_NO, _LINE])
_TIMESTAMPED_LINES_SCHEMA = StructType([_LINE_ID, _BATCH_NO, _RECEIVED_AT, _LINE])

TEXT_LINES = Feed("text_lines", _LINES_SCHEMA)
PURCHASE_LINES = Feed("purchase_lines", _LINES_SCHEMA)
CAR_LINES = Feed("car_lines", _LINES_SCHEMA)
TIMED_LINES = Feed("timed_lines", _TIMESTAMPED_LINES_SCHEMA)
BAND_LINES = Feed("band_lines", _TIMESTAMPED_LINES_SCHEMA)
PLAYER_LINES = Feed("player_lines", _TIMESTAMPED_LINES_SCHEMA)
GUITAR_LINES = Feed("guitar_lines", StructType([_LINE_ID, _LINE]))

PURCHASES = Feed("purchases", StructType([*PURCHASE.table_schema, _BATCH_NO]), PURCHASE)
CARS = Feed(
    "cars",
    StructType([StructField("car_id", LongType()), _BATCH_NO, *CAR.table_schema]),
    CAR,
)
BANDS = Feed("bands", BAND.table_schema, BAND, is_inferred=True)
GUITAR_PLAYERS = Feed("guitar_players", PLAYER.table_schema, PLAYER, is_inferred=True)

TOPIC_RECORDS = Feed(
    "topic_records",
    StructType()
    .add("record_key", BinaryType())
    .add("record_value", BinaryType())
    .add("topic", StringType())
    .add("partition_no", IntegerType())
    .add("record_offset", LongType())
    .add("record_time", TimestampType())
    .add("time_type", IntegerType()),
)

# Maps each topic record to the poll that fetched it.
TOPIC_POLLS = Feed("topic_polls", StructType([*TOPIC_RECORDS.schema[2:6], _BATCH_NO]))

# Consumer group events reported to the broker: start, stop and offset commit.
CONSUMER_LOG = Feed(
    "consumer_log",
    StructType()
    .add("entry_id", LongType())
    .add(_BATCH_NO)
    .add("group_name", StringType())
    .add("topic", StringType())
    .add("action", StringType())
    .add("partition_no", IntegerType())
    .add("next_offset", LongType()),
)

FEEDS = {
    feed.name: feed
    for feed in (
        TEXT_LINES,
        TIMED_LINES,
        PURCHASES,
        PURCHASE_LINES,
        CARS,
        CAR_LINES,
        BANDS,
        BAND_LINES,
        GUITAR_PLAYERS,
        PLAYER_LINES,
        GUITAR_LINES,
        TOPIC_RECORDS,
        TOPIC_POLLS,
        CONSUMER_LOG,
    )
}
