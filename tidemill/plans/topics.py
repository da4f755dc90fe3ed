"""Jobs that consume from and produce to message topics.

By default, jobs read a recorded feed and write to a directory instead of using a broker. To use
a real broker, pass a ``KafkaSource`` as the source of ``topic_records`` or a ``KafkaSink`` as
the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from tidemill.functions.text import decode_utf8, upper_case, words
from tidemill.operators.messages import decode_records, to_messages
from tidemill.operators.offsets import (
    PARTITION_KEYS,
    audit_offsets,
    merge_masks,
    offset_masks,
    filter_unseen_records,
)
from tidemill.operators.parsing import parse_json_lines
from tidemill.operators.ranking import latest_per_key
from tidemill.schemas import CAR_MESSAGE
from tidemill.session import cached
from tidemill.sinks.tables import BatchLog, UpsertTable
from tidemill.sources.base import Subscription
from tidemill.sources.feeds import TEXT_LINES, TOPIC_RECORDS
from tidemill.streaming.inputs import Inputs
from tidemill.streaming.job import Job
from tidemill.streaming.options import RUN_ONCE, RunOptions


def topic_read_records(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    topic: str = "training",
) -> DataFrame:
    """Append a topic's records with all their metadata, leaving keys and values as bytes."""
    job = Job(spark, "topic_read_records", data_dir, options)
    return job.append(job.inputs.subscribe(Subscription(topic)))


def topic_decode_values(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    topic: str = "training",
) -> DataFrame:
    """Append a topic's values decoded as UTF-8, replacing invalid bytes with U+FFFD."""
    job = Job(spark, "topic_decode_values", data_dir, options)
    decoded_value = decode_utf8(col("record_value")).alias("new_value")
    return job.append(
        job.inputs.subscribe(Subscription(topic)).select("topic", decoded_value)
    )


def topic_key_values(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    topic: str = "bigdata",
    group_id: str = "tidemill",
    starting_offsets: str = "latest",
) -> DataFrame:
    """Consume a topic as a member of a consumer group, and append its keys and values as text."""
    job = Job(spark, "topic_key_values", data_dir, options)
    records = job.inputs.subscribe(Subscription(topic, group_id, starting_offsets))
    return job.append(decode_records(records).select("message_key", "message_value"))


def lines_upper_to_topic(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    topic: str = "bigdata",
) -> DataFrame:
    """Uppercase each line of the text stream and publish it as a message with no key."""
    job = Job(spark, "lines_upper_to_topic", data_dir, options)
    lines = job.inputs.stream(TEXT_LINES)
    return job.append(
        to_messages(lines, topic, None, upper_case(col("line"))), name=topic
    )


def topic_word_counts(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    topics: str = "training,bigdata",
    counts_topic: str = "wordCounts",
) -> DataFrame:
    """Count uppercased words across ``topics`` and publish each updated count as a message.

    Records are deduplicated by topic, partition and offset. Returns the latest message for each
    word, which is what a compacted topic would retain.
    """
    job = Job(spark, "topic_word_counts", data_dir, options)
    records = job.inputs.subscribe(Subscription(topics, starting_offsets="earliest"))
    counts = (
        records.dropDuplicates([*PARTITION_KEYS, "record_offset"])
        .select(explode(words(decode_utf8(col("record_value")))).alias("written"))
        .groupBy(upper_case(col("written")).alias("word"))
        .count()
    )

    def build_count_messages(updates: DataFrame, batch_id: int) -> DataFrame:
        messages = to_messages(
            updates, counts_topic, col("word"), col("count").cast("string")
        )
        return messages.withColumn("message_no", lit(batch_id).cast("bigint"))

    published_df = job.append_batches(counts, build_count_messages, "update")
    return latest_per_key(published_df, ["message_key"], ["message_no"]).select(
        col("message_key").alias("word"),
        col("message_value").cast("bigint").alias("word_count"),
    )


def topic_latest_by_key(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Upsert the latest value per topic and key. A null value (tombstone) deletes the key.

    Tombstones are retained so that an older, late-arriving record cannot restore a deleted key.
    """
    job = Job(spark, "topic_latest_by_key", data_dir, options)
    keys = ["topic", "message_key"]
    order_by = ["record_time", "partition_no", "record_offset"]
    table = UpsertTable(
        job.folder / "latest", lambda df: latest_per_key(df, keys, order_by)
    )
    keyed_records = job.inputs.stream(TOPIC_RECORDS).where(
        col("record_key").isNotNull()
    )
    job.run(
        decode_records(keyed_records).select(*keys, "message_value", *order_by), table
    )
    return table.read().where(col("message_value").isNotNull())


def topic_offset_audit(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Report each partition's resume offset and any offset gaps or duplicates."""
    return audit_offsets(Inputs(spark, data_dir, options).table(TOPIC_RECORDS))


def topic_partition_balance(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Report partition skew for each topic, including the hottest key in each partition.

    Consumer throughput is limited by the largest partition, and adding partitions will not help
    if a single hot key causes the skew. Duplicate records are counted because they still add load.
    """
    records = Inputs(spark, data_dir, options).table(TOPIC_RECORDS)
    payload_size = zeroifnull(length("record_key")) + zeroifnull(length("record_value"))
    key_stats = records.groupBy(
        *PARTITION_KEYS, decode_utf8(col("record_key")).alias("key")
    ).agg(count("*").alias("records"), F.sum(payload_size).alias("bytes"))
    hottest_key = F.min(
        when(isnotnull("key"), struct(-col("records"), "key", "records"))
    )
    record_count = F.sum("records")
    return key_stats.groupBy(*PARTITION_KEYS).agg(
        record_count.alias("record_count"),
        F.sum("bytes").alias("payload_bytes"),
        (record_count / F.sum(record_count).over(Window.partitionBy("topic"))).alias(
            "topic_share"
        ),
        count("key").alias("key_count"),
        hottest_key["key"].alias("busiest_key"),
        hottest_key["records"].alias("busiest_key_records"),
    )


def topic_cars_to_table(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    topic: str = "carsHistory",
) -> DataFrame:
    """Load a topic's JSON car messages into a typed table, deduplicating by partition and offset.

    Malformed records go to the ``dead_letters`` table with their raw bytes. The job stores one
    bit per offset to detect redelivered records no matter how late they arrive.
    """
    job = Job(spark, "topic_cars_to_table", data_dir, options)
    cars_table = job.target(BatchLog, "cars")
    dead_letters = BatchLog(job.folder / "dead_letters")
    seen_offsets = UpsertTable(job.folder / "seen_offsets", merge_masks)
    columns = ["partition_no", "record_offset", "record_time", *CAR_MESSAGE.columns]

    def load_batch(records: DataFrame, batch_id: int) -> None:
        block_keys = offset_masks(records).drop("mask")
        new_records = filter_unseen_records(
            records, seen_offsets.read_keys(block_keys, batch_id)
        )
        lines = new_records.withColumn("line", decode_utf8(col("record_value")))
        with cached(parse_json_lines(lines, CAR_MESSAGE).drop("line")) as parsed_df:
            cars_table.write(parsed_df.where("is_object").select(*columns), batch_id)
            dead_letters.write(
                parsed_df.where("not is_object").select(*records.columns), batch_id
            )
            seen_offsets.write(offset_masks(parsed_df), batch_id)

    job.run(
        job.inputs.subscribe(Subscription(topic, starting_offsets="earliest")),
        load_batch,
    )
    return cars_table.read()
