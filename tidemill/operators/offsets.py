"""Track which offsets of each topic partition have been seen.

Offsets are dense, so each block of 64 consecutive offsets is stored as one bitmask. The masks are
compact, merge with a bitwise OR, and distribute even one hot partition across all tasks without
sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
)

from tidemill.operators.joins import lookup_join

PARTITION_KEYS = ["topic", "partition_no"]
_BLOCK_KEYS = [*PARTITION_KEYS, "block"]


def _offset_block() -> Column:
    return shiftright("record_offset", 6).alias("block")


def _offset_bit() -> Column:
    bit_index = col("record_offset").bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def offset_masks(records: DataFrame) -> DataFrame:
    """Return one bitmask per record, to be aggregated by :func:`merge_masks`."""
    return records.select(*PARTITION_KEYS, _offset_block(), _offset_bit().alias("mask"))


def merge_masks(masks: DataFrame) -> DataFrame:
    return masks.groupBy(*_BLOCK_KEYS).agg(bit_or("mask").alias("mask"))


def filter_unseen_records(
    records: DataFrame, seen_masks: DataFrame | None
) -> DataFrame:
    """Deduplicate ``records`` and drop those whose offset is already in ``seen_masks``."""
    deduplicated = records.distinct()
    if seen_masks is None:
        return deduplicated
    joined = lookup_join(
        deduplicated.select("*", _offset_block()), seen_masks, _BLOCK_KEYS, "left"
    )
    is_new = coalesce("mask", lit(0)).bitwiseAND(_offset_bit()) == 0
    return joined.where(is_new).select(*records.columns)


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report the offset range, duplicates and gaps of each topic partition."""
    blocks = records.groupBy(*PARTITION_KEYS, _offset_block()).agg(
        bit_or(_offset_bit()).alias("mask"),
        count("*").alias("rows"),
        F.min("record_offset").alias("lowest"),
        F.max("record_offset").alias("highest"),
    )
    # A contiguous run starts where the preceding offset is missing. For a block's first offset
    # that depends on the previous block, so each block carries its highest bit into the next.
    mask = col("mask")
    is_current_block = col("step") == 0
    with_carry = (
        blocks.withColumn("step", explode(array(lit(0), lit(1))))
        .groupBy(*PARTITION_KEYS, col("block") + col("step"))
        .agg(
            F.max(when(is_current_block, mask)).alias("mask"),
            F.max(
                when(is_current_block, 0).otherwise(shiftrightunsigned(mask, 63))
            ).alias("carry"),
            F.sum(when(is_current_block, col("rows"))).alias("rows"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )
    predecessor_mask = shiftleft(mask, 1).bitwiseOR(col("carry"))
    run_count = F.sum(bit_count(mask.bitwiseAND(bitwise_not(predecessor_mask))))
    first_offset = F.min("lowest")
    next_offset = F.max("highest") + 1
    record_count = F.sum(bit_count(mask))
    return with_carry.groupBy(*PARTITION_KEYS).agg(
        first_offset.alias("first_offset"),
        next_offset.alias("next_offset"),
        record_count.alias("record_count"),
        (F.sum("rows") - record_count).alias("repeated_rows"),
        (next_offset - first_offset - record_count).alias("missing_offsets"),
        (run_count - 1).alias("gap_count"),
    )


def summarize_polls(polls: DataFrame, consumer_log: DataFrame) -> DataFrame:
    """Aggregate polled records and a consumer log into per-batch summaries.

    Rows with a null ``group_name`` hold the offset range polled from a partition. The others hold
    a group's latest ``commit`` for a partition or, if the partition is null, its ``is_running``
    status.
    """

    def latest_non_null(value: Column) -> Column:
        return max_by(value, when(value.isNotNull(), col("entry_id")))

    is_commit = col("action") == "commit"
    return (
        polls.unionByName(consumer_log, allowMissingColumns=True)
        .groupBy("batch_no", "group_name", *PARTITION_KEYS)
        .agg(
            F.min("record_offset").alias("first_offset"),
            (F.max("record_offset") + 1).alias("end_offset"),
            latest_non_null(when(is_commit, col("next_offset"))).alias("commit"),
            latest_non_null(when(~is_commit, col("action") == "start")).alias(
                "is_running"
            ),
        )
    )


def compute_consumer_lag(summaries: DataFrame) -> DataFrame:
    """Compute lag per consumer group and partition for every batch that updates either.

    ``summaries`` is the output of :func:`summarize_polls`. A group's position is its last
    committed offset. Before its first commit, it is the partition's end offset when the group
    joined, or the earliest offset of a partition that appeared later.
    """
    subscription_keys = ["group_name", "topic"]
    offset_ranges = summaries.where(isnull("group_name")).drop("group_name")
    group_events = summaries.where(isnotnull("group_name"))
    subscriptions = group_events.groupBy(*subscription_keys).agg(
        F.min("batch_no").alias("joined_in")
    )
    status_changes = group_events.where(isnull("partition_no")).drop("partition_no")
    updates = (
        offset_ranges.join(subscriptions.select(*subscription_keys), "topic")
        .unionByName(
            status_changes.join(
                offset_ranges.select(*PARTITION_KEYS).distinct(), "topic"
            )
        )
        .unionByName(group_events.where(isnotnull("partition_no")))
        .join(subscriptions, subscription_keys)
    )
    running_window = Window.partitionBy("group_name", *PARTITION_KEYS).orderBy(
        "batch_no"
    )
    has_joined = col("batch_no") >= col("joined_in")
    first_offset = F.min("first_offset").over(running_window)
    end_offset = F.max("end_offset").over(running_window)
    end_offset_at_join = F.max(when(~has_joined, col("end_offset"))).over(
        running_window
    )
    position = coalesce(
        last("commit", ignorenulls=True).over(running_window),
        end_offset_at_join,
        first_offset,
    )
    is_running = coalesce(
        last("is_running", ignorenulls=True).over(running_window), lit(True)
    )
    lags = updates.select(
        "batch_no",
        "group_name",
        *PARTITION_KEYS,
        is_running.alias("is_running"),
        position.alias("consumer_offset"),
        end_offset.alias("end_offset"),
        greatest(end_offset - greatest(position, first_offset), lit(0)).alias("lag"),
        has_joined.alias("has_joined"),
    )
    return (
        lags.where(col("has_joined") & isnotnull("end_offset"))
        .drop("has_joined")
        .distinct()
    )
