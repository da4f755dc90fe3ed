"""Salt the hot keys of a stateful join to spread them across partitions.

Adaptive query execution splits the skewed partitions of a batch join, but a streaming join's
state is tied to its partitions, so its hot keys must be salted up front.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, when

_SAMPLED_ROWS_PER_HOT_KEY = 200

# Salt slots are hash-partitioned, so several per partition are needed to balance the load.
_SLOTS_PER_PARTITION = 4


@dataclass(frozen=True)
class SaltGrid:
    """The number of salt slots on each side of a join, for each row's key."""

    left: Column
    right: Column

    def salt_left(self, df: DataFrame) -> DataFrame:
        return _add_salt_columns(df, self.left, self.right, *HotKeys.CELL)

    def salt_right(self, df: DataFrame) -> DataFrame:
        return _add_salt_columns(df, self.right, self.left, *reversed(HotKeys.CELL))


@dataclass(frozen=True)
class HotKeys:
    """The number of salt slots per hot key, for each side of a join.

    A row is assigned one slot on its own side and replicated to every slot of the other, so each
    pair of rows matches in exactly one grid cell. Other keys have one cell and are not replicated.
    """

    left: Mapping[int | str, int] = field(default_factory=dict)
    right: Mapping[int | str, int] = field(default_factory=dict)

    CELL = ("left_slot", "right_slot")

    def grid(self, key: str) -> SaltGrid:
        return SaltGrid(_slot_count(key, self.left), _slot_count(key, self.right))

    def salt_left(self, df: DataFrame, key: str) -> DataFrame:
        return self.grid(key).salt_left(df)

    def salt_right(self, df: DataFrame, key: str) -> DataFrame:
        return self.grid(key).salt_right(df)

    def merged(self, other: HotKeys) -> HotKeys:
        """Return the union of both sets of hot keys, keeping the larger slot count per key."""
        return HotKeys(
            dict(Counter(self.left) | Counter(other.left)),
            dict(Counter(self.right) | Counter(other.right)),
        )

    def copies_since(
        self, previous: HotKeys, left: DataFrame, right: DataFrame, key: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return replicas of rows salted with ``previous`` for the slots added since then."""
        left_slot, right_slot = self.CELL
        return (
            _replicate_to_new_slots(
                left,
                right_slot,
                _slot_count(key, previous.right),
                _slot_count(key, self.right),
            ),
            _replicate_to_new_slots(
                right,
                left_slot,
                _slot_count(key, previous.left),
                _slot_count(key, self.left),
            ),
        )

    def to_json(self) -> dict[str, list]:
        return {"left": list(self.left.items()), "right": list(self.right.items())}

    @classmethod
    def from_json(cls, data: Mapping[str, list]) -> HotKeys:
        return cls(dict(data["left"]), dict(data["right"]))


@dataclass(frozen=True)
class HotKeysByPeriod:
    """Hot keys for a join on key and period: the initial set ``first`` and later ``changes``.

    Each change applies from its period onward. Rows from different periods never match, so rows
    held in state for earlier periods do not need to be re-salted.
    """

    first: HotKeys = field(default_factory=HotKeys)
    changes: Sequence[tuple[int, HotKeys]] = ()

    @property
    def latest(self) -> HotKeys:
        return self.changes[-1][1] if self.changes else self.first

    def changed_after(self, period: int | None, hot_keys: HotKeys) -> HotKeysByPeriod:
        """Return a copy that uses ``hot_keys`` after ``period``, or throughout if it is None."""
        if period is None:
            return HotKeysByPeriod(hot_keys)
        applied_changes = [
            (start, keys) for start, keys in self.changes if start <= period
        ]
        return HotKeysByPeriod(self.first, [*applied_changes, (period + 1, hot_keys)])

    def grid(self, key: str, period: Column) -> SaltGrid:
        grid = self.first.grid(key)
        for start, hot_keys in self.changes:
            next_grid = hot_keys.grid(key)
            grid = SaltGrid(
                when(period >= start, next_grid.left).otherwise(grid.left),
                when(period >= start, next_grid.right).otherwise(grid.right),
            )
        return grid

    def to_json(self) -> dict[str, list]:
        changes = [(start, hot_keys.to_json()) for start, hot_keys in self.changes]
        return self.first.to_json() | {"changes": changes}

    @classmethod
    def from_json(cls, data: Mapping[str, list]) -> HotKeysByPeriod:
        changes = [
            (start, HotKeys.from_json(hot_keys))
            for start, hot_keys in data.get("changes", [])
        ]
        return cls(HotKeys.from_json(data), changes)


def sample_for_hot_keys(df: DataFrame, partitions: int) -> DataFrame:
    """Sample enough rows of ``df`` for :func:`find_hot_keys` to detect hot keys reliably."""
    sample_size = _SAMPLED_ROWS_PER_HOT_KEY * partitions
    return df.sample(sample_size / max(df.count(), sample_size), seed=0)


def find_hot_keys(sample: DataFrame, key: str, partitions: int) -> dict[int | str, int]:
    """Return the salt slot count for each key with more than one partition's share of the rows.

    There are fewer such keys than partitions. Shares are relative to at least a full-size sample,
    so the first few rows of a feed cannot mark a key as hot by chance.
    """
    # The rollup adds the total row count under a null key.
    counts = sample.dropna(subset=key).rollup(key).count()
    top_counts = dict(counts.orderBy(desc("count")).take(partitions + 1))
    total = max(top_counts.pop(None, 0), _SAMPLED_ROWS_PER_HOT_KEY * partitions)
    return {
        candidate: 2
        ** math.ceil(math.log2(_SLOTS_PER_PARTITION * partitions * row_count / total))
        for candidate, row_count in top_counts.items()
        if row_count * partitions > total
    }


def _replicate_to_new_slots(
    df: DataFrame, slot_col: str, old_count: Column, new_count: Column
) -> DataFrame:
    originals = df.where((col(slot_col) == 0) & (new_count > old_count))
    return originals.withColumn(slot_col, explode(sequence(old_count, new_count - 1)))


def _slot_count(key: str, slots_by_key: Mapping[int | str, int]) -> Column:
    slots = lit(1)
    for count in sorted(set(slots_by_key.values())):
        keys = [
            candidate
            for candidate, num_slots in slots_by_key.items()
            if num_slots == count
        ]
        slots = when(col(key).isin(keys), count).otherwise(slots)
    return slots


def _add_salt_columns(
    df: DataFrame,
    own_count: Column,
    other_count: Column,
    own_slot_col: str,
    other_slot_col: str,
) -> DataFrame:
    """Add both salt columns and ``copies``, the row's replication factor."""
    return df.select(
        "*",
        pmod(F.hash(*df.columns), own_count).alias(own_slot_col),
        explode(sequence(lit(0), other_count - 1)).alias(other_slot_col),
        other_count.alias("copies"),
    )
