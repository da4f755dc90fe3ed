"""Salting for stream-stream joins. Hot keys are persisted per job and extended on each start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tidemill.operators.skew import HotKeys, HotKeysByPeriod
from tidemill.sinks.ledger import CommitLog
from tidemill.streaming.job import Job

_SIDES = ("left", "right")


class SaltedStreamJoin:
    """A stream-stream join that salts hot keys to reduce skew.

    Join state is keyed by salt, so each key's salt bucket counts are persisted and never decrease.
    When they increase, the key's buffered rows are replicated from the state store into the new
    buckets. Those contain no old rows from the other side, so no pair is emitted twice.
    """

    def __init__(self, job: Job, key: str) -> None:
        self._job = job
        self._key = key
        self._folder = job.folder / "hot_keys"
        self._versions = CommitLog(self._folder / "ledger")

    def by_period(self, detected_keys: HotKeys) -> HotKeysByPeriod:
        """Update and return the per-period salt bucket counts for a time-bounded join.

        State is not replicated, because the watermark would drop the replicas as late. Instead,
        new buckets take effect after the last period with buffered rows for any hot key.
        """
        entry = self._versions.latest()
        hot_keys = HotKeysByPeriod.from_json(entry) if entry else HotKeysByPeriod()
        target_keys = hot_keys.latest.merged(detected_keys).merged(
            self._job.options.hot_keys
        )
        if target_keys != hot_keys.latest and not self._job.has_unfinished_batch:
            hot_keys = hot_keys.changed_after(
                self._last_waiting_period(target_keys), target_keys
            )
            self._versions.save(self._versions.next_id, hot_keys.to_json())
        return hot_keys

    def join(
        self, left: DataFrame, right: DataFrame, detected_keys: HotKeys
    ) -> DataFrame:
        """Inner join two streams on the join key, emitting each pair once both rows arrive.

        A match can arrive at any time, so both inputs are retained in state indefinitely.
        """
        # A retried micro-batch must reproduce the rows its first attempt may have written.
        if not self._job.has_unfinished_batch:
            self._grow(self._wanted(detected_keys))
        hot_keys = self._saved()
        salted = [
            hot_keys.salt_left(left, self._key),
            hot_keys.salt_right(right, self._key),
        ]
        if self._job.options.work_dir:
            salted = [self._with_carried(df, side) for df, side in zip(salted, _SIDES)]
        return (
            salted[0]
            .join(salted[1], [self._key, *hot_keys.CELL])
            .drop("copies", *hot_keys.CELL)
        )

    def _waiting_rows(self) -> list[DataFrame]:
        """Read the buffered rows for each join side from the state store."""
        reader = self._job.spark.read.format("statestore")
        checkpoint = self._job.checkpoint().path
        return [
            reader.load(checkpoint, joinSide=side).select("value.*") for side in _SIDES
        ]

    def _last_waiting_period(self, hot_keys: HotKeys) -> int | None:
        if not self._job.has_had_input:
            return None
        left, right = (df.select(self._key, "period") for df in self._waiting_rows())
        state_df = left.union(right).where(
            F.col(self._key).isin(*hot_keys.left, *hot_keys.right)
        )
        return state_df.agg(F.max("period")).first()[0]

    def _saved(self) -> HotKeys:
        entry = self._versions.latest()
        return HotKeys.from_json(entry) if entry else HotKeys()

    def _wanted(self, detected_keys: HotKeys) -> HotKeys:
        return self._saved().merged(detected_keys).merged(self._job.options.hot_keys)

    def _save(self, hot_keys: HotKeys, dir_name: str | None = None) -> None:
        if hot_keys != self._saved():
            self._versions.save(
                self._versions.next_id, hot_keys.to_json() | {"carried": dir_name}
            )

    def _grow(self, target_keys: HotKeys) -> None:
        self._release_carried()
        if target_keys == self._saved() or not self._job.has_had_input:
            self._save(target_keys)
            return
        staging_dir = self._folder.new_child("draft")
        replica_dfs = target_keys.copies_since(
            self._saved(), *self._waiting_rows(), self._key
        )
        for side, df in zip(_SIDES, replica_dfs):
            df.write.parquet((staging_dir / side).path)
        self._save(target_keys, staging_dir.name)
        self._release_carried()

    def _release_carried(self) -> None:
        """Publish the latest version's staged replicas to the stream, if not already published."""
        if dir_name := (self._versions.latest() or {}).get("carried"):
            for side in (self._folder / dir_name).children():
                (self._folder / dir_name / side).move_to(self._folder / side / dir_name)

    def _with_carried(self, df: DataFrame, side: str) -> DataFrame:
        reader = self._job.spark.readStream.schema(df.schema).options(
            recursiveFileLookup=True
        )
        combined_df = df.unionByName(
            reader.parquet((self._folder / side).make_folder().path)
        )
        # The state store rejects keys whose nullability changes between micro-batches.
        return combined_df.withColumns(
            {col: coalesce(col, lit(0)) for col in HotKeys.CELL}
        )
