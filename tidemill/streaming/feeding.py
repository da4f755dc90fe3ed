"""Replay pacing strategies: in lockstep with the query, or at a fixed interval.

``play`` returns True once all input is processed, and False if the deadline passes first.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

from tidemill.sources.replay import Replay
from tidemill.streaming.query import Deadline, ManagedQuery


@dataclass(frozen=True)
class LockstepPacing:
    """Release each source batch only after the query has processed the previous one.

    Attributes:
        runs: Number of query runs to split the source batches across. Between runs, the query
            is stopped and restarted from its checkpoint.
        one_by_one: If False, all source batches in a run form a single micro-batch.
    """

    runs: int = 1
    one_by_one: bool = True

    def play(self, replay: Replay, deadline: Deadline, query: ManagedQuery) -> bool:
        if replay.has_begun:
            # A previous run may have stopped before fully processing its last release.
            query.drain()
        num_pending = replay.waiting
        batches_per_run = max(1, math.ceil(num_pending / self.runs))
        batches_per_release = 1 if self.one_by_one else batches_per_run
        for num_released in range(0, num_pending, batches_per_release):
            if deadline.has_passed:
                return False
            # Without atomic directory renames, a running query could read a partial release.
            if (
                num_released > 0 and num_released % batches_per_run == 0
            ) or not replay.inbox.moves_atomically:
                query.stop()
            replay.release(batches_per_release)
            query.drain()
        return True


@dataclass(frozen=True)
class FixedIntervalPacing:
    """Release a source batch every ``pace_seconds``, regardless of query progress."""

    pace_seconds: float

    def play(self, replay: Replay, deadline: Deadline, *queries: ManagedQuery) -> bool:
        for num_released in range(replay.waiting):
            time.sleep(
                min(self.pace_seconds, deadline.remaining) if num_released else 0
            )
            if deadline.has_passed:
                return False
            replay.release()
            for query in queries:
                query.start()
        for query in queries:
            query.drain()
        return True


ReplayPacing = LockstepPacing | FixedIntervalPacing
