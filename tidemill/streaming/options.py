"""Runtime options for a job, separate from its transformation logic."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tidemill.operators.skew import HotKeys
from tidemill.sinks.base import BatchSink
from tidemill.sources.base import Source
from tidemill.sources.feeds import FEEDS


@dataclass(frozen=True)
class RunOptions:
    """Run options. By default, a job processes all available input in scratch space and returns.

    Attributes:
        work_dir: Shared directory for checkpoints and results, with a subdirectory per job.
            Rerunning a job with the same directory resumes where it stopped.
        sources: Source overrides by feed name, used instead of the data directory.
        target: Sink for the job's result, used instead of the job's own directory.
        last_run: Treat this as the final run in ``work_dir`` and flush all pending results.
        live: Run continuously, triggering a micro-batch every ``interval_seconds``.
        interval_seconds: Trigger interval for live runs; 0 runs micro-batches back to back.
        time_limit_seconds: Maximum run time, even if input remains.
        files_per_batch: Maximum number of files read from the data directory per micro-batch.
        time_slices: Number of micro-batches in a time-ordered replay; by default, based on size.
        state_partitions: Number of state store partitions, fixed on the first run.
        state_on_heap: Keep all state in memory instead of RocksDB; also fixed on the first run.
        hot_keys: Skewed stream join keys to salt, in addition to those detected in the input.
    """

    work_dir: str | None = None
    sources: Mapping[str, Source] = field(default_factory=dict)
    target: BatchSink | None = None
    last_run: bool = False
    live: bool = False
    interval_seconds: float = 2.0
    time_limit_seconds: float | None = None
    files_per_batch: int | None = None
    time_slices: int | None = None
    state_partitions: int | None = None
    state_on_heap: bool = False
    hot_keys: HotKeys = field(default_factory=HotKeys)

    def __post_init__(self) -> None:
        if unknown_feeds := self.sources.keys() - FEEDS.keys():
            raise ValueError(
                f"there is no feed called {', '.join(sorted(unknown_feeds))}"
            )

    @property
    def is_one_off(self) -> bool:
        """Whether the job processes all input in a single run and never reuses its state."""
        return not self.live and not self.work_dir


RUN_ONCE = RunOptions()
