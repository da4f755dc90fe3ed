"""A streaming query that can be stopped and restarted from its checkpoint."""

from __future__ import annotations

import logging
import math
import threading
import time
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemill.session import default_settings, scoped_settings
from tidemill.streaming.progress import BatchProgress

logger = logging.getLogger(__name__)

POLL_SECONDS = 1.0

# A query copies the session config on startup, so queries must not start concurrently.
_START_LOCK = threading.Lock()


class Deadline:
    """A deadline that expires ``seconds`` after creation, or never if ``seconds`` is None."""

    def __init__(self, seconds: float | None = None) -> None:
        self._end = math.inf if seconds is None else time.monotonic() + seconds

    @property
    def remaining(self) -> float:
        return max(0.0, self._end - time.monotonic())

    @property
    def has_passed(self) -> bool:
        return self.remaining == 0


def every(writer: DataStreamWriter, seconds: float) -> DataStreamWriter:
    return writer.trigger(processingTime=f"{int(seconds * 1000)} milliseconds")


class ManagedQuery:
    """Wraps a configured stream writer and, once started, its streaming query.

    Every run starts with ``settings``, plus any ``defaults`` not already set on the session.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        writer: DataStreamWriter,
        settings: Mapping[str, str],
        defaults: Mapping[str, str],
    ) -> None:
        self.name = name
        self._spark = spark
        self._writer = writer.queryName(name)
        self._settings = settings
        self._defaults = defaults
        self._run: StreamingQuery | None = None
        self._latest: BatchProgress | None = None

    def start(self) -> StreamingQuery:
        """Return the current query, starting one from the checkpoint if there is none."""
        with _START_LOCK:
            if self._run is None:
                with (
                    default_settings(self._spark, self._defaults),
                    scoped_settings(self._spark, self._settings),
                ):
                    query = self._run = self._writer.start()
                    # Sources initialize on the query thread and read this session's config.
                    while query.isActive and query.status["message"].startswith(
                        "Initializing"
                    ):
                        time.sleep(0.005)
        return self._run

    def stop(self) -> None:
        if self._run is not None:
            self._run.stop()
            self._run = None

    def raise_failure(self) -> None:
        """Raise the exception that terminated the query, if any. Use when not awaiting it."""
        if self._run is not None and (error := self._run.exception()):
            raise error

    def drain(self) -> None:
        """Block until all available input has been processed."""
        self.start().processAllAvailable()
        self._report()

    def wait(self, deadline: Deadline) -> bool:
        """Await termination until the deadline, logging progress. Return True if terminated."""
        query = self.start()
        terminated = False
        while not terminated and (remaining := deadline.remaining) > 0:
            terminated = query.awaitTermination(
                max(0.001, min(POLL_SECONDS, remaining))
            )
            self._report()
        return terminated

    def poll(self) -> BatchProgress | None:
        """Return the latest micro-batch metrics, logging them if they have changed."""
        progress = BatchProgress.latest(self._run) if self._run else None
        if progress is not None and progress != self._latest:
            self._latest = progress
            logger.info("%s: %s", self.name, progress)
        return self._latest

    def _report(self) -> None:
        if logger.isEnabledFor(logging.INFO):
            self.poll()
