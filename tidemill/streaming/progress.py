"""Micro-batch progress metrics for streaming queries."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

#: Spark reports this value both for an unset watermark and for one that is actually at the epoch.
EPOCH = "1970-01-01T00:00:00.000Z"

_LISTENER_TIMEOUT_SECONDS = 120

#: DDL schema matching the fields of :class:`BatchProgress`.
PROGRESS_COLUMNS = (
    "batch_id bigint, input_rows bigint, input_rows_per_second double, "
    "processed_rows_per_second double, duration_ms bigint, min_event_time timestamp, "
    "max_event_time timestamp, watermark timestamp, state_rows bigint, state_bytes bigint, "
    "dropped_rows bigint"
)


@dataclass(frozen=True)
class BatchProgress:
    """Metrics reported by Spark for one micro-batch. Timestamps are ISO 8601 strings in UTC."""

    batch_id: int
    input_rows: int
    input_rows_per_second: float
    processed_rows_per_second: float
    duration_ms: int
    min_event_time: str | None
    max_event_time: str | None
    watermark: str | None
    state_rows: int
    state_bytes: int
    dropped_rows: int

    @classmethod
    def parse(cls, progress_json: str) -> BatchProgress | None:
        """Parse a JSON progress report. Return None if the trigger did not run a batch."""
        progress = json.loads(progress_json)
        if "addBatch" not in progress["durationMs"]:
            return None
        event_times = progress.get("eventTime", {})
        operators = progress["stateOperators"]
        watermark = event_times.get("watermark")
        return cls(
            batch_id=progress["batchId"],
            input_rows=progress["numInputRows"],
            input_rows_per_second=float(progress.get("inputRowsPerSecond", 0)),
            processed_rows_per_second=float(progress.get("processedRowsPerSecond", 0)),
            duration_ms=progress["durationMs"]["triggerExecution"],
            min_event_time=event_times.get("min"),
            max_event_time=event_times.get("max"),
            watermark=None if watermark == EPOCH else watermark,
            state_rows=sum(operator["numRowsTotal"] for operator in operators),
            state_bytes=sum(operator["memoryUsedBytes"] for operator in operators),
            dropped_rows=sum(
                operator["numRowsDroppedByWatermark"] for operator in operators
            ),
        )

    @classmethod
    def latest(cls, query: StreamingQuery) -> BatchProgress | None:
        progress = query.lastProgress
        return None if progress is None else cls.parse(progress.json)


class ProgressListener(StreamingQueryListener):
    """Context manager that calls ``callback`` for every micro-batch of the named query.

    Spark runs listeners on a separate thread, so ``callback`` never blocks the query.
    On exit, it waits for pending progress events from stopped runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        query_name: str,
        callback: Callable[[BatchProgress], None],
    ) -> None:
        self._streams = spark.streams
        self._query_name = query_name
        self._record = callback
        self._open_runs: set[str] = set()
        self._changed = threading.Condition()
        self._failure: Exception | None = None

    def __enter__(self) -> ProgressListener:
        self._streams.addListener(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        with self._changed:
            done = self._changed.wait_for(
                lambda: not self._open_runs, _LISTENER_TIMEOUT_SECONDS
            )
        self._streams.removeListener(self)
        if self._failure is not None:
            raise self._failure
        if not done:
            raise TimeoutError(
                f"the last progress reports of {self._query_name} did not arrive"
            )

    def onQueryStarted(self, event) -> None:
        if event.name == self._query_name:
            with self._changed:
                self._open_runs.add(str(event.runId))

    def onQueryProgress(self, event) -> None:
        if event.progress.name != self._query_name:
            return
        try:
            if progress := BatchProgress.parse(event.progress.json):
                self._record(progress)
        except Exception as exc:
            # Re-raised on exit. Spark would only log the error, silently losing the metrics.
            self._failure = exc

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._open_runs.discard(str(event.runId))
            self._changed.notify_all()
