"""Watermark tracking for jobs that store their state in tables."""

from __future__ import annotations

from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, timestamp_micros, unix_micros

from tidemill.functions.time import to_micros
from tidemill.sinks.ledger import CommitLog
from tidemill.storage import Location


class EventClock:
    """Tracks the maximum event time after each micro-batch. The watermark lags it by ``delay``."""

    def __init__(self, folder: Location, delay: timedelta) -> None:
        self._readings = CommitLog(folder)
        self._delay = delay

    def watermark_before(self, batch_id: int) -> Column:
        """Return the watermark set by earlier micro-batches, or null if there is none yet."""
        max_event_time = lit(self._latest_before(batch_id)).cast("bigint")
        return timestamp_micros(max_event_time - to_micros(self._delay))

    def advance(
        self,
        batch_id: int,
        events: DataFrame,
        time_col: str,
        observation: Observation | None = None,
    ) -> Column:
        """Update the maximum event time from a micro-batch and return the new watermark.

        Passing an ``observation`` from :func:`observe_max_event_time` avoids scanning ``events``.
        This call then blocks until an action has run on the observed DataFrame.
        """
        batch_max = _get_observed_max_event_time(observation) if observation else None
        if batch_max is None:
            batch_max = events.agg(_latest(time_col)).first()[0]
        timestamps = [
            ts for ts in (self._latest_before(batch_id), batch_max) if ts is not None
        ]
        self._readings.save(batch_id, {"latest_micros": max(timestamps, default=None)})
        return self.watermark_before(batch_id + 1)

    def _latest_before(self, batch_id: int) -> int | None:
        entry = self._readings.latest(before=batch_id) or {}
        return entry.get("latest_micros")


def observe_max_event_time(
    events: DataFrame, time_col: str
) -> tuple[DataFrame, Observation]:
    """Return ``events`` and an observation that collects the maximum ``time_col`` on read."""
    observation = Observation()
    return events.observe(observation, _latest(time_col)), observation


def _latest(time_col: str) -> Column:
    return unix_micros(F.max(time_col)).alias("latest")


def _get_observed_max_event_time(observation: Observation) -> int | None:
    try:
        return observation.get.get("latest")
    except Py4JJavaError:
        # Spark prunes subplans that produce no rows, along with their observed metrics.
        return None


def is_window_closed(window_end: Column, watermark: Column) -> Column:
    """Return whether the watermark has reached ``window_end``, or false if it is null."""
    return coalesce(window_end <= watermark, lit(False))
