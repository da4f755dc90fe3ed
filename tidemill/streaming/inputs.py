"""Input feeds for a job run, read as static tables, direct streams or replays."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from tidemill.sinks.base import BEFORE_FIRST_BATCH
from tidemill.sinks.recording import RecordingSink
from tidemill.sources.base import Source, Subscription
from tidemill.sources.feeds import TOPIC_RECORDS, Feed
from tidemill.sources.files import find_feed_source
from tidemill.sources.replay import Replay, TimeOrder
from tidemill.sources.rows import create_empty_dataframe
from tidemill.storage import Location, create_scratch_folder
from tidemill.streaming.options import RUN_ONCE, RunOptions
from tidemill.streaming.query import Deadline, ManagedQuery, every

# Target input bytes per core for each micro-batch of an event-time-ordered replay.
_SLICE_BYTES_PER_CORE = 64 << 20
_MIN_SLICES = 2

# Columns that exist only in recorded feeds.
_SEQUENCE_COLUMNS = {"line_id", "car_id", "batch_no"}


class Inputs:
    """Opens feeds from ``options.sources``, falling back to ``data_dir``.

    Replays and recordings of raw feeds save their progress in ``folder``; without one, they start
    from the beginning.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        options: RunOptions = RUN_ONCE,
        folder: Location | None = None,
    ) -> None:
        self.replay: Replay | None = None
        self.recorders: list[ManagedQuery] = []
        self._spark = spark
        self._data = Location(spark, data_dir)
        self._options = options
        self._folder = folder
        self._recorded: dict[str, Source] = {}
        self._opened: dict[str, Feed] = {}
        self._sizes: dict[str, int | None] = {}

    def source(self, feed: Feed) -> Source:
        max_files = self._options.files_per_batch
        read_options = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
        source_override = self._recorded.get(feed.name) or self._options.sources.get(
            feed.name
        )
        return source_override or find_feed_source(self._data, feed, read_options)

    def size(self, feed: Feed) -> int | None:
        """Return the size of the feed in bytes, or None if unknown."""
        if feed.name not in self._sizes:
            self._sizes[feed.name] = self.source(feed).size(self._spark)
        return self._sizes[feed.name]

    def numbered(self, *feeds: Feed) -> Inputs:
        """Ensure that ``feeds`` have sequence and batch numbers, and return ``self``.

        A stream cannot number its own rows, so raw feeds are recorded on ingestion: before the
        job starts, or concurrently in a live run.
        """
        for feed in feeds:
            if not self.source(feed).is_recording:
                self._recorded[feed.name] = self._record(feed)
        return self

    def table(self, feed: Feed) -> DataFrame:
        """Read the current contents of the feed as a static DataFrame."""
        return self._open(feed).table(self._spark, feed)

    def stream(self, feed: Feed) -> DataFrame:
        """Stream the feed directly, for jobs whose result does not depend on batch boundaries."""
        return self._open(feed).stream(self._spark, feed)

    def subscribe(self, subscription: Subscription) -> DataFrame:
        return self._open(TOPIC_RECORDS).subscribe(self._spark, subscription)

    def deliveries(self, feed: Feed, *columns: str) -> DataFrame:
        """Replay the ``columns`` of a feed by source batch, in ascending ``batch_no`` order.

        Live or unrecorded feeds are streamed directly; each micro-batch is then a source batch.
        """
        return self.joint_deliveries([feed], *columns)[0]

    def joint_deliveries(self, feeds: Sequence[Feed], *columns: str) -> list[DataFrame]:
        """Like :meth:`deliveries`, but for multiple feeds aligned on ``batch_no``."""
        if _SEQUENCE_COLUMNS.intersection(columns):
            self.numbered(*feeds)
        if not self._can_replay(feeds):
            return [self.stream(feed).select(*columns) for feed in feeds]
        required_columns = list(dict.fromkeys(["batch_no", *columns]))
        replay = self._replay_of(feeds, lambda df: df.select(*required_columns))
        return [df.select(*columns) for df in self._play(replay, feeds)]

    def in_time_order(
        self,
        time_col: str,
        feeds: Sequence[Feed],
        columns: Sequence[str],
        replay_name: str = "replay",
    ) -> list[DataFrame] | None:
        """Replay feeds together in ``time_col`` order, so that no row arrives late.

        Rows with a null event time are dropped. Feeds are replayed in time slices to keep the
        job's state small; only live runs stream them in arrival order. Resuming ``replay_name``
        picks up new source batches, and returns None if they contain rows older than the
        current replay position.
        """
        self.numbered(*feeds)
        if not self._can_replay(feeds):
            return [
                self.stream(feed).select(time_col, *columns).dropna(subset=time_col)
                for feed in feeds
            ]
        bytes_per_slice = (
            _SLICE_BYTES_PER_CORE * self._spark.sparkContext.defaultParallelism
        )
        default_slices = max(
            math.ceil((self.total_bytes or 0) / bytes_per_slice), _MIN_SLICES
        )
        replay = self._replay_of(
            feeds,
            lambda df: df.select("batch_no", time_col, *columns).dropna(
                subset=time_col
            ),
            TimeOrder(
                unix_micros(time_col), self._options.time_slices or default_slices
            ),
            replay_name,
        )
        if replay.is_overtaken:
            return None
        return [df.drop("batch_no") for df in self._play(replay, feeds)]

    @property
    def total_bytes(self) -> int | None:
        """The total size of all feeds opened so far (streams and tables), or None if unknown."""
        sizes = [self.size(feed) for feed in self._opened.values()]
        return None if None in sizes or not sizes else sum(sizes)

    @property
    def batches(self) -> int:
        """The expected number of micro-batches for the pending input."""
        return max(1, self.replay.waiting) if self.replay else 1

    def _open(self, feed: Feed) -> Source:
        self._opened[feed.name] = feed
        return self.source(feed)

    def _can_replay(self, feeds: Sequence[Feed]) -> bool:
        sources = [self._open(feed) for feed in feeds]
        return all(source.is_recording for source in sources) and not self._options.live

    def _replay_of(
        self,
        feeds: Sequence[Feed],
        transform: Callable[[DataFrame], DataFrame],
        order: TimeOrder | None = None,
        name: str = "replay",
    ) -> Replay:
        """Union all feeds into a single replay to keep them synchronized."""
        tables = (
            transform(self.source(feed).table(self._spark, feed)).withColumn(
                "feed_no", lit(feed_no)
            )
            for feed_no, feed in enumerate(feeds)
        )
        folder = self._folder / name if self._folder else None
        return Replay(reduce(DataFrame.unionByName, tables), order, folder)

    def _play(self, replay: Replay, feeds: Sequence[Feed]) -> list[DataFrame]:
        self.replay = replay
        replay.stage()
        stream_df = replay.stream()
        return [
            stream_df.where(col("feed_no") == n).drop("feed_no")
            for n in range(len(feeds))
        ]

    def _record(self, feed: Feed) -> Source:
        name = f"recorded_{feed.name}"
        folder = (
            self._folder / name
            if self._folder
            else create_scratch_folder(self._spark, name)
        )
        sink = RecordingSink(feed, folder / "deliveries", folder / "numbers")
        raw_df = self.source(feed).arrivals(self._spark, feed)
        writer = sink.writer(raw_df)
        writer = writer.option("checkpointLocation", (folder / "checkpoint").path)
        if self._options.live:
            # The per-batch partition directories must exist when the job's stream starts.
            sink.write(
                create_empty_dataframe(self._spark, raw_df.schema), BEFORE_FIRST_BATCH
            )
            writer = every(writer, self._options.interval_seconds)
        else:
            writer = writer.trigger(availableNow=True)
        recorder = ManagedQuery(
            self._spark, f"{name}-{uuid.uuid4().hex[:8]}", writer, {}, {}
        )
        self.recorders.append(recorder)
        recorder.wait(Deadline(0 if self._options.live else None))
        return sink.source
