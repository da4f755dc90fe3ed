"""Job execution: working directory, output sink and streaming query lifecycle."""

from __future__ import annotations

import uuid
import warnings
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemill.session import JSON_SETTINGS, cached
from tidemill.sinks.base import (
    BEFORE_FIRST_BATCH,
    BatchHandler,
    BatchSink,
    Sink,
    for_each_batch,
)
from tidemill.sinks.folders import ParquetAppendSink
from tidemill.sinks.ledger import CommitLog
from tidemill.sinks.tables import BatchLog, SnapshotTable
from tidemill.sources.feeds import Feed
from tidemill.sources.rows import create_empty_dataframe
from tidemill.storage import PARQUET_SETTINGS, Location, create_scratch_folder
from tidemill.streaming.feeding import FixedIntervalPacing, ReplayPacing, LockstepPacing
from tidemill.streaming.inputs import Inputs
from tidemill.streaming.options import RUN_ONCE, RunOptions
from tidemill.streaming.query import Deadline, ManagedQuery, every
from tidemill.streaming.settings import (
    TRACK_STATE_ROWS_SETTINGS,
    LateDataPolicy,
    StateLayout,
)

MAIN_QUERY = "main"
OUTPUT = "output"
LOCKSTEP_PACING = LockstepPacing()


class IncompleteRun(UserWarning):
    """A run reached its time limit before the end of its input, so its result is partial."""


class Job:
    """Connects a job's transformations to its input feeds and output sink.

    Open the :attr:`inputs`, transform them, and finish with :meth:`append`, :meth:`publish` or
    :meth:`run`. Each of these starts the query and waits for it. Checkpoints and results are
    stored in :attr:`folder`, which is not shared with other jobs.

    Args:
        compact_state: Whether the query keeps at most one state row per window or topic partition.
        settings: Spark settings required by the job's queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        options: RunOptions = RUN_ONCE,
        compact_state: bool = False,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.options = options
        self.deadline = Deadline(options.time_limit_seconds)
        if options.work_dir:
            self.folder = Location(spark, options.work_dir) / name
            self.inputs = Inputs(spark, data_dir, options, self.folder)
        else:
            self.folder = create_scratch_folder(spark, name)
            self.inputs = Inputs(spark, data_dir, options)
        self._compact_state = compact_state
        self._settings = {
            **(TRACK_STATE_ROWS_SETTINGS if options.live else {}),
            **(settings or {}),
        }
        self._end_marker: Location | None = None
        self._uses_target = False
        self._queries: list[ManagedQuery] = []
        self._run_id = uuid.uuid4().hex[:8]

    # Micro-batches and state

    def in_time_order(
        self, time_col: str, feeds: Sequence[Feed], *columns: str
    ) -> list[DataFrame]:
        """Replay the feeds' ``columns`` together in ``time_col`` order, so that no row is late.

        If a new source batch has rows older than a previous run's replay position, their matching
        state may already have been evicted. The job then reprocesses all input in a new
        :attr:`folder`, so call this method first.
        """
        root = self.folder
        attempt_log = CommitLog(self.folder / "attempts")
        while True:
            name = f"attempt{attempt_log.next_id}"
            self.folder = root / name if attempt_log.batch_ids else root
            if streams := self.inputs.in_time_order(
                time_col, feeds, columns, f"{name}/replay"
            ):
                return streams
            if self.options.target:
                raise ValueError(
                    f"{self.name} got rows from before those its target already has"
                )
            attempt_log.save(attempt_log.next_id, {})

    def end_of_input(self) -> DataFrame:
        """Return a stream that emits one marker row once all input is read and none can follow."""
        folder = (self.folder / "end_of_input").make_folder()
        if self.options.is_one_off or (self.options.last_run and not self.options.live):
            self._end_marker = folder / "end"
        elif folder.has_children():
            raise ValueError(
                f"{self.name} has had its last run in {self.options.work_dir}"
            )
        return self.spark.readStream.text(folder.path)

    def delivery_of(self, batch_id: int) -> int | None:
        """Return the source ``batch_no`` for a micro-batch of :meth:`Inputs.deliveries`."""
        return (
            self.inputs.replay.delivery_of(batch_id) if self.inputs.replay else batch_id
        )

    def with_delivery(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Prepend a ``batch_no`` column containing the result of :meth:`delivery_of`."""
        return batch_df.select(
            lit(self.delivery_of(batch_id)).cast("int").alias("batch_no"), "*"
        )

    @cached_property
    def state_layout(self) -> StateLayout:
        """The state layout, sized to the input only in one-off runs since it cannot change later."""
        input_bytes = self.inputs.total_bytes
        num_batches = self.inputs.batches
        if self.options.is_one_off and input_bytes is not None:
            layout = StateLayout.for_input(
                self.spark, input_bytes, num_batches, self._compact_state
            )
        else:
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            layout = StateLayout(num_partitions, on_heap=self._compact_state)
        return StateLayout(
            self.options.state_partitions or layout.partitions,
            self.options.state_on_heap or layout.on_heap,
        )

    # Outputs

    def target(
        self, default_factory: Callable[[Location], Sink], name: str = OUTPUT
    ) -> Sink:
        """Return the configured target sink, or create a default one in the job's directory."""
        self._uses_target = True
        return self.options.target or default_factory(self.folder / name)

    def append(
        self,
        stream_df: DataFrame,
        late_rule: LateDataPolicy | None = None,
        feeding: ReplayPacing = LOCKSTEP_PACING,
        name: str = OUTPUT,
    ) -> DataFrame:
        """Append each row of a stream to the output ``name`` exactly once and return the output."""
        sink = self.target(ParquetAppendSink, name)
        self.run(stream_df, sink, "append", late_rule, feeding)
        return sink.read()

    def append_batches(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame, int], DataFrame],
        output_mode: str = "append",
        late_rule: LateDataPolicy | None = None,
        feeding: ReplayPacing = LOCKSTEP_PACING,
    ) -> DataFrame:
        """Append ``transform(batch_df, batch_id)`` once per micro-batch and return the output."""
        sink = self.target(BatchLog)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            sink.write(transform(batch_df, batch_id), batch_id)

        self.run(stream_df, write_batch, output_mode, late_rule, feeding)
        return sink.read()

    def publish(
        self,
        aggregated_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        order: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Publish a full snapshot after each micro-batch and return the latest one.

        ``transform`` receives the complete aggregate as a static DataFrame, so it can rank, join
        and re-aggregate, which a stream cannot. Rows are sorted by ``order`` only once: on write
        for a caller-provided target, or on read for the job's own table.
        """
        sink = self.target(lambda folder: SnapshotTable(folder, order))

        def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
            if not (order and self.options.target):
                sink.write(transform(batch_df), batch_id)
                return
            # Sorting samples its input first, so cache the result to avoid computing it twice.
            with cached(transform(batch_df)) as result_df:
                sink.write(result_df.orderBy(*order), batch_id)

        self.run(aggregated_df, write_snapshot, "complete")
        return sink.read()

    # Execution

    def run(
        self,
        stream_df: DataFrame,
        sink: Sink | BatchHandler,
        output_mode: str = "append",
        late_rule: LateDataPolicy | None = None,
        feeding: ReplayPacing = LOCKSTEP_PACING,
    ) -> None:
        """Start the query and wait until the input ends or the time limit is reached."""
        replay = self.inputs.replay
        by_clock = isinstance(feeding, FixedIntervalPacing) and replay is not None
        with self:
            query = self.query(stream_df, sink, output_mode, late_rule, by_clock)
            if replay is None:
                is_finished = self._read_in_place(query)
            elif is_finished := feeding.play(replay, self.deadline, query):
                # Without no-data micro-batches, windows closed by the last batch remain in state.
                needs_flush = late_rule and not late_rule.has_idle_batches(not by_clock)
                if needs_flush and output_mode == "append":
                    replay.release_nothing()
                    query.drain()
                if self._mark_end_of_input():
                    query.drain()
        if not (is_finished or self.options.live):
            warnings.warn(
                f"{self.name} reached its time limit with input left", IncompleteRun, 2
            )

        batch_handler = sink.write if isinstance(sink, BatchSink) else sink
        if callable(batch_handler) and not self.has_had_input:
            # Write an empty batch to initialize the output schemas.
            batch_handler(
                create_empty_dataframe(self.spark, stream_df.schema), BEFORE_FIRST_BATCH
            )

    def query(
        self,
        stream_df: DataFrame,
        sink: Sink | BatchHandler,
        output_mode: str = "append",
        late_rule: LateDataPolicy | None = None,
        by_clock: bool = False,
        label: str = MAIN_QUERY,
    ) -> ManagedQuery:
        """Build an unstarted query, for jobs that run several queries or pace their own input."""
        if self.options.target and not self._uses_target:
            raise ValueError(
                f"{self.name} keeps its own tables and takes no other target"
            )
        self._refuse_other_reading()
        by_clock = by_clock or self.options.live
        in_lockstep = self.inputs.replay is not None and not by_clock

        checkpoint_dir = self.checkpoint(label)
        writer = (
            sink.writer(stream_df)
            if isinstance(sink, Sink)
            else for_each_batch(stream_df, sink)
        )
        writer = writer.outputMode(output_mode).option(
            "checkpointLocation", checkpoint_dir.path
        )
        if by_clock:
            writer = every(writer, self.options.interval_seconds)
        elif not in_lockstep:
            writer = writer.trigger(availableNow=True)

        layout = self.state_layout
        settings = self._settings | {
            "spark.sql.shuffle.partitions": str(layout.partitions)
        }
        settings |= late_rule.settings(in_lockstep) if late_rule else {}
        defaults = (
            PARQUET_SETTINGS | JSON_SETTINGS | layout.store_settings(checkpoint_dir)
        )
        self._queries.append(
            ManagedQuery(self.spark, self.query_name(label), writer, settings, defaults)
        )
        return self._queries[-1]

    def query_name(self, label: str = MAIN_QUERY) -> str:
        """Return the query name used in progress reports, unique per run within a session."""
        return f"{self.name}-{label}-{self._run_id}"

    def checkpoint(self, label: str = MAIN_QUERY) -> Location:
        """Return the checkpoint location for a query's progress and state."""
        return self.folder / "checkpoints" / label

    @property
    def has_had_input(self) -> bool:
        """Whether this run or a previous one has committed a micro-batch."""
        return (self.checkpoint() / "commits").has_children()

    @property
    def has_unfinished_batch(self) -> bool:
        """Whether a previous run left an uncommitted micro-batch, which is retried on restart."""
        last_batch_id = max(
            map(int, (self.checkpoint() / "offsets").children()), default=None
        )
        return (
            last_batch_id is not None
            and not (self.checkpoint() / "commits" / str(last_batch_id)).exists()
        )

    def __enter__(self) -> Job:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        """Stop the queries and delete copies of the input that later runs will not need."""
        for query in self._queries:
            query.stop()
        if self.inputs.replay is not None:
            self.inputs.replay.close(exc_type is None and not self.deadline.has_passed)
        with ExitStack() as stack:
            for recorder in self.inputs.recorders:
                stack.callback(recorder.stop)
                stack.callback(recorder.raise_failure)

    def _refuse_other_reading(self) -> None:
        """Reject switching between replayed and direct input in the same working directory.

        Checkpoints track files by name, so rows in a replay and its recording would count twice.
        """
        if self.options.work_dir:
            read_mode = {"is_replayed": self.inputs.replay is not None}
            read_mode_log = CommitLog(self.folder / "reading")
            read_mode_log.save(0, read_mode)
            if read_mode_log[0] != read_mode:
                raise ValueError(
                    f"{self.name} cannot switch between a replay and a live or unrecorded feed "
                    f"in {self.options.work_dir}"
                )

    def _read_in_place(self, query: ManagedQuery) -> bool:
        """Wait for all input and any end marker to be processed. Return False on timeout."""
        is_finished = query.wait(self.deadline)
        if is_finished and self._mark_end_of_input():
            query.stop()
            return query.wait(self.deadline)
        return is_finished

    def _mark_end_of_input(self) -> bool:
        """Write the :meth:`end_of_input` marker if needed, and return whether it was written."""
        needs_marker = self._end_marker is not None and not self._end_marker.exists()
        if needs_marker:
            self._end_marker.write_text("end\n")
        return needs_marker
