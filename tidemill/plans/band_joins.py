"""Batch and streaming joins between bands and their guitar players.

Inputs are not deduplicated: a band that occurs twice is joined twice to each of its players.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from tidemill.functions.time import HOUR, MINUTE, to_micros, millis_between
from tidemill.operators.graph import count_members_per_tag
from tidemill.operators.inference import infer_schema, to_storable_record_type
from tidemill.operators.joins import (
    join_as_of,
    join_streams_within,
    lookup_join,
    resolve_unmatched_rows,
    with_watermark_sentinel,
)
from tidemill.operators.parsing import parse_json_objects
from tidemill.operators.skew import HotKeys, find_hot_keys, sample_for_hot_keys
from tidemill.schemas import BAND, PLAYER, Field, RecordType
from tidemill.session import cached
from tidemill.sinks.ledger import CommitLog
from tidemill.sinks.tables import BatchLog, SnapshotTable
from tidemill.sources.feeds import BAND_LINES, BANDS, GUITAR_PLAYERS, PLAYER_LINES, Feed
from tidemill.sources.files import LineFileSource
from tidemill.storage import materialize
from tidemill.streaming.feeding import LockstepPacing
from tidemill.streaming.inputs import Inputs
from tidemill.streaming.job import Job
from tidemill.streaming.options import RUN_ONCE, RunOptions
from tidemill.streaming.salting import SaltedStreamJoin
from tidemill.streaming.settings import LateDataPolicy

PAIR_COLUMNS = [*BAND.columns, "player_id", "player_name", "guitars"]

_ARRIVAL_TIME_COLUMNS = ("band_received_at", "player_received_at")
_FEEDS = (BAND_LINES, PLAYER_LINES)


def _parse_band_lines(lines: DataFrame, *columns: str) -> DataFrame:
    return _side(lines, "band", BAND.only(["band_id", *columns]))


def _parse_player_lines(lines: DataFrame, *columns: str) -> DataFrame:
    return _side(lines, "player", PLAYER.only(["band_id", *columns]))


def _side(lines: DataFrame, side: str, record_type: RecordType) -> DataFrame:
    """Parse one side of a join and prefix its metadata columns, e.g. ``band_line_id``."""
    prefixed_names = {
        name: f"{side}_{name}" for name in lines.columns if name != "line"
    }
    return parse_json_objects(lines.withColumnsRenamed(prefixed_names), record_type)


def _find_hot_bands(
    job: Job, record_types: Sequence[RecordType] = (BAND, PLAYER)
) -> HotKeys:
    """Sample the pending input for skewed band IDs that would overload a state partition.

    Hot keys affect partitioning only, never the join result. Feeds of unknown size are not
    profiled; specify their hot keys in the options.
    """

    def profile_feed(feed: Feed, record_type: RecordType) -> dict:
        partitions = job.state_layout.partitions
        if partitions == 1 or job.inputs.size(feed) is None:
            return {}
        sample = sample_for_hot_keys(job.inputs.table(feed).select("line"), partitions)
        return find_hot_keys(
            parse_json_objects(sample, record_type.only(["band_id"])),
            "band_id",
            partitions,
        )

    return HotKeys(*map(profile_feed, _FEEDS, record_types))


def _join_unbounded(job: Job, bands: DataFrame, players: DataFrame) -> DataFrame:
    return SaltedStreamJoin(job, "band_id").join(bands, players, _find_hot_bands(job))


def _join_time_bounded(
    job: Job,
    bands: DataFrame,
    players: DataFrame,
    within: timedelta,
    how: str = "inner",
) -> DataFrame:
    hot_keys = SaltedStreamJoin(job, "band_id").by_period(_find_hot_bands(job))
    return join_streams_within(
        bands, players, "band_id", _ARRIVAL_TIME_COLUMNS, within, hot_keys, how=how
    )


def band_static_join(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Join the static band and guitar player tables on ``band_id``."""
    inputs = Inputs(spark, data_dir, options)
    return (
        inputs.table(BANDS)
        .join(inputs.table(GUITAR_PLAYERS), "band_id")
        .select(*PAIR_COLUMNS)
    )


def band_stream_static_join(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Join the band JSON stream to the static player table and append the matches.

    The lines are parsed using the column types of the static band table.
    """
    job = Job(spark, "band_stream_static_join", data_dir, options)
    band_record_type = BAND.typed_like(job.inputs.table(BANDS).schema)
    bands = parse_json_objects(job.inputs.stream(BAND_LINES), band_record_type)
    return job.append(
        bands.join(job.inputs.table(GUITAR_PLAYERS), "band_id").select(*PAIR_COLUMNS)
    )


def band_stream_stream_join(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Join the band and player streams with no time bound and append the matches."""
    job = Job(spark, "band_stream_stream_join", data_dir, options)
    bands = _parse_band_lines(
        job.inputs.stream(BAND_LINES), "band_name", "hometown", "formed_year"
    )
    players = _parse_player_lines(
        job.inputs.stream(PLAYER_LINES), "player_id", "player_name", "guitars"
    )
    return job.append(_join_unbounded(job, bands, players).select(*PAIR_COLUMNS))


def band_join_inferred_schemas(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    band_samples: str | None = None,
    player_samples: str | None = None,
) -> DataFrame:
    """Join the band and player streams using inferred schemas, keeping every field of both.

    Schemas are inferred from the JSON files in the sample directories if given, otherwise from the
    full feeds on the first run. Output columns are named ``band_<n>_<field>`` and
    ``player_<n>_<field>``. Join keys are compared as strings, so 7 matches "7". Returns each
    match's join key, plus the line ID, name and non-null field names of each side.
    """
    job = Job(spark, "band_join_inferred_schemas", data_dir, options)
    job.inputs.numbered(*_FEEDS)
    bands = _InferredJoinSide(
        "band", "id", _load_or_infer_schema(job, BAND_LINES, band_samples)
    )
    players = _InferredJoinSide(
        "player", "band", _load_or_infer_schema(job, PLAYER_LINES, player_samples)
    )
    joined = SaltedStreamJoin(job, "band_key").join(
        bands.parse(job.inputs.stream(BAND_LINES)),
        players.parse(job.inputs.stream(PLAYER_LINES)),
        _find_hot_bands(job, [bands.key_record, players.key_record]),
    )
    summary_columns = [
        bands.name(),
        players.name(),
        bands.filled_fields(),
        players.filled_fields(),
    ]
    return job.append(joined).select(
        "band_line_id", "player_line_id", "band_key", *summary_columns
    )


class _InferredJoinSide:
    """One side of a join, parsed with an inferred ``schema`` and joined on the field ``key``."""

    def __init__(self, side: str, key: str, schema: StructType) -> None:
        self.key_record = RecordType(Field(key, "band_id", StringType()))
        self._side = side
        self._key = key
        self._record = to_storable_record_type(schema, side, [key, "name"])
        self._values = {field.name: col(field.column) for field in self._record.fields}

    def parse(self, lines: DataFrame) -> DataFrame:
        parsed = _side(lines.select("line_id", "line"), self._side, self._record)
        return parsed.withColumn("band_key", self._text(self._key))

    def name(self) -> Column:
        return self._text("name").alias(f"{self._side}_name")

    def filled_fields(self) -> Column:
        names = array(
            *(when(value.isNotNull(), name) for name, value in self._values.items())
        )
        return array_compact(names.cast("array<string>")).alias(f"{self._side}_fields")

    def _text(self, field: str) -> Column:
        return lit(self._values.get(field)).cast("string")


def _load_or_infer_schema(job: Job, feed: Feed, sample_dir: str | None) -> StructType:
    """Infer the schema until the job first processes input, then reuse the saved version.

    The schema of checkpointed state cannot change.
    """
    schema_log = CommitLog(job.folder / f"{feed.name}_schema")
    if not (job.has_had_input or job.has_unfinished_batch):
        lines = (
            LineFileSource(sample_dir).table(job.spark, feed)
            if sample_dir
            else job.inputs.table(feed)
        )
        schema_log.save(schema_log.next_id, infer_schema(lines).jsonValue())
    return StructType.fromJson(schema_log.latest())


def band_join_restart(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE, *, runs: int = 2
) -> DataFrame:
    """Join the band and player streams across restarts, recording each match's input batch.

    The query stops between ``runs``; buffered rows are restored from the checkpoint.
    """
    job = Job(spark, "band_join_restart", data_dir, options)
    band_lines, player_lines = job.inputs.joint_deliveries(
        _FEEDS, "line_id", "batch_no", "line"
    )
    bands = _parse_band_lines(band_lines)
    players = _parse_player_lines(player_lines, "player_id")
    joined = _join_unbounded(job, bands, players).select(
        "band_line_id",
        "player_line_id",
        "band_id",
        "player_id",
        greatest("band_batch_no", "player_batch_no").alias("matched_batch_no"),
    )
    return job.append(joined, feeding=LockstepPacing(runs))


def band_join_time_bounded(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    within: timedelta = HOUR,
) -> DataFrame:
    """Join bands and players that arrive at most ``within`` apart, using bounded state."""
    job = Job(spark, "band_join_time_bounded", data_dir, options)
    band_lines, player_lines = job.in_time_order(
        "received_at", _FEEDS, "line_id", "line"
    )
    bands = _parse_band_lines(band_lines, "band_name")
    players = _parse_player_lines(player_lines, "player_id", "player_name")
    joined = _join_time_bounded(job, bands, players, within)
    return job.append(
        joined.select(
            "band_line_id",
            "player_line_id",
            "band_id",
            "band_name",
            "player_id",
            "player_name",
            millis_between(*_ARRIVAL_TIME_COLUMNS).alias("gap_ms"),
        )
    )


def band_join_outer_timeout(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    within: timedelta = HOUR,
) -> DataFrame:
    """Run a time-bounded full outer join of the band and player streams.

    An unmatched row is emitted once ``within`` has elapsed. A one-off run, or one marked as the
    ``last_run``, treats the end of its input as final and flushes all buffered unmatched rows.
    """
    job = Job(spark, "band_join_outer_timeout", data_dir, options)
    band_lines, player_lines = job.in_time_order(
        "received_at", _FEEDS, "line_id", "line"
    )
    end_of_input = job.end_of_input()
    bands = with_watermark_sentinel(
        _parse_band_lines(band_lines), "band_received_at", end_of_input
    )
    players = with_watermark_sentinel(
        _parse_player_lines(player_lines), "player_received_at", end_of_input
    )
    joined = _join_time_bounded(job, bands, players, within, "full")
    status = (
        when(col("player_line_id").isNull(), "band_only")
        .when(col("band_line_id").isNull(), "player_only")
        .otherwise("matched")
    )
    output = job.target(BatchLog)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            resolved = resolve_unmatched_rows(batch, "band_id", _ARRIVAL_TIME_COLUMNS)
            columns = [
                "band_line_id",
                "player_line_id",
                "band_id",
                status.alias("status"),
            ]
            output.write(resolved.select(*columns), batch_id)

    job.run(joined, write_batch, late_rule=LateDataPolicy.STRICT_CHAINED)
    return output.read()


def _aggregate_town_counts(band_towns: DataFrame, memberships: DataFrame) -> DataFrame:
    """Aggregate hometown totals from line counts per (band, hometown) and (band, player)."""
    player_line_counts = memberships.groupBy("band_id").agg(
        F.sum("count").alias("player_lines")
    )
    match_counts = lookup_join(band_towns, player_line_counts, ["band_id"]).select(
        "hometown", (col("count") * col("player_lines")).alias("matches")
    )
    valid_memberships = memberships.dropna(subset="player_id")
    player_counts = count_members_per_tag(
        band_towns, valid_memberships, "band_id", "hometown", "player_id"
    )
    return (
        match_counts.unionByName(player_counts, allowMissingColumns=True)
        .groupBy("hometown")
        .agg(
            F.sum("matches").alias("match_count"),
            count("matches").alias("band_count"),
            zeroifnull(F.sum("members")).alias("player_count"),
        )
    )


def hometown_player_counts(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Publish running counts of band-player matches, bands and players per hometown.

    The state holds line counts for each side. Multiplying them gives the number of matches
    without materializing the joined rows, so duplicate lines add no state or join work.
    """
    job = Job(spark, "hometown_player_counts", data_dir, options)
    bands = _parse_band_lines(job.inputs.stream(BAND_LINES), "hometown")
    players = _parse_player_lines(job.inputs.stream(PLAYER_LINES), "player_id")
    line_counts = (
        bands.withColumn("is_band", lit(True))
        .unionByName(
            players.withColumn("is_band", lit(False)), allowMissingColumns=True
        )
        .where(col("band_id").isNotNull())
        .groupBy("is_band", "band_id", "hometown", "player_id")
        .count()
    )
    output = job.target(SnapshotTable)

    def write_snapshot(state: DataFrame, batch_id: int) -> None:
        with cached(state):
            band_towns = state.where("is_band")
            memberships = state.where("not is_band")
            output.write(_aggregate_town_counts(band_towns, memberships), batch_id)

    job.run(line_counts, write_snapshot, "complete")
    return output.read()


def player_band_as_of(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Join each player line to the latest record of its band as of the line's arrival time."""
    inputs = Inputs(spark, data_dir, options).numbered(*_FEEDS)
    membership_type = PLAYER.only(["player_id", "band_id"])
    players = parse_json_objects(inputs.table(PLAYER_LINES), membership_type).select(
        col("line_id").alias("player_line_id"), "player_id", "band_id", "received_at"
    )
    bands = parse_json_objects(inputs.table(BAND_LINES), BAND).select(
        "band_id",
        "received_at",
        col("line_id").alias("band_line_id"),
        "band_name",
        "hometown",
    )
    # Materialize the inputs: the join reads them twice, and parsing is their most expensive step.
    joined = join_as_of(
        materialize(players),
        materialize(bands),
        "band_id",
        "received_at",
        "band_line_id",
    )
    return joined.drop("received_at")


def band_join_wait_tradeoff(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    bound_minutes: Sequence[int] = (1, 10, 60, 360, 1440),
) -> DataFrame:
    """Compare stream join time bounds by counting the recorded player lines each would match.

    A line is missed if its band occurs in the feed, but never within the bound. Only the nearest
    band lines before and after it matter, so the full join is never computed.
    """
    inputs = Inputs(spark, data_dir, options).numbered(*_FEEDS)
    bands, players = (
        materialize(
            parse_json_objects(
                inputs.table(feed), record_type.only(["band_id"])
            ).dropna()
        )
        for feed, record_type in [(BAND_LINES, BAND), (PLAYER_LINES, PLAYER)]
    )
    band_arrivals = bands.select(
        "band_id", "received_at", col("received_at").alias("announced_at")
    )
    backward_matches, forward_matches = (
        join_as_of(
            players, band_arrivals, "band_id", "received_at", "announced_at", forward
        )
        for forward in (False, True)
    )
    gap_micros = F.abs(unix_micros("announced_at") - unix_micros("received_at"))
    min_gaps = (
        backward_matches.union(forward_matches)
        .groupBy("line_id")
        .agg(F.min(gap_micros).alias("wait"))
    )

    def count_outcomes(minutes: int) -> Column:
        is_within_bound = col("wait") <= to_micros(minutes * MINUTE)
        return struct(
            lit(minutes).alias("bound_minutes"),
            count_if(is_within_bound).alias("matched_lines"),
            count_if(~is_within_bound).alias("missed_lines"),
            count_if(isnull("wait")).alias("bandless_lines"),
        )

    outcomes = array(*map(count_outcomes, bound_minutes)).alias("outcomes")
    return min_gaps.agg(outcomes).select(inline("outcomes"))
