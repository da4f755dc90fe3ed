"""Jobs that maintain band tables and use them to enrich player streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tidemill.operators.history import build_version_history
from tidemill.operators.joins import lookup_join
from tidemill.operators.parsing import parse_json_objects
from tidemill.operators.ranking import first_per_key, latest_per_key, asc_nulls_last
from tidemill.operators.sales import sum_columns
from tidemill.schemas import BAND, PLAYER
from tidemill.session import cached
from tidemill.sinks.base import BEFORE_FIRST_BATCH
from tidemill.sinks.ledger import CommitLog
from tidemill.sinks.tables import BatchLog, UpsertTable
from tidemill.sources.feeds import BAND_LINES, BANDS, PLAYER_LINES
from tidemill.storage import materialize
from tidemill.streaming.job import Job
from tidemill.streaming.options import RUN_ONCE, RunOptions

_DETAIL_COLUMNS = ["band_name", "hometown", "formed_year"]
_MEMBERSHIP = PLAYER.only(["player_id", "band_id"])


def _parse_band_updates(lines: DataFrame) -> DataFrame:
    """Parse band lines, dropping rows with a null ``band_id``."""
    return parse_json_objects(lines, BAND).where(col("band_id").isNotNull())


def _deduplicate_bands(bands: DataFrame) -> DataFrame:
    """Keep the first row per non-null ``band_id``, ordered by the detail columns."""
    valid_bands = bands.where(col("band_id").isNotNull())
    return first_per_key(valid_bands, ["band_id"], asc_nulls_last(*_DETAIL_COLUMNS))


def band_table_upsert(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Seed a table with the static bands, then upsert the latest streamed record for each band.

    ``outcome`` indicates whether a band was ``kept``, ``updated`` or ``inserted``.
    """
    job = Job(spark, "band_table_upsert", data_dir, options)

    def merge_latest_records(df: DataFrame) -> DataFrame:
        # Seed rows have a null line_id, which sorts first, so streamed rows take precedence.
        merged = df.groupBy("band_id").agg(
            F.max(struct("line_id", *_DETAIL_COLUMNS)).alias("latest"),
            bool_or("was_loaded").alias("was_loaded"),
        )
        return merged.select("band_id", "latest.*", "was_loaded")

    columns = ["band_id", "line_id", *_DETAIL_COLUMNS]
    table = UpsertTable(job.folder / "bands", merge_latest_records)
    if BEFORE_FIRST_BATCH not in table.ledger:
        seed_bands = _deduplicate_bands(job.inputs.table(BANDS))
        seed_bands = seed_bands.withColumn("line_id", lit(None).cast("bigint"))
        table.write(
            seed_bands.select(*columns, lit(True).alias("was_loaded")),
            BEFORE_FIRST_BATCH,
        )
    updates = _parse_band_updates(job.inputs.numbered(BAND_LINES).stream(BAND_LINES))
    job.run(updates.select(*columns, lit(False).alias("was_loaded")), table)

    outcome = (
        when(col("line_id").isNull(), "kept")
        .when(col("was_loaded"), "updated")
        .otherwise("inserted")
    )
    return table.read().select("band_id", *_DETAIL_COLUMNS, outcome.alias("outcome"))


def _get_current_versions(history: DataFrame) -> DataFrame:
    """Return current versions as updates with an ``earlier_versions`` count and no ``line_id``."""
    return history.where(isnull("valid_to")).select(
        "band_id",
        col("valid_from").alias("received_at"),
        *_DETAIL_COLUMNS,
        (col("version_no") - 1).alias("earlier_versions"),
    )


def _build_numbered_versions(updates: DataFrame) -> DataFrame:
    """Build the version history, offsetting ``version_no`` by any ``earlier_versions`` per band."""
    versions = build_version_history(
        updates, "band_id", "received_at", "line_id", _DETAIL_COLUMNS
    )
    if "earlier_versions" not in updates.columns:
        return versions
    with_offsets = versions.join(
        updates.select("band_id", "earlier_versions").dropna(), "band_id", "left"
    )
    version_no = col("version_no") + zeroifnull("earlier_versions")
    return with_offsets.withColumn("version_no", version_no).drop("earlier_versions")


def band_change_history(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Maintain an SCD Type 2 history of streamed bands, with a validity period per version.

    In-order updates are merged with their band's current version. An out-of-order update can
    split an older version in two, so all updates are retained and used to rebuild the history
    of the affected bands only. An additional update never reduces the number of versions, so
    upserting by version number leaves no stale rows.
    """
    job = Job(spark, "band_change_history", data_dir, options)
    update_log = BatchLog(job.folder / "announcements")
    history = UpsertTable(
        job.folder / "history",
        lambda df: latest_per_key(df, ["band_id", "version_no"], ["merged_in"]),
    )
    high_water_marks = CommitLog(job.folder / "newest_lines")
    sort_key = array(unix_micros("received_at"), "line_id")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        update_log.write(batch, batch_id)
        updates = new_updates = update_log.read_batch(batch_id)
        min_key, max_key = new_updates.agg(F.min(sort_key), F.max(sort_key)).first()
        high_water_mark = (high_water_marks.latest(before=batch_id) or {}).get(
            "place", []
        )
        if min_key and high_water_mark:
            current = _get_current_versions(
                history.read_keys(new_updates.select("band_id"), batch_id)
            )
            if min_key < high_water_mark:
                late_bands = (
                    new_updates.where(sort_key < lit(high_water_mark))
                    .select("band_id")
                    .distinct()
                )
                prior_updates = update_log.read_before(batch_id)
                to_replay = lookup_join(prior_updates, late_bands, ["band_id"], "semi")
                updates = updates.union(to_replay)
                current = current.join(late_bands, "band_id", "anti")
            updates = updates.unionByName(current, allowMissingColumns=True)
        versions = _build_numbered_versions(updates)
        history.write(
            versions.withColumn("merged_in", lit(batch_id).cast("bigint")), batch_id
        )
        high_water_marks.save(batch_id, {"place": max(high_water_mark, max_key or [])})

    update_stream = _parse_band_updates(
        job.inputs.numbered(BAND_LINES).stream(BAND_LINES)
    )
    job.run(
        update_stream.select("band_id", "received_at", "line_id", *_DETAIL_COLUMNS),
        merge_batch,
    )
    return history.read().drop("merged_in")


def hometown_band_changelog(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Log the hometowns that gained or lost bands in each input batch, with their new counts.

    A band's latest line determines its hometown, and null hometowns form their own group. Band
    hometowns and town counts are persisted in tables, so a batch touches only the affected keys.
    """
    job = Job(spark, "hometown_band_changelog", data_dir, options)
    changelog = job.target(BatchLog)

    def get_latest_records(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["band_id"], ["line_id"])

    def sum_by_hometown(df: DataFrame) -> DataFrame:
        return df.groupBy("hometown").agg(*sum_columns(*df.drop("hometown").columns))

    bands = UpsertTable(job.folder / "bands", get_latest_records)
    counts = UpsertTable(job.folder / "counts", sum_by_hometown)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(get_latest_records(batch)) as updates:
            deltas = _compute_town_deltas(
                updates, bands.read_keys(updates.select("band_id"), batch_id)
            )
            with cached(sum_by_hometown(deltas)) as changes:
                previous_counts = counts.read_keys(changes.select("hometown"), batch_id)
                totals = sum_by_hometown(
                    changes.unionByName(previous_counts, allowMissingColumns=True)
                )
                changelog.write(
                    job.with_delivery(totals.dropna(subset="bands_added"), batch_id),
                    batch_id,
                )
                counts.write(changes.select("hometown", "band_count"), batch_id)
            bands.write(updates, batch_id)

    lines = job.inputs.deliveries(BAND_LINES, "line_id", "line")
    band_towns = parse_json_objects(lines, BAND.only(["band_id", "hometown"])).dropna(
        subset="band_id"
    )
    bands.create(band_towns.schema)
    counts.create(StructType.fromDDL("hometown string, band_count bigint"))
    job.run(band_towns, process_batch)
    return changelog.read()


def _compute_town_deltas(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return a +1 row for each hometown a band enters and a -1 row for each one it leaves."""
    previous = existing.select("band_id", struct("line_id", "hometown").alias("old"))
    is_newer = col("line_id") > col("old.line_id")
    has_moved = isnull("old") | is_newer & ~col("hometown").eqNullSafe(
        col("old.hometown")
    )
    deltas = when(isnull("old"), lit([1])).otherwise(lit([1, -1]))
    is_addition = col("band_count") == 1
    moved_bands = updates.join(previous, "band_id", "left").where(has_moved)
    return moved_bands.withColumn("band_count", explode(deltas)).select(
        when(is_addition, col("hometown"))
        .otherwise(col("old.hometown"))
        .alias("hometown"),
        is_addition.cast("int").alias("bands_added"),
        (~is_addition).cast("int").alias("bands_removed"),
        "band_count",
    )


def player_band_lookup(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Left join streamed players to the static band table and append them with a match status."""
    job = Job(spark, "player_band_lookup", data_dir, options)
    # Materialize once to avoid deduplicating the bands in every micro-batch.
    bands = materialize(_deduplicate_bands(job.inputs.table(BANDS)))
    status = (
        when(col("band_id").isNull(), "no_band")
        .when(col("is_known"), "matched")
        .otherwise("unknown_band")
    )
    players = parse_json_objects(
        job.inputs.numbered(PLAYER_LINES).stream(PLAYER_LINES), _MEMBERSHIP
    )
    return job.append(
        players.join(bands.withColumn("is_known", lit(True)), "band_id", "left").select(
            "line_id",
            "player_id",
            "band_id",
            "band_name",
            "hometown",
            status.alias("status"),
        )
    )


def player_band_refreshed_lookup(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Enrich streamed players from a lookup table kept up to date by the band stream.

    Each micro-batch first upserts its bands, then joins its players to the updated table.
    Players whose band is not yet in the table are dropped.
    """
    job = Job(spark, "player_band_refreshed_lookup", data_dir, options)
    output = job.target(BatchLog)
    bands = UpsertTable(
        job.folder / "bands", lambda df: latest_per_key(df, ["band_id"], ["line_id"])
    )

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            updates = batch.where("is_band").select(
                "band_id", "line_id", "band_name", "hometown"
            )
            bands.write(updates, batch_id)
            players = batch.where("not is_band").select(
                "line_id", "player_id", "band_id"
            )
            band_lookup = bands.read_keys(players.select("band_id"))
            enriched = lookup_join(players, band_lookup.drop("line_id"), ["band_id"])
            columns = [
                "line_id",
                "batch_no",
                "player_id",
                "band_id",
                "band_name",
                "hometown",
            ]
            output.write(
                job.with_delivery(enriched, batch_id).select(*columns), batch_id
            )

    feeds = [BAND_LINES, PLAYER_LINES]
    band_lines, player_lines = job.inputs.joint_deliveries(feeds, "line_id", "line")
    updates = _parse_band_updates(band_lines).withColumn("is_band", lit(True))
    memberships = parse_json_objects(player_lines, _MEMBERSHIP).withColumn(
        "is_band", lit(False)
    )
    job.run(updates.unionByName(memberships, allowMissingColumns=True), enrich_batch)
    return output.read()
