"""Aggregations, graph analytics and recommendations over band, player and guitar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    map_from_entries,
    pmod,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import LongType

from tidemill.functions.json import strict_cast
from tidemill.models.tastes import recommend
from tidemill.operators.graph import connected_groups, compute_group_pagerank
from tidemill.operators.joins import lookup_join
from tidemill.operators.parsing import parse_json_entries
from tidemill.operators.ranking import latest_per_key
from tidemill.session import JSON_SETTINGS, scoped_settings
from tidemill.sources.feeds import BANDS, GUITAR_LINES, GUITAR_PLAYERS
from tidemill.storage import materialize
from tidemill.streaming.inputs import Inputs
from tidemill.streaming.options import RUN_ONCE, RunOptions


def parse_guitar_catalogue(lines: DataFrame) -> DataFrame:
    """Parse schemaless JSON lines into ``(guitar_id, make)``, keeping the latest row per guitar."""
    fields = map_from_entries("entries")
    guitars = parse_json_entries(lines).select(
        "line_id",
        strict_cast(fields["id"], LongType()).alias("guitar_id"),
        fields["make"].cast("string").alias("make"),
    )
    valid_guitars = guitars.where(col("guitar_id").isNotNull())
    return latest_per_key(valid_guitars, ["guitar_id"], ["line_id"]).drop("line_id")


def _distinct_band_ids(bands: DataFrame) -> DataFrame:
    return bands.select("band_id").dropna().distinct()


def _select_memberships(players: DataFrame) -> DataFrame:
    return players.select("band_id", "player_id").dropna()


def band_guitar_makes(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Count distinct players and guitars per band and guitar make."""
    inputs = Inputs(spark, data_dir, options).numbered(GUITAR_LINES)
    # Materialize the catalogue so the planner knows its size before any shuffle.
    with scoped_settings(spark, JSON_SETTINGS):
        catalogue = materialize(parse_guitar_catalogue(inputs.table(GUITAR_LINES)))
    return (
        inputs.table(GUITAR_PLAYERS)
        .dropna(subset=["band_id", "player_id"])
        .select("band_id", "player_id", explode("guitars").alias("guitar_id"))
        .join(catalogue, "guitar_id")
        .groupBy("band_id", "make")
        .agg(
            count_distinct("player_id").alias("player_count"),
            count_distinct("guitar_id").alias("guitar_count"),
        )
        .join(_distinct_band_ids(inputs.table(BANDS)), "band_id", "semi")
    )


def band_scenes(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Group bands into scenes, the connected components of the shared-player graph."""
    inputs = Inputs(spark, data_dir, options)
    bands = _distinct_band_ids(inputs.table(BANDS))
    memberships = _select_memberships(inputs.table(GUITAR_PLAYERS))
    valid_memberships = lookup_join(memberships, bands, ["band_id"], "semi")
    components = connected_groups(valid_memberships, "band_id", "player_id")
    band_components = materialize(
        bands.join(components, "band_id", "left").select(
            "band_id", coalesce("component", "band_id").alias("component")
        )
    )
    scenes = band_components.groupBy("component").agg(
        F.min("band_id").alias("scene_id"), count("*").alias("scene_size")
    )
    return lookup_join(band_components, scenes, ["component"]).drop("component")


def band_influence(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each band's PageRank in the shared-player graph. Scores sum to 1."""
    players = Inputs(spark, data_dir, options).table(GUITAR_PLAYERS)
    memberships = _select_memberships(players).distinct()
    scores = compute_group_pagerank(
        memberships, "band_id", "player_id", iterations, damping
    )
    return scores.withColumnRenamed("members", "player_count")


def hold_out_one_guitar(players: DataFrame) -> DataFrame:
    """Hold out one guitar for each player who owns at least three.

    The holdout is chosen by player ID, so the split is deterministic. Guitar IDs are deduplicated
    across all of a player's rows. Returns ``(player_id, visible, hidden_guitar)``.
    """
    player_guitars = (
        players.select("player_id", explode("guitars").alias("guitar_id"))
        .dropna()
        .groupBy("player_id")
        .agg(sort_array(collect_set("guitar_id")).alias("owned"))
    )
    guitar_count = size("owned")
    holdout_col = col("hidden_guitar")
    holdout_expr = when(
        guitar_count >= 3, get("owned", pmod("player_id", guitar_count).cast("int"))
    )
    return player_guitars.withColumn("hidden_guitar", holdout_expr).select(
        "player_id",
        array_except("owned", array(holdout_col)).alias("visible"),
        holdout_col,
    )


def guitar_recommendations(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    top_n: int = 5,
) -> DataFrame:
    """Recommend ``top_n`` guitars to each player, based on what similar players own.

    ``hidden_guitar`` is a guitar the player owns that was held out from the model. Its hit rate
    among the recommendations measures model quality.
    """
    players = Inputs(spark, data_dir, options).table(GUITAR_PLAYERS)
    return recommend(
        materialize(hold_out_one_guitar(players)), "visible", top_n
    ).select("player_id", "pick_no", col("pick").alias("guitar_id"), "hidden_guitar")
