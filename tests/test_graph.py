"""Tests for band-player graph algorithms against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.support import assert_matches_sql, multiset, physical_plan, rows
from tidemill import storage
from tidemill.operators.graph import connected_groups
from tidemill.plans.band_joins import hometown_player_counts
from tidemill.plans.band_network import band_influence, band_scenes
from tidemill.sources.feeds import BAND_LINES, BANDS, GUITAR_PLAYERS, PLAYER_LINES


@pytest.fixture
def memberships(feeds) -> set[tuple[int, int]]:
    """Return ``(player, band)`` pairs skewed on both keys; write them with duplicates and nulls."""
    rng = Random(3)
    pairs = [(rng.randrange(150), rng.randrange(-20, 100)) for _ in range(120)]
    pairs += [(1000 + n, 5) for n in range(60)] + [(7, band) for band in range(60, 75)]
    records = [*pairs, *pairs[:30], (None, 1), (None, 2), (3, None), (4, None)]
    feeds.add(GUITAR_PLAYERS, [(player, None, None, band) for player, band in records])
    return set(pairs)


def reference_band_components(memberships, bands) -> set[frozenset[int]]:
    components = {frozenset([band]) for band in bands}
    for player in {player for player, _ in memberships}:
        player_bands = {band for member, band in memberships if member == player}
        connected = {component for component in components if component & player_bands}
        components = components - connected | {frozenset().union(*connected)}
    return components - {frozenset()}


def test_components_connect_only_through_known_bands(spark, feeds, memberships):
    known_bands = [band for band in range(-25, 105) if band % 9]
    feeds.add(
        BANDS,
        [(band, None, None, None) for band in [*known_bands, *known_bands[:9], None]],
    )
    components = reference_band_components(memberships, known_bands)
    expected = (
        (band, min(component), len(component))
        for component in components
        for band in component
    )
    assert rows(band_scenes(spark, feeds.path)) == multiset(*expected)


def test_contraction_connects_long_chains(spark):
    edges = [(n, n + step) for n in range(200) if n != 120 for step in (0, 1)]
    edges_df = spark.createDataFrame(edges, "player bigint, band bigint")
    labels = dict(connected_groups(edges_df, "band", "player").collect())
    assert labels == {band: 0 if band <= 120 else 121 for band in range(201)}


def test_influence_matches_ten_pagerank_iterations(spark, feeds, memberships):
    band_degrees = Counter(band for _, band in memberships)
    player_degrees = Counter(player for player, _ in memberships)
    scores = dict.fromkeys(band_degrees, 1 / len(band_degrees))
    for _ in range(10):
        player_scores, contributions = Counter(), Counter()
        for player, band in memberships:
            player_scores[player] += scores[band] / band_degrees[band]
        for player, band in memberships:
            contributions[band] += player_scores[player] / player_degrees[player]
        scores = {
            band: 0.15 / len(band_degrees) + 0.85 * contributions[band]
            for band in band_degrees
        }

    result = band_influence(spark, feeds.path).collect()
    assert sorted((row.band_id, row.player_count) for row in result) == sorted(
        band_degrees.items()
    )
    assert {row.band_id: row.influence for row in result} == pytest.approx(
        scores, rel=1e-9
    )


def test_influence_does_not_broadcast_memberships_or_scores(
    spark, feeds, memberships, monkeypatch
):
    plans, original_store = [], storage._store

    def capture_plan_and_store(df, folder):
        # Adaptive query execution only finalizes the join strategy at runtime.
        df.collect()
        plans.append(physical_plan(df))
        return original_store(df, folder)

    monkeypatch.setattr(storage, "_store", capture_plan_and_store)
    band_influence(spark, feeds.path, iterations=2)
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("most_towns", [2, 48])
def test_counts_players_once_per_town_for_bands_with_multiple_hometowns(
    spark, feeds, memberships, most_towns
):
    rng = Random(4)
    towns = [None, *map(str, range(60))]
    towns_by_band = {
        band: rng.sample(towns[:6], rng.randrange(3)) for band in range(-30, 100)
    }
    towns_by_band |= {
        5: towns[:most_towns],
        60: towns[-most_towns:],
        61: towns[:most_towns],
    }
    feeds.deliver(
        BAND_LINES,
        0,
        ({"id": b, "hometown": t} for b in towns_by_band for t in towns_by_band[b] * 2),
    )
    players = [*memberships, *memberships, (7, 5), (None, -30), (None, 5)]
    feeds.deliver(
        PLAYER_LINES, 0, ({"id": player, "band": band} for player, band in players)
    )
    counts_df = hometown_player_counts(spark, feeds.path)
    assert_matches_sql(counts_df, "hometown_player_counts", feeds.path)
