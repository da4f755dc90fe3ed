"""Evaluate models on held-out data against naive baselines."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests.support import at, multiset, connect_duckdb, rows
from tidemill.models.linear import fit_classifier
from tidemill.plans.band_network import guitar_recommendations
from tidemill.plans.car_models import (
    car_horsepower_online,
    car_mileage_model,
    car_origin_classifier,
    car_segments,
)
from tidemill.plans.item_activity import item_demand_forecast
from tidemill.sources.feeds import CARS, GUITAR_PLAYERS, PURCHASES
from tidemill.sources.rows import InMemorySource
from tidemill.streaming.options import RunOptions


def make_car_row(car_id: int, batch_no: int, **fields) -> list:
    record = {"car_id": car_id, "batch_no": batch_no, **fields}
    return [record.get(name) for name in CARS.schema.names]


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.fixture
def data(recordings):
    return recordings / "sf0.01"


def test_mileage_model_halves_rmse_of_mean_baseline(spark, data):
    cars = car_mileage_model(spark, str(data)).toPandas()
    assert np.isfinite(cars.predicted_mpg).all()
    labeled = cars[np.isfinite(cars.miles_per_gallon)]
    test = labeled[labeled.is_test]
    train_mean = labeled[~labeled.is_test].miles_per_gallon.mean()
    rmse = root_mean_square(test.predicted_mpg - test.miles_per_gallon)
    assert rmse <= root_mean_square(train_mean - test.miles_per_gallon) / 2


def test_origin_classifier_halves_errors_of_majority_baseline(spark, data):
    cars = car_origin_classifier(spark, str(data)).toPandas()
    train_labels = cars[~cars.is_test].origin.dropna()
    assert cars.predicted_origin.isin(train_labels).all()
    test = cars[cars.is_test].dropna()
    error_count = (test.origin != test.predicted_origin).sum()
    assert error_count <= (test.origin != train_labels.mode()[0]).sum() / 2


@pytest.mark.parametrize(
    "job, label",
    [
        (car_mileage_model, {"miles_per_gallon": 999.0}),
        (car_origin_classifier, {"origin": "z"}),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(spark, job, label):
    train_rows = [
        make_car_row(
            n,
            0,
            weight_in_lbs=2000 + 90 * n,
            miles_per_gallon=40.0 - n,
            origin="ab"[n > 9],
        )
        for n in range(20)
    ]

    def get_predictions(**labels):
        source = InMemorySource(
            [
                *train_rows,
                make_car_row(20, 4, weight_in_lbs=2100, **labels),
                make_car_row(21, 4, **labels),
            ]
        )
        result_df = job(spark, "", RunOptions(sources={"cars": source}))
        return {row.car_id: row[-1] for row in result_df.collect()}

    assert get_predictions(**label) == pytest.approx(get_predictions())


def test_segments_have_low_inertia_and_assign_cars_to_nearest_centroid(spark, data):
    cars = pd.read_parquet(data / "cars.parquet").merge(
        car_segments(spark, str(data)).toPandas()
    )
    feature_cols = [
        "miles_per_gallon",
        "displacement",
        "horsepower",
        "weight_in_lbs",
        "acceleration",
    ]
    features = cars[feature_cols]
    assert (cars.is_complete == np.isfinite(features).all(axis=1)).all()
    assert (cars.is_complete == cars.segment.notna()).all()

    complete = features[cars.is_complete]
    segment = cars.segment[cars.is_complete]
    scaled = (complete - complete.mean()) / complete.std(ddof=0)
    centroids = scaled.groupby(segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = np.square(
        scaled.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segment).mean() >= 0.95
    inertia = squared_distances[np.arange(len(segment)), segment.astype(int)].sum()
    assert inertia <= 0.3 * np.square(scaled.to_numpy()).sum()


def test_online_regression_matches_cumulative_batch_fit_across_restart(
    spark, feeds, resumable
):
    batches = {
        2: [(100.0, 60), (100.0, 70)],
        3: [(200.0, 120), (350.5, 150)],
        8: [(90.0, 75), (1e4, 4000), (90.0, 75)],
    }
    invalid_points = [(None, 5), (float("nan"), 5), (float("inf"), 5), (80.0, None)]
    for batch_no in (2, 3, 5, 8):
        points = batches.get(batch_no, []) + invalid_points
        feeds.add(
            CARS,
            [
                make_car_row(0, batch_no, displacement=x, horsepower=y)
                for x, y in points
            ],
        )
        if batch_no in (3, 8):
            result_df = car_horsepower_online(spark, feeds.path, resumable)

    second_fit = np.polyfit(*zip(*batches[2], *batches[3]), 1)
    third_fit = np.polyfit(*zip(*batches[2], *batches[3], *batches[8]), 1)
    rmse = root_mean_square([np.polyval(second_fit, x) - y for x, y in batches[8]])
    expected = [
        (2, 2, None, None, None),
        (3, 4, *second_fit, None),
        (8, 7, *third_fit, rmse),
    ]
    assert sorted(map(tuple, result_df.collect())) == [
        pytest.approx(row) for row in expected
    ]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, recordings, size):
    forecast = item_demand_forecast(spark, str(recordings / size)).collect()
    daily = connect_duckdb(recordings / size).sql(
        "SELECT item, purchased_at::DATE, count(*) FROM purchases GROUP BY ALL"
    )
    sales = Counter(
        {(item, day.toordinal()): count for item, day, count in daily.fetchall() if day}
    )
    model_error = baseline_error = 0
    for item, day, actual, predicted in forecast:
        assert actual == sales[item, day.toordinal()] and 0 <= predicted < np.inf
        model_error += abs(predicted - actual)
        baseline_error += abs(sales[item, day.toordinal() - 7] - actual)
    assert model_error <= 0.95 * baseline_error


def test_forecast_covers_items_seen_before_cutoff_and_ignores_later_data(spark, feeds):
    def run_forecast():
        result_df = item_demand_forecast(spark, feeds.path, cutoff=date(2024, 3, 11))
        return rows(result_df.drop("actual_purchases"))

    history = [(at(days=-400), "old"), (None, "timeless"), (at(), None)]
    history += [(at(days=day), "daily") for day in range(7)]
    feeds.add(PURCHASES, [(None, time, item, None, 0) for time, item in history])
    before = run_forecast()
    week = [date(2024, 3, day) for day in range(11, 18)]
    assert {row[:2] for row in before} == {
        (item, day) for item in ("old", "daily") for day in week
    }
    for item, _, predicted in before:
        assert 0 < predicted == pytest.approx(float(item == "daily"), abs=0.002)

    feeds.add(
        PURCHASES, [(None, at(days=7), item, 1, 1) for item in ["daily", "new"] * 50]
    )
    assert run_forecast() == before


def test_classifier_handles_thousands_of_rare_labels(spark):
    label = expr("if(id < 6000, if(id < 3000, 'low', 'high'), id::string)")
    model = fit_classifier(spark.range(8000), [col("id").cast("double")], label)
    prediction = model.predict_class([col("id").cast("double")])
    predictions_df = spark.range(1000, 5000, 3500).select(prediction)
    assert rows(predictions_df) == multiset(("low",), ("high",))


def test_recommendations_double_hit_rate_of_popularity_baseline(spark, data):
    owned = connect_duckdb(data).sql(
        "SELECT player_id, list(DISTINCT guitar ORDER BY guitar) "
        "FROM (SELECT player_id, unnest(guitars) AS guitar FROM guitar_players) "
        "WHERE player_id + guitar IS NOT NULL GROUP BY player_id"
    )
    owned = dict(owned.fetchall())
    held_out = {
        player: ids[player % len(ids)] for player, ids in owned.items() if len(ids) >= 3
    }
    train = {player: set(ids) - {held_out.get(player)} for player, ids in owned.items()}
    owner_counts = Counter(guitar for ids in train.values() for guitar in ids)
    popularity_ranking = sorted(
        owner_counts, key=lambda guitar: (-owner_counts[guitar], guitar)
    )

    ranks = defaultdict(dict)
    recommendations_df = guitar_recommendations(spark, str(data))
    for player, rank, guitar, held_out_guitar in recommendations_df.collect():
        assert held_out_guitar == held_out.get(player)
        assert guitar in owner_counts and guitar not in train[player]
        ranks[player][guitar] = rank
    assert all(sorted(ranks[player].values()) == [1, 2, 3, 4, 5] for player in owned)

    hits = sum(guitar in ranks[player] for player, guitar in held_out.items())
    baseline_hits = sum(
        guitar
        in [other for other in popularity_ranking if other not in train[player]][:5]
        for player, guitar in held_out.items()
    )
    assert hits >= 2 * baseline_hits


def test_recommendations_are_limited_to_available_candidates(spark, feeds):
    owned = [
        (-1, [3, 1]),
        (-1, [2, None, 2]),
        (2, [1, 9]),
        (3, []),
        (4, None),
        (None, [8]),
    ]
    feeds.add(
        GUITAR_PLAYERS, [(player, None, guitars, None) for player, guitars in owned]
    )
    assert rows(guitar_recommendations(spark, feeds.path)) == multiset(
        (-1, 1, 9, 3), (2, 1, 2, None)
    )
