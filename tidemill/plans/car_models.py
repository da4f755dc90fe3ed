"""Models trained on car data: market segments, fuel economy, origin and horsepower."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, regexp_extract, when, zeroifnull

from tidemill.functions.numbers import finite
from tidemill.models.clusters import fit_clusters
from tidemill.models.linear import LinearModel, fit_classifier, fit_regression
from tidemill.models.online import OnlineLinearRegression
from tidemill.sinks.ledger import CommitLog
from tidemill.sources.feeds import CARS
from tidemill.streaming.inputs import Inputs
from tidemill.streaming.job import Job
from tidemill.streaming.options import RUN_ONCE, RunOptions

_REGRESSION_FEATURES = [
    "cylinders",
    "displacement",
    "horsepower",
    "weight_in_lbs",
    "acceleration",
]
_SEGMENT_FEATURES = [
    "miles_per_gallon",
    "displacement",
    "horsepower",
    "weight_in_lbs",
    "acceleration",
]


def _log_transform(*columns: str) -> list[Column]:
    """Log-transform features to make their multiplicative relationships linear."""
    return [log(finite(column)) for column in columns]


def _train_and_save(
    job: Job, train: Callable[[DataFrame], LinearModel]
) -> tuple[LinearModel, Column]:
    """Train and save a model on all but the latest input batch, unless it is already saved.

    Returns the model and an ``is_test`` column that flags the held-out rows.
    """
    cars = job.inputs.numbered(CARS).table(CARS)
    (latest_batch_no,) = cars.agg(zeroifnull(F.max("batch_no"))).first()
    model_log = CommitLog(job.folder / "models")
    if latest_batch_no not in model_log:
        model_log.save(
            latest_batch_no,
            train(cars.where(col("batch_no") < latest_batch_no)).to_json(),
        )
    return LinearModel.from_json(model_log[latest_batch_no]), (
        col("batch_no") >= latest_batch_no
    ).alias("is_test")


def car_segments(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RUN_ONCE,
    *,
    segments: int = 5,
) -> DataFrame:
    """Cluster cars with complete features into market segments, numbered by ascending MPG."""
    cars = Inputs(spark, data_dir, options).numbered(CARS).table(CARS)
    features = [col(column).cast("double") for column in _SEGMENT_FEATURES]
    is_complete = reduce(
        and_, (finite(column).isNotNull() for column in _SEGMENT_FEATURES)
    )
    model = fit_clusters(cars.where(is_complete), features, segments)
    segment = when(is_complete, model.predict_class(features).cast("int"))
    return cars.select(
        "car_id", is_complete.alias("is_complete"), segment.alias("segment")
    )


def car_mileage_model(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Train a fuel economy regression on earlier input batches and score the car stream."""
    job = Job(spark, "car_mileage_model", data_dir, options)
    year = regexp_extract("model_year", r"^((19|20)\d\d)\b", 1).try_cast("double")
    features = [*_log_transform(*_REGRESSION_FEATURES), year]
    model, is_test = _train_and_save(
        job,
        lambda train_df: fit_regression(train_df, features, finite("miles_per_gallon")),
    )
    predicted = model.predict_value(features).alias("predicted_mpg")
    cars = job.inputs.stream(CARS)
    return job.append(cars.select("car_id", is_test, "miles_per_gallon", predicted))


def car_origin_classifier(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Train a classifier on numeric features to impute or validate the origin of incoming cars."""
    job = Job(spark, "car_origin_classifier", data_dir, options)
    features = _log_transform("miles_per_gallon", *_REGRESSION_FEATURES)
    model, is_test = _train_and_save(
        job, lambda train_df: fit_classifier(train_df, features, col("origin"))
    )
    predicted = model.predict_class(features).alias("predicted_origin")
    cars = job.inputs.stream(CARS)
    return job.append(cars.select("car_id", is_test, "origin", predicted))


def car_horsepower_online(
    spark: SparkSession, data_dir: str, options: RunOptions = RUN_ONCE
) -> DataFrame:
    """Fit an online linear regression of horsepower on displacement.

    The model is evaluated on each input batch before training on it. Its state is seven numbers,
    saved after every input batch and restored on restart.
    """
    job = Job(spark, "car_horsepower_online", data_dir, options)
    model_log = CommitLog(job.folder / "models")

    def update_model(cars: DataFrame, batch_id: int) -> None:
        previous = OnlineLinearRegression(
            **(model_log.latest(before=batch_id) or {}).get("sums", {})
        )
        rmse, updated = previous.test_then_learn(
            cars, finite("displacement"), finite("horsepower")
        )
        if updated.count > previous.count:
            version = {
                "batch_no": job.delivery_of(batch_id),
                "cars_seen": updated.count,
                "slope": updated.slope,
                "intercept": updated.intercept,
                "test_rmse": rmse,
                "sums": asdict(updated),
            }
            model_log.save(batch_id, version)

    job.run(job.inputs.deliveries(CARS, "displacement", "horsepower"), update_model)
    return model_log.table(
        "batch_no int, cars_seen bigint, slope double, intercept double, test_rmse double"
    )
