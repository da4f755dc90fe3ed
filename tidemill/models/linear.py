"""Linear regression and classification, fitted with MLlib and stored as plain coefficients."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    desc,
    lit,
    pmod,
    struct,
)

from tidemill.models.scaling import FeatureScaler

# A small L2 penalty keeps the fit stable when features are nearly collinear.
_REGULARIZATION = 1e-4

# Labels that occur in less than this fraction of rows are merged into one class.
_RARE_LABEL_FRACTION = 0.001


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one ``weights`` vector for regression, or one per class for a classifier.

    A model fitted on empty data has no weights and predicts null.
    """

    scaling: FeatureScaler
    weights: list[list[float]] = field(default_factory=list)
    intercepts: list[float] = field(default_factory=list)
    classes: list[str] | list[int] = field(default_factory=list)

    def predict_value(self, features: Sequence[Column]) -> Column:
        return self._scores(features)[0] if self.weights else lit(None).cast("double")

    def predict_class(self, features: Sequence[Column]) -> Column:
        if not self.weights:
            return lit(None).cast("string")
        candidates = (
            struct(score.alias("score"), lit(name).alias("name"))
            for score, name in zip(self._scores(features), self.classes)
        )
        return array_max(array(*candidates))["name"]

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> LinearModel:
        return cls(**{**data, "scaling": FeatureScaler(**data["scaling"])})

    def _scores(self, features: Sequence[Column]) -> list[Column]:
        scaled = self.scaling.apply(features)
        return [
            sum(
                (value * weight for value, weight in zip(scaled, weight_vector)),
                lit(intercept),
            )
            for weight_vector, intercept in zip(self.weights, self.intercepts)
        ]


def fit_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> LinearModel:
    """Fit least squares on rows with a non-null ``label``, using single-pass normal equations."""
    labelled = df.where(label.isNotNull())
    scaler = FeatureScaler.fit(labelled, features)
    if scaler.rows == 0:
        return LinearModel(scaler)
    training_data = labelled.select(scaler.vector(features), label.alias("label"))
    model = LinearRegression(solver="normal", regParam=_REGULARIZATION).fit(
        training_data
    )
    return LinearModel(
        scaler, [model.coefficients.toArray().tolist()], [model.intercept]
    )


def fit_classifier(
    df: DataFrame, features: Sequence[Column], label: Column
) -> LinearModel:
    """Fit a multinomial logistic regression on rows with a non-null string ``label``.

    Rare labels are merged into one class, named after the most frequent of them.
    """
    labelled = df.where(label.isNotNull())
    scaler = FeatureScaler.fit(labelled, features)
    label_counts = (
        labelled.groupBy(label.alias("name")).count().orderBy(desc("count"), "name")
    )
    top_labels = label_counts.take(round(1 / _RARE_LABEL_FRACTION) + 1)
    num_frequent = sum(
        count >= _RARE_LABEL_FRACTION * scaler.rows for _, count in top_labels
    )
    classes = [name for name, _ in top_labels[: num_frequent + 1]]
    if len(classes) < 2:
        return LinearModel(
            scaler, [[] for _ in classes], [0.0 for _ in classes], classes
        )

    label_index = pmod(array_position(lit(classes), label) - 1, lit(len(classes)))
    training_data = labelled.select(scaler.vector(features), label_index.alias("label"))
    estimator = LogisticRegression(
        family="multinomial", regParam=_REGULARIZATION, maxIter=30, tol=1e-4
    )
    model = estimator.fit(training_data)
    return LinearModel(
        scaler,
        model.coefficientMatrix.toArray().tolist(),
        model.interceptVector.toArray().tolist(),
        classes,
    )
