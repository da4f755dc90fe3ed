"""Standardize features to zero mean and unit variance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, count, lit, stddev_pop


@dataclass(frozen=True)
class FeatureScaler:
    """Per-feature means and standard deviations. ``rows`` is the training row count."""

    rows: int
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[Column]) -> FeatureScaler:
        row_count, means, stddevs = df.agg(
            count("*"),
            array(*(coalesce(avg(feature), lit(0.0)) for feature in features)),
            array(*(coalesce(stddev_pop(feature), lit(0.0)) for feature in features)),
        ).first()
        return cls(row_count, means, stddevs)

    def apply(self, features: Sequence[Column]) -> list[Column]:
        """Standardize ``features``. Null values and constant features become 0."""
        return [
            coalesce((feature - mean) * (1 / stddev if stddev else 0.0), lit(0.0))
            for feature, mean, stddev in zip(features, self.means, self.deviations)
        ]

    def vector(self, features: Sequence[Column]) -> Column:
        """Assemble the scaled features into the ``features`` vector column that MLlib expects."""
        return array_to_vector(array(*self.apply(features))).alias("features")
