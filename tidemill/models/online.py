"""Online least-squares regression, updated per batch by exactly merging sufficient statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, regr_sxx, regr_sxy, sqrt


@dataclass(frozen=True)
class OnlineLinearRegression:
    """Running sufficient statistics for a simple linear regression of y on x.

    The sums are mean-centered for numerical stability with large values.
    """

    count: int = 0
    mean_x: float = 0.0
    mean_y: float = 0.0
    sum_xx: float = 0.0
    sum_xy: float = 0.0
    min_x: float = math.inf
    max_x: float = -math.inf

    @property
    def slope(self) -> float | None:
        """The fitted slope, or None until two distinct values of x have been seen."""
        return (
            self.sum_xy / self.sum_xx
            if self.min_x < self.max_x and self.sum_xx
            else None
        )

    @property
    def intercept(self) -> float | None:
        return None if self.slope is None else self.mean_y - self.slope * self.mean_x

    def merge(self, other: OnlineLinearRegression) -> OnlineLinearRegression:
        """Combine the statistics of both models (Chan, Golub and LeVeque, 1979)."""
        if other.count == 0:
            return self
        count = self.count + other.count
        delta_x = other.mean_x - self.mean_x
        delta_y = other.mean_y - self.mean_y
        weight = self.count * other.count / count
        return OnlineLinearRegression(
            count,
            self.mean_x + delta_x * other.count / count,
            self.mean_y + delta_y * other.count / count,
            self.sum_xx + other.sum_xx + delta_x * delta_x * weight,
            self.sum_xy + other.sum_xy + delta_x * delta_y * weight,
            min(self.min_x, other.min_x),
            max(self.max_x, other.max_x),
        )

    def test_then_learn(
        self, batch: DataFrame, x: Column, y: Column
    ) -> tuple[float | None, OnlineLinearRegression]:
        """Return this model's RMSE on ``batch`` and the updated model, computed in one pass."""
        predicted = lit(self.intercept) + lit(self.slope).cast("double") * x
        rmse, *batch_stats = (
            batch.where(x.isNotNull() & y.isNotNull())
            .agg(
                sqrt(avg(F.pow(y - predicted, 2))),
                F.count("*"),
                avg(x),
                avg(y),
                regr_sxx(y, x),
                regr_sxy(y, x),
                F.min(x),
                F.max(x),
            )
            .first()
        )
        return rmse, self.merge(OnlineLinearRegression(*batch_stats))
