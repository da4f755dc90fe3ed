"""K-means clustering on standardized features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame

from tidemill.models.linear import LinearModel
from tidemill.models.scaling import FeatureScaler


def fit_clusters(
    df: DataFrame, features: Sequence[Column], num_clusters: int
) -> LinearModel:
    """Fit k-means on ``df`` and return a linear model whose classes are the cluster IDs.

    The centroid ``c`` nearest to ``x`` maximizes ``dot(c, x) - dot(c, c) / 2``, so cluster
    assignment is a linear classifier. Clusters are numbered by their first feature, ascending.
    """
    scaler = FeatureScaler.fit(df, features)
    if scaler.rows == 0:
        return LinearModel(scaler)
    estimator = KMeans(k=num_clusters, seed=1, maxIter=50, tol=0.01)
    model = estimator.fit(df.select(scaler.vector(features)))
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    intercepts = [
        -sum(value * value for value in centroid) / 2 for centroid in centroids
    ]
    return LinearModel(scaler, centroids, intercepts, list(range(len(centroids))))
