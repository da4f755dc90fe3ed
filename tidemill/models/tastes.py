"""Cluster-based item recommendations.

Users are clustered by the items they own, and each is recommended the most popular items in their
cluster that they do not own. There are no pairwise user or item comparisons, so the cost is linear.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from tidemill.operators.joins import broadcast_if_small
from tidemill.operators.ranking import top_n_per_key
from tidemill.storage import materialize

# Items are hashed into this many features, so the model does not grow with the catalogue.
_NUM_FEATURES = 1 << 12


def recommend(
    users: DataFrame, items_col: str, top_n: int, num_clusters: int = 24
) -> DataFrame:
    """Recommend ``top_n`` items per user, as rows with a rank ``pick_no`` (1 is best) and ``pick``.

    ``items_col`` must hold non-empty arrays of distinct owned items. Only items owned by another
    user and not by this one are recommended. A user gets fewer rows only if too few items qualify.
    """
    (max_items,) = users.agg(F.max(size(items_col))).first()
    if max_items is None:
        return users.withColumns({"pick_no": lit(1), "pick": get(items_col, 0)})
    clustered = materialize(_assign_preference_clusters(users, items_col, num_clusters))

    # For a user who owns n items, the cluster's first n + top_n items cover all recommendations.
    top_items = materialize(
        _top_items_per_cluster(clustered, items_col, num_clusters, max_items + top_n)
    )
    candidates = F.slice("chart", 1, size(items_col) + top_n)
    recommendations = F.slice(array_except(candidates, items_col), 1, top_n)
    return (
        clustered.join(broadcast_if_small(top_items, size("chart") * 8), "taste")
        .select(*users.columns, posexplode(recommendations).alias("pick_no", "pick"))
        .withColumn("pick_no", col("pick_no") + 1)
    )


def _assign_preference_clusters(
    users: DataFrame, items_col: str, num_clusters: int
) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol=items_col, outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    vectors = hashing_tf.transform(users)
    estimator = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        predictionCol="taste",
        maxIter=10,
        seed=1,
    )
    return estimator.fit(vectors).transform(vectors).drop("features")


def _top_items_per_cluster(
    clustered: DataFrame, items_col: str, num_clusters: int, length: int
) -> DataFrame:
    """Return the top ``length`` items per cluster, ranked by in-cluster then overall popularity."""
    items = clustered.select("taste", explode(items_col).alias("thing"))
    cluster_counts = array(
        *(count_if(col("taste") == cluster) for cluster in range(num_clusters))
    )
    counts = (
        items.groupBy("thing")
        .agg(count("*").alias("overall"), cluster_counts.alias("by_taste"))
        .select("thing", "overall", posexplode("by_taste").alias("taste", "owners"))
    )
    order_by = [desc("owners"), desc("overall"), "thing"]
    return (
        top_n_per_key(counts, ["taste"], order_by, length)
        .groupBy("taste")
        .agg(sort_array(collect_list(struct("rank", "thing")))["thing"].alias("chart"))
    )
