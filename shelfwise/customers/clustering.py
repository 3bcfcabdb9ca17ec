"""Customer segmentation using k-means clustering rather than fixed rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from shelfwise.customers.rfm import MEASURES, compute_dated_measures
from shelfwise.functions.dates import TimestampLike
from shelfwise.runtime.scratch import materialize

MAX_ITERATIONS = 40
# Fitting stops when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01

Point = Sequence[float]


def cluster_customers(
    customers: DataFrame,
    orders: DataFrame,
    as_of: TimestampLike | None = None,
    clusters: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers with orders using k-means on recency, frequency and spend.

    Features are log-transformed so that a few outlier accounts don't form their own cluster,
    then standardized so that each has equal weight. Clusters are numbered from 0 in ascending
    order of spend.
    """
    rfm_df = materialize(compute_dated_measures(customers, orders, as_of))
    if rfm_df.isEmpty():
        return rfm_df.withColumn("cluster_id", lit(0))
    features_df = rfm_df.withColumn("point", _standardize_features(rfm_df))
    kmeans = KMeans(k=clusters, maxIter=MAX_ITERATIONS, tol=TOLERANCE, seed=seed)
    model = kmeans.fit(
        features_df.select(array_to_vector(col("point")).alias("features"))
    )
    fitted_centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids = sorted(
        _ensure_nonempty_clusters(features_df, fitted_centroids, clusters),
        key=lambda centroid: centroid[::-1],
    )
    return features_df.select(
        *rfm_df.columns, _nearest_centroid(centroids)["cluster_id"].alias("cluster_id")
    )


def _standardize_features(rfm_df: DataFrame) -> Column:
    log_cols = [log1p(greatest(name, lit(0))) for name in MEASURES]
    stats = rfm_df.agg(
        *(struct(avg(log_col), stddev_pop(log_col)) for log_col in log_cols)
    ).first()
    return array(
        *(
            (log_col - mean) / stddev if stddev else lit(0.0)
            for log_col, (mean, stddev) in zip(log_cols, stats)
        )
    )


def _ensure_nonempty_clusters(
    features_df: DataFrame, centroids: list[Point], wanted: int
) -> list[Point]:
    """Return centroids for ``wanted`` non-empty clusters, capped at the number of distinct points.

    With few distinct points, k-means can produce too few clusters or empty ones. Empty clusters
    are dropped, and each missing centroid is set to the point farthest from its nearest centroid.
    """
    while True:
        nearest = _nearest_centroid(centroids)
        nonempty_cluster_ids, (max_distance, farthest_point) = features_df.agg(
            collect_set(nearest["cluster_id"]),
            F.max(struct(nearest["distance"], "point")),
        ).first()
        centroids = [centroids[index] for index in sorted(nonempty_cluster_ids)]
        if len(centroids) == wanted or max_distance == 0:
            return centroids
        centroids.append(farthest_point)


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    def squared_distance(centroid: Point) -> Column:
        diffs = (col("point")[axis] - value for axis, value in enumerate(centroid))
        return sum(diff * diff for diff in diffs)

    candidates = (
        struct(
            squared_distance(centroid).alias("distance"), lit(index).alias("cluster_id")
        )
        for index, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))
