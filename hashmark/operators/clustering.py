"""Deterministic k-means clustering on standardised features."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hashmark.functions.numbers import finite_or_null
from hashmark.operators.joins import lookup
from hashmark.storage import materialize

_POINTS_PER_TASK = 200_000
_MIN_TASKS = 4
_SEEDS = range(5)


def cluster(
    points: DataFrame, keys: Sequence[str], features: Sequence[str], num_clusters: int
) -> DataFrame:
    """Return the keys, zero-based ``cluster`` id and ``centre_distance`` of every point.

    Each feature is standardised by its mean and population standard deviation; constant features
    become 0. A centroid is the mean of its cluster's points. Assignments depend only on the values,
    not on row order or partitioning. Rows with a missing or infinite feature are dropped.
    """
    finite_features = (finite_or_null(F.col(name)).alias(name) for name in features)
    points = materialize(
        points.select(*keys, *finite_features).dropna(subset=list(features))
    )
    num_points, *moments = points.agg(F.count("*"), *map(_moments, features)).first()
    scaled = points.select(*keys, *map(_standardise, features, moments))
    assigned = _assign_clusters(scaled, keys, features, num_clusters, num_points)

    centroids = assigned.groupBy("cluster").agg(
        *(F.avg(n).alias(f"_centre_{n}") for n in features)
    )
    squared_distance = sum(
        (F.col(name) - F.col(f"_centre_{name}")) ** 2 for name in features
    )
    # There is only one centroid per cluster, so the table is always small enough to broadcast.
    return lookup(assigned, F.broadcast(centroids), ["cluster"]).select(
        *keys, "cluster", F.sqrt(squared_distance).alias("centre_distance")
    )


def _assign_clusters(
    points: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    num_clusters: int,
    num_points: int,
) -> DataFrame:
    """Add ``cluster``, retrying with another seed in the rare case that a cluster is empty."""
    if num_points <= 1:
        return points.withColumn("cluster", F.lit(0))
    # Initial centroids are sampled per partition, so the partitioning must be deterministic.
    # Rounding also removes floating-point noise that varies with summation order.
    vector = array_to_vector(F.array(*(F.round(name, 9) for name in features)))
    points = points.withColumn("features", vector)
    num_partitions = max(math.ceil(num_points / _POINTS_PER_TASK), _MIN_TASKS)
    partitioned = points.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    k_means = KMeans(
        k=num_clusters, predictionCol="cluster", initSteps=num_clusters, maxIter=30
    )
    for seed in _SEEDS:
        model = k_means.setSeed(seed).fit(partitioned)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return model.transform(points)


def _moments(name: str) -> Column:
    return F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("deviation"))


def _standardise(name: str, moments: Row) -> Column:
    """Return the z-score, or 0 if the feature is constant or its variance overflows a double."""
    is_scalable = (
        moments.mean is not None
        and 1e-12 * abs(moments.mean) < moments.deviation < math.inf
    )
    z_score = (
        (F.col(name) - moments.mean) / moments.deviation if is_scalable else F.lit(0.0)
    )
    return z_score.alias(name)
