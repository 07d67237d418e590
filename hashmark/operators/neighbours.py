"""Approximate nearest neighbours by multi-probe hashing, with exact distances.

The feature space is partitioned at quantiles of its principal axes into about one cell per
``cell_points`` points. Each point searches its ``probes`` nearest cells, so the cost per point does
not grow with the size of the dataset.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashmark.operators.joins import append, lookup
from hashmark.storage import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_POINTS = 128
PROBES = 32
# Maximum sample size for estimating the principal axes and their quantiles.
GRID_SAMPLE = 10_000

# Oversized cells are split into slices of about this many candidates.
_POINTS_PER_SLICE = 1024
_FALLBACK_CELL = -1


@dataclass(frozen=True)
class Grid:
    """A grid defined by projection axes and the ascending split points along each axis."""

    axes: np.ndarray
    cuts: Sequence[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, min_cells: float) -> Grid:
        """Fit at least ``min_cells`` cells by repeatedly halving them along their longest axis."""
        _, singular_values, axes = np.linalg.svd(
            sample - sample.mean(axis=0), full_matrices=False
        )
        bins_per_axis = np.ones(len(axes), int)
        while bins_per_axis.prod() < min_cells:
            bins_per_axis[np.argmax(singular_values / bins_per_axis)] *= 2
        quantiles = (np.arange(1, num_bins) / num_bins for num_bins in bins_per_axis)
        return cls(
            axes, [np.quantile(sample @ axis, q) for axis, q in zip(axes, quantiles)]
        )

    def nearest_cells(self, points: np.ndarray, probes: int) -> np.ndarray:
        """Return the ids of the cells nearest to each point, starting with its own cell."""
        cells, sq_distances = np.zeros((len(points), 1), np.int64), np.zeros(
            (len(points), 1)
        )
        for axis, cuts in zip(self.axes, self.cuts):
            projected = (points @ axis)[:, None]
            bin_distances = np.maximum(
                np.append(-np.inf, cuts) - projected,
                projected - np.append(cuts, np.inf),
            ).clip(0)
            bins = np.argsort(bin_distances, axis=1, kind="stable")[:, :probes]
            axis_sq_distances = np.take_along_axis(bin_distances, bins, axis=1) ** 2
            sq_distances = (
                sq_distances[:, :, None] + axis_sq_distances[:, None]
            ).reshape(len(points), -1)
            cells = (cells[:, :, None] * (len(cuts) + 1) + bins[:, None]).reshape(
                len(points), -1
            )
            nearest = np.argsort(sq_distances, axis=1, kind="stable")[:, :probes]
            cells, sq_distances = (
                np.take_along_axis(values, nearest, axis=1)
                for values in (cells, sq_distances)
            )
        return cells


def nearest_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    k: int,
    unlike: str,
    cell_points: int = CELL_POINTS,
    probes: int = PROBES,
) -> DataFrame:
    """Find each point's ``k`` approximate nearest neighbours by Euclidean distance.

    If fewer than ``k`` eligible points exist, all of them are returned.

    Args:
        keys: the non-null columns that identify a point.
        features: the coordinate columns, whose values must be finite.
        unlike: the key column in which a neighbour must differ from the query point.

    Returns:
        The keys, the one-based rank as ``place``, the neighbour's keys as ``similar_<key>``, and
        ``distance``.
    """
    vector = F.array(*features).cast("array<double>").alias("vector")
    points = materialize(points.select(*keys, vector))
    sample = [row.vector for row in points.orderBy(F.xxhash64(*keys)).take(GRID_SAMPLE)]
    grid = Grid.fit(
        np.array(sample or [[0.0] * len(features)]), points.count() / cell_points
    )

    @F.pandas_udf("array<long>")
    def nearest_cells(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(grid.nearest_cells(np.stack(vectors), probes)))

    points = materialize(points.withColumn("cells", nearest_cells("vector")))
    # Cap duplicate vectors, since a few are enough to fill any top k. Every query also searches a
    # small fallback set, so that points in sparse regions still get k neighbours.
    candidates = _limit_candidates(points, keys, k, unlike, "vector").withColumn(
        "cell", F.col("cells")[0]
    )
    fallback = _limit_candidates(
        points.withColumn("cell", F.lit(_FALLBACK_CELL)), keys, k, unlike, "cell"
    )
    candidates = materialize(append([candidates, fallback]).drop("cells"))
    queries = points.withColumn(
        "cell", F.explode(F.array_append("cells", _FALLBACK_CELL))
    )
    matches = _search_cells(candidates, queries.drop("cells"), list(keys), k, unlike)

    neighbour_keys = [f"similar_{key}" for key in keys]
    rank = F.dense_rank().over(
        Window.partitionBy(*keys).orderBy("distance", *neighbour_keys)
    )
    ranked = matches.select(*keys, rank.alias("place"), *neighbour_keys, "distance")
    return ranked.where(F.col("place") <= k).distinct()


def _limit_candidates(
    points: DataFrame, keys: Sequence[str], k: int, unlike: str, by: str
) -> DataFrame:
    """Limit each ``by`` group to ``k`` points per ``unlike`` value and ``2 * k`` points in total.

    Excluding any one ``unlike`` value still leaves ``k`` points if the group has that many eligible
    ones. Spark applies both limits within each task before the shuffle.
    """
    for partition_cols, limit in (([by, unlike], k), ([by], 2 * k)):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*keys)
        )
        points = points.withColumn("_number", row_number).where(
            F.col("_number") <= limit
        )
    return points.drop("_number")


def _search_cells(
    candidates: DataFrame, queries: DataFrame, keys: list[str], k: int, unlike: str
) -> DataFrame:
    """Find each query's nearest candidates in every slice of the cell it probes."""

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_slice, candidate_batches = None, []
        for batch in batches:
            for (*slice_key, is_query), group in batch.groupby(
                ["cell", "slice", "seeking"]
            ):
                if slice_key != current_slice:
                    current_slice, candidate_batches = slice_key, []
                if not is_query:
                    candidate_batches.append(group)
                elif candidate_batches:
                    yield _find_nearest_in_slice(
                        group, pd.concat(candidate_batches), keys, k, unlike
                    )

    slice_counts = candidates.groupBy("cell").agg(
        F.ceil(F.count("*") / _POINTS_PER_SLICE).alias("slices")
    )
    assigned_slice = F.array(F.pmod(F.xxhash64(*keys), "slices") + 1)
    all_slices = F.sequence(F.lit(1), "slices")
    combined = append([candidates, queries.withColumn("seeking", F.lit(True))]).fillna(
        {"seeking": False}
    )
    neighbour_keys = [F.col(key).alias(f"similar_{key}") for key in keys]
    return (
        lookup(combined, slice_counts, ["cell"], "inner")
        .withColumn(
            "slice",
            F.explode(F.when(F.col("seeking"), all_slices).otherwise(assigned_slice)),
        )
        .repartition("cell", "slice")
        .sortWithinPartitions("cell", "slice", "seeking", *keys)
        .mapInPandas(
            search_partition,
            candidates.select(
                *keys, *neighbour_keys, F.lit(0.0).alias("distance")
            ).schema,
        )
    )


def _find_nearest_in_slice(
    queries: pd.DataFrame,
    candidates: pd.DataFrame,
    keys: list[str],
    k: int,
    unlike: str,
) -> pd.DataFrame:
    query_vectors = np.stack(queries["vector"])
    candidate_vectors = np.stack(candidates["vector"])
    # Ranking only needs squared distances up to a per-query constant, which takes a single matrix
    # product. Centring on the candidates' mean keeps it numerically stable.
    centroid = candidate_vectors.mean(axis=0)
    distance_scores = ((candidate_vectors - centroid) ** 2).sum(axis=1) - 2 * (
        query_vectors - centroid
    ) @ (candidate_vectors - centroid).T
    group_codes, _ = pd.factorize(pd.concat([queries[unlike], candidates[unlike]]))
    is_excluded = np.equal.outer(
        group_codes[: len(queries)], group_codes[len(queries) :]
    )
    distance_scores[is_excluded] = np.inf

    top_k = np.argpartition(distance_scores, min(k, len(candidates)) - 1, axis=1)[:, :k]
    query_idx, top_k_idx = np.nonzero(~np.take_along_axis(is_excluded, top_k, axis=1))
    candidate_idx = top_k[query_idx, top_k_idx]
    neighbour_keys = {
        f"similar_{key}": candidates[key].to_numpy()[candidate_idx] for key in keys
    }
    distance = np.linalg.norm(
        query_vectors[query_idx] - candidate_vectors[candidate_idx], axis=1
    )
    return queries[keys].iloc[query_idx].assign(**neighbour_keys, distance=distance)
