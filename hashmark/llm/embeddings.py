"""Find near-duplicate embeddings using Euclidean p-stable LSH (Datar et al., SoCG 2004).

For unit vectors, high cosine similarity is equivalent to small Euclidean distance. Each hash table
projects the vectors onto a few Gaussian directions and quantizes the results, so similar vectors
tend to share a bucket. Exact cosine similarities are computed within buckets, and each pair is
counted only in the first table where it collides.

A large corpus needs hundreds of tables, each requiring a copy of the vectors. Tables are therefore
searched in small batches, which bounds disk usage and the recomputation after an executor is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.tiles import (
    SLICE_ROWS,
    replicate_to_tiles,
    find_component_roots,
    map_tiles,
)
from hashmark.operators.components import connected_components
from hashmark.operators.joins import append, lookup
from hashmark.storage import materialize, staged

# Target bucket size. Comparing a vector with this many others costs about as much as shuffling it
# for one more table.
_BUCKET_ROWS = 256
# Quantization bin width, as a multiple of the maximum distance between near duplicates.
_RELATIVE_BUCKET_WIDTH = 4.0
# Vectors and projection directions are scaled by this factor and rounded. Their dot products are
# then exact, and therefore deterministic across machines and summation orders.
_QUANTIZATION_SCALE = 2.0**20


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    seed: int = 0,
    slice_rows: int = SLICE_ROWS,
    tables_at_once: int = 4,
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``min_cosine``.

    Vectors that are null, empty or all zero, or that contain a null or non-finite element, are never
    linked. Vectors of different dimensions are not linked to each other. Every row is treated as a
    separate vector, so duplicate rows link to each other. Other columns are dropped.

    Args:
        vectors: DataFrame with ``vec_id`` and ``embedding`` columns.
        recall: Probability of finding a pair exactly at the threshold. Recall is higher for more
            similar pairs, and identical vectors are always found.
        tables_at_once: Number of hash tables processed per shuffle. Does not affect the result.

    Returns:
        One row per input row, with ``vec_id``, the number of direct neighbors ``n_links``, the
        smallest ID in its connected component ``component_id``, and ``kept``, which is true if that
        ID is the row's own. ``component_id`` is null only if all IDs in the component are null.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall lie strictly between 0 and 1")
    if tables_at_once < 1:
        raise ValueError("at least one table is searched at a time")
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.col("embedding")).alias("vector"),
    )
    nodes = materialize(
        rows.filter(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    tables = LshTables.tuned(nodes.count(), min_cosine, recall, seed)
    table_slices = (
        slice(start, start + tables_at_once)
        for start in range(0, tables.count, tables_at_once)
    )
    edges = append(
        _build_similarity_edges(
            nodes.drop("first_id"), tables, table_slice, min_cosine, slice_rows
        )
        for table_slice in table_slices
    )

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    clustered_nodes = lookup(
        lookup(nodes, degrees, ["node"]), connected_components(edges), ["node"]
    )
    clustered_nodes = clustered_nodes.withColumn(
        "group", F.coalesce("group_name", "node")
    )
    representatives = clustered_nodes.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup(
        rows, lookup(clustered_nodes, representatives, ["group"]), ["vector"]
    ).select(
        "vec_id",
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class LshTables:
    """``count`` LSH tables, each keyed by ``depth`` projections quantized to bins of ``width``."""

    count: int
    depth: int
    width: float
    seed: int
    _drawn: dict[int, tuple] = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def tuned(
        cls, n_vectors: int, min_cosine: float, recall: float, seed: int
    ) -> LshTables:
        """Choose a depth that separates unrelated vectors and a table count that meets ``recall``."""
        max_distance = math.sqrt(2 - 2 * min_cosine)
        width = _RELATIVE_BUCKET_WIDTH * max_distance
        n_buckets = max(n_vectors / _BUCKET_ROWS, 16)
        depth = math.ceil(
            -math.log(n_buckets)
            / math.log(_collision_probability(width / math.sqrt(2)))
        )
        recall_per_table = _collision_probability(_RELATIVE_BUCKET_WIDTH) ** depth
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-recall_per_table)),
            depth,
            width,
            seed,
        )

    def buckets(
        self, unit_vectors: np.ndarray, table_slice: slice = slice(None)
    ) -> np.ndarray:
        """Compute each unit vector's bucket ID in each of the selected tables."""
        dim = unit_vectors.shape[1]
        if dim not in self._drawn:
            rng = np.random.default_rng([self.seed, dim])
            self._drawn[dim] = (
                np.rint(
                    rng.standard_normal((dim, self.count, self.depth))
                    * _QUANTIZATION_SCALE
                ),
                rng.random((self.count, self.depth)),
                rng.integers(1 << 63, size=(self.count, self.depth + 1)) | 1,
            )
        directions, offsets, hash_coeffs = self._drawn[dim]
        projections = np.tensordot(
            np.rint(unit_vectors * _QUANTIZATION_SCALE),
            directions[:, table_slice],
            axes=1,
        )
        bins = np.floor(
            projections / (_QUANTIZATION_SCALE**2 * self.width) + offsets[table_slice]
        ).astype(np.int64)
        return (bins * hash_coeffs[table_slice, 1:]).sum(axis=2) + hash_coeffs[
            table_slice, 0
        ]


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a bin, given ``ratio`` = width / distance."""
    boundary_term = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - boundary_term


def _build_similarity_edges(
    nodes: DataFrame,
    tables: LshTables,
    table_slice: slice,
    min_cosine: float,
    slice_rows: int,
) -> DataFrame:
    """Materialize spanning forests of the similar pairs that first collide in the selected tables.

    Each edge (``node``, ``neighbour``) carries a partial count of the node's degree in ``links``.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, slice_rows):
                chunk = batch.slice(start, slice_rows)
                for indices, unit_vectors in _normalize_vectors(chunk["vector"]):
                    buckets = tables.buckets(unit_vectors, table_slice)
                    node_ids = (
                        chunk["node"].to_numpy()[indices].repeat(buckets.shape[1])
                    )
                    yield pa.record_batch({"node": node_ids, "bucket": buckets.ravel()})

    def build_tile_edges(batch: pa.RecordBatch, tile_ids: np.ndarray) -> pa.RecordBatch:
        node_ids, copy_counts, sides, bucket_ids = (
            batch[name].to_numpy() for name in ("node", "copies", "side", "bucket")
        )
        pairs = []
        for indices, unit_vectors in _normalize_vectors(batch["vector"]):
            similar_pairs = _find_similar_pairs(
                unit_vectors, tile_ids[indices], sides[indices], min_cosine
            )
            pairs.append(
                indices[
                    _filter_first_collisions(
                        similar_pairs, unit_vectors, bucket_ids[indices], tables
                    )
                ]
            )
        left, right = np.concatenate(pairs, axis=1)
        degrees = np.zeros(len(node_ids), np.int64)
        np.add.at(degrees, left, copy_counts[right])
        np.add.at(degrees, right, copy_counts[left])
        root_ids = node_ids[find_component_roots(len(node_ids), left, right)]
        return pa.record_batch(
            {"node": node_ids, "neighbour": root_ids, "links": degrees}
        ).filter(degrees > 0)

    with staged(
        nodes.mapInArrow(assign_buckets, "node long, bucket long")
    ) as bucket_members:
        tiles = lookup(
            replicate_to_tiles(bucket_members, slice_rows), nodes, ["node"], "inner"
        )
        forests = map_tiles(
            tiles, build_tile_edges, "node long, neighbour long, links long"
        )
        return materialize(
            forests.groupBy("node", "neighbour").agg(F.sum("links").alias("links"))
        )


def _normalize_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalized vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .reshape(-1, dim)
            .astype(np.float64)
        )
        # Scale by the largest absolute component first to avoid overflow when squaring.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_similar_pairs(
    unit_vectors: np.ndarray, tile_ids: np.ndarray, sides: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return the pairs compared in each tile that meet ``min_cosine``, as two row index arrays."""
    pairs = []
    for indices in np.split(
        np.arange(len(tile_ids)), np.flatnonzero(np.diff(tile_ids)) + 1
    ):
        left = indices[sides[indices] <= 0]
        right = indices[sides[indices] >= 0]
        left_matches, right_matches = (
            unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        ).nonzero()
        pairs.append((left[left_matches], right[right_matches]))
    left, right = pairs = np.concatenate(pairs, axis=1)
    return pairs[:, (left < right) | (sides[left] != 0)]


def _filter_first_collisions(
    pairs: np.ndarray,
    unit_vectors: np.ndarray,
    current_buckets: np.ndarray,
    tables: LshTables,
) -> np.ndarray:
    """Keep only the pairs that do not collide in any table before the current one."""
    is_paired = np.zeros(len(unit_vectors), bool)
    is_paired[pairs.ravel()] = True
    buckets = np.zeros((tables.count, len(unit_vectors)), np.int64)
    buckets[:, is_paired] = tables.buckets(unit_vectors[is_paired]).T
    first_collisions = []
    for table_buckets in buckets:
        collides = table_buckets[pairs[0]] == table_buckets[pairs[1]]
        first_collisions.append(
            pairs[:, collides & (table_buckets == current_buckets)[pairs[0]]]
        )
        pairs = pairs[:, ~collides]
    return np.concatenate(first_collisions, axis=1)
