"""Pairwise comparison within hash buckets, using bounded-size tiles to handle skew.

Each bucket is hash-partitioned into slices, and each pair of slices forms a tile. Every pair of
members is compared in exactly one tile, and tiles are distributed across tasks. Pairs are never
materialized as rows: each task reduces the edges it finds to a spanning forest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.joins import lookup

SLICE_ROWS = 512

_TILE_KEYS = ("bucket", "low", "high")
_CHUNK_ROWS = 1024


def replicate_to_tiles(members: DataFrame, slice_rows: int) -> DataFrame:
    """Replicate rows with a ``bucket`` and a ``node`` to their tiles, dropping singleton buckets.

    Tiles are keyed by ``bucket``, ``low`` and ``high``. A row's ``side`` is 0 if the tile pairs a
    slice with itself, and -1 or 1 otherwise. Two rows in a tile should be compared if their sides
    sum to 0.
    """
    bucket_sizes = members.groupBy("bucket").count().filter(F.col("count") > 1)
    slice_counts = bucket_sizes.select(
        "bucket", F.ceil(F.col("count") / slice_rows).alias("slices")
    )
    row_slice = F.pmod(F.xxhash64("node"), "slices")
    paired_slice = F.col("other")
    return (
        lookup(members, slice_counts, ["bucket"], "inner")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(
            *members.columns,
            F.least(row_slice, paired_slice).alias("low"),
            F.greatest(row_slice, paired_slice).alias("high"),
            F.signum(row_slice - paired_slice).cast("byte").alias("side"),
        )
    )


def map_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``compare`` with batches of complete tiles sorted by node, and each row's tile number."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for start in range(0, batch.num_rows, _CHUNK_ROWS):
                chunk = pa.concat_batches([*pending, batch.slice(start, _CHUNK_ROWS)])
                tile_numbers = _assign_tile_numbers(chunk)
                last_tile_start = np.searchsorted(tile_numbers, tile_numbers[-1])
                pending = [chunk.slice(last_tile_start)]
                if last_tile_start:
                    yield compare(
                        chunk.slice(0, last_tile_start), tile_numbers[:last_tile_start]
                    )
        for last_tile in pending:
            yield compare(last_tile, _assign_tile_numbers(last_tile))

    return (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "node")
        .mapInArrow(process_partition, schema)
    )


def find_component_roots(
    num_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest row index in each row's connected component, given the edge endpoints."""
    roots = np.arange(num_rows)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _assign_tile_numbers(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[name].to_numpy() for name in _TILE_KEYS])
    return np.concatenate([[0], (keys[:, 1:] != keys[:, :-1]).any(axis=0).cumsum()])
