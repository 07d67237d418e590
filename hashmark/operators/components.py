"""Connected components by randomised contraction.

Each node picks as its representative the node with the smallest hash among itself and its
neighbours, and nodes with the same representative are merged. The graph shrinks by a constant
factor per iteration, so even a long chain takes only O(log n) iterations (Bögeholz, Brand and
Todor, ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.joins import lookup
from hashmark.storage import materialize


def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the connected components of one undirected graph per ``by`` group.

    Args:
        edges: the ``by`` columns, ``node`` and ``neighbour``. Use a self-loop to include a node
            that may have no other edges.

    Returns:
        The ``by`` columns, ``node``, the smallest node of its component as ``group_name``, and
        ``group_size``.
    """
    symmetric_edges = edges.select(*by, "node", "neighbour").union(
        edges.select(*by, "neighbour", "node")
    )
    active_edges = materialize(symmetric_edges.distinct())
    labels = (
        active_edges.select(*by, "node").distinct().withColumn("_label", F.col("node"))
    )

    is_not_loop = F.col("node") != F.col("neighbour")
    active_edges, iteration = active_edges.filter(is_not_loop), 0
    while not active_edges.isEmpty():
        iteration += 1
        hashed_endpoints = (
            F.struct(
                F.xxhash64(F.lit(iteration), endpoint).alias("hash"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("node", "neighbour")
        )
        representative = F.min(F.least(*hashed_endpoints))["node"].alias("_leader")
        representatives = materialize(
            active_edges.groupBy(*by, "node").agg(representative)
        )
        labels = _replace_with_representative(labels, "_label", representatives, by)
        active_edges = _replace_with_representative(
            _replace_with_representative(active_edges, "node", representatives, by),
            "neighbour",
            representatives,
            by,
        )
        active_edges = materialize(active_edges.filter(is_not_loop).distinct())

    labels = materialize(labels)
    components = labels.groupBy(*by, "_label").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return lookup(labels, components, [*by, "_label"]).drop("_label")


def _replace_with_representative(
    df: DataFrame, name: str, representatives: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Replace each node in column ``name`` with its representative, if it has one."""
    joined = lookup(df, representatives.withColumnRenamed("node", name), [*by, name])
    return joined.withColumn(name, F.coalesce("_leader", name)).drop("_leader")
