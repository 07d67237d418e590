"""Size-balanced sharding of indivisible groups using Karmarkar-Karp differencing.

The algorithm starts with one partial partition per group and repeatedly merges the two with the
largest spread, pairing the largest part of one with the smallest part of the other.

No single task processes all groups. Groups are hashed into cells of bounded size, each cell is
partitioned, and its parts become the indivisible items of the next level, until few items remain.
One cell per level passes its items through unchanged, so that the next level has small items to
balance the large ones.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm import documents
from hashmark.operators.joins import lookup
from hashmark.operators.series import SeriesSpec, with_totals
from hashmark.storage import materialize

# Storage overhead per document, in addition to its text.
ROW_OVERHEAD_BYTES = 16
# Number of items per part of a cell, which is also the reduction factor per level.
ITEMS_PER_PART = 32

# Cells have more parts than there are shards, giving the next level more freedom to balance.
_PARTS_PER_SHARD = 4
# Each shard is split into 2 ** _SLOT_BLOCK_BITS blocks to compute its slot numbers.
_SLOT_BLOCK_BITS = 10


def document_size() -> Column:
    """Return the text size in UTF-8 bytes (0 if null) plus ``ROW_OVERHEAD_BYTES``."""
    return F.octet_length(documents.text()).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    items_per_part: int = ITEMS_PER_PART,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Rows with the same ``group_key``, including null, share a shard. A null size is treated as 0.
    A group larger than the average shard size gets its own shard. With fewer groups than shards,
    the last shards are empty. Slots are ordered by row hash, which deterministically shuffles each
    shard; duplicate rows get separate slots. Hashes also break ties between equal sizes.

    Returns:
        All input rows and columns, plus ``shard`` and ``slot``.
    """
    if num_shards < 1 or items_per_part < 16:
        raise ValueError(
            "there must be at least one shard, and 16 items for each part of a cell"
        )
    sized_rows = df.select(
        F.xxhash64(group_key).alias("item"),
        F.zeroifnull(size).cast("long").alias("size"),
        F.struct("*").alias("row"),
    )
    items = sized_rows.groupBy("item").agg(F.sum("size").alias("size"))
    assigned = lookup(
        sized_rows, _assign_item_shards(items, num_shards, items_per_part), ["item"]
    )
    assigned = assigned.withColumns(
        {"order": F.xxhash64(F.col("row").cast("string")), "one": F.lit(1)}
    )
    series = SeriesSpec(
        ["shard"], F.col("order"), F.shiftright("order", 64 - _SLOT_BLOCK_BITS)
    )
    numbered = with_totals(assigned, series, "one", earlier="slot", whole="slots")
    return documents.unpack_documents(
        numbered, shard=F.col("shard"), slot=F.col("slot")
    )


def write_shards(docs: DataFrame, output_dir: str, num_shards: int) -> None:
    """Write Parquet partitioned by ``shard`` to a new directory, co-locating identical texts."""
    assigned = assign_shards(docs, num_shards, document_size(), documents.text())
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir, mode="errorifexists")


def partition_by_differencing(sizes: Sequence[int], num_parts: int) -> np.ndarray:
    """Return each item's part index (0 is the largest) using the largest differencing method."""
    # A partial partition lists its non-empty parts, largest first, as (size, representative item).
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merge_history = []
    while len(heap) > 1:
        (_, partition_id, merged), (_, _, other) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        num_empty = num_parts - len(merged)
        for offset, (size, item) in enumerate(other[num_empty:], 1):
            total, representative = merged[-offset]
            merged[-offset] = total + size, representative
            merge_history.append((item, representative))
        merged = sorted(merged + other[:num_empty], reverse=True)
        min_size = merged[-1][0] if len(merged) == num_parts else 0
        heapq.heappush(heap, (min_size - merged[0][0], partition_id, merged))

    part_ids = np.zeros(len(sizes), np.int32)
    for _, _, partition in heap:
        part_ids[[representative for _, representative in partition]] = np.arange(
            len(partition)
        )
    for item, representative in reversed(merge_history):
        part_ids[item] = part_ids[representative]
    return part_ids


def _assign_item_shards(
    items: DataFrame, num_shards: int, items_per_part: int
) -> DataFrame:
    """Assign each ``item`` to a ``shard`` using multilevel partitioning."""
    num_parts = _PARTS_PER_SHARD * num_shards
    items_per_cell = num_parts * items_per_part
    items, levels = materialize(items), []
    while (num_items := items.count()) > 2 * items_per_cell or not levels:
        num_cells = F.lit(max(8, math.ceil(num_items / items_per_cell)))
        level = _partition_within_cells(
            items, F.pmod(F.xxhash64("item", F.lit(len(levels))), num_cells), num_parts
        )
        items = level.groupBy(F.col("bundle").alias("item")).agg(
            F.sum("size").alias("size")
        )
        levels.append(level.select("item", "bundle"))

    assigned = _partition_within_cells(items, F.lit(1), num_shards).withColumnRenamed(
        "part", "shard"
    )
    for level in reversed(levels):
        assigned = lookup(
            level, assigned.select(F.col("item").alias("bundle"), "shard"), ["bundle"]
        )
    return materialize(assigned.select("item", "shard"))


def _partition_within_cells(
    items: DataFrame, cell_id: Column, num_parts: int
) -> DataFrame:
    """Add each item's ``part`` within its cell and ``bundle``, the lowest item id in that part."""

    def partition_cell(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        cell = cell.select(["item", "size"]).sort_by("item")
        if key[0].as_py() == 0:
            part_ids = np.arange(cell.num_rows, dtype=np.int32)
        else:
            part_ids = partition_by_differencing(cell["size"].to_pylist(), num_parts)
        first_rows = np.unique(part_ids, return_index=True)[1]
        bundle_ids = cell["item"].take(first_rows[part_ids])
        return cell.append_column("bundle", bundle_ids).append_column(
            "part", pa.array(part_ids)
        )

    cells = items.withColumn("cell", cell_id).groupBy("cell")
    return materialize(
        cells.applyInArrow(
            partition_cell, "item long, size long, bundle long, part int"
        )
    )
