"""SimHash near-duplicate detection using a byte-position inverted index and count filtering.

Fingerprints within Hamming distance d match in at least 8 - d of their eight byte positions. The
index holds a posting list of fingerprints for each position and byte value. Shared lists are
counted per pair, and the distance is computed only for pairs that reach that threshold.

A global index would have only 2,048 posting lists, each growing with the corpus. The index is
therefore sharded on each combination of 4 - d of the four byte pairs, since any match must also
share that many pairs. Every match falls in at least one shard, so the search is exact.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hashmark.llm import documents
from hashmark.llm.documents import DOCUMENT_KEYS, KEY_SCHEMA
from hashmark.llm.tasks import Rows, map_partition_rows
from hashmark.llm.tiles import (
    SLICE_ROWS,
    replicate_to_tiles,
    find_component_roots,
    map_tiles,
)
from hashmark.operators.components import connected_components
from hashmark.operators.joins import lookup
from hashmark.storage import materialize

_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text shorter than a shingle
    is treated as a single shingle. Null and empty texts have fingerprint 0, which is matched like
    any other. Bits with a tied vote are set to 0.

    Returns:
        For each row, its key, ``fingerprint``, ``component_id`` (the group's smallest id, or null
        if all are null) and ``kept`` (whether it is the group's first document).
    """

    def fingerprint_rows(rows: Rows) -> Rows:
        return (
            (*key, _compute_fingerprint(text, shingle_words)) for *key, text in rows
        )

    schema = f"{KEY_SCHEMA}, node long"
    fingerprints = materialize(
        map_partition_rows(
            documents.select_encoded_texts(docs), fingerprint_rows, schema
        )
    )
    edges = build_fingerprint_edges(
        fingerprints.select("node").distinct(), max_distance, slice_rows
    )
    grouped = lookup(fingerprints, connected_components(edges), ["node"])
    grouped = materialize(
        grouped.select(
            *DOCUMENT_KEYS, "node", F.nvl("group_name", "node").alias("group")
        )
    )
    first_docs = grouped.groupBy("group").agg(
        F.min(documents.position()).alias("first")
    )
    return lookup(grouped, first_docs, ["group"]).select(
        *DOCUMENT_KEYS,
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (documents.position() == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate group, preserving all columns."""
    kept_keys = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("kept")
        .select(*DOCUMENT_KEYS)
    )
    rows = docs.select(*documents.key(), F.struct("*").alias("row"))
    # Union and aggregate to select the kept documents and deduplicate their rows in one shuffle.
    flagged = rows.unionByName(
        kept_keys.withColumn("kept", F.lit(True)), allowMissingColumns=True
    )
    deduped = flagged.groupBy(*DOCUMENT_KEYS).agg(
        F.any_value("row", True).alias("row"), F.bool_or("kept").alias("kept")
    )
    return deduped.filter("kept").select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Build (``node``, ``neighbour``) edges that transitively connect matching distinct nodes."""
    if not 0 <= max_distance <= 3:
        raise ValueError("the index finds distances of 0 to 3 bits")
    shards = list(combinations(range(4), 4 - max_distance))
    is_indexed = np.array(
        [[byte_pos // 2 not in shard for byte_pos in range(8)] for shard in shards]
    )
    shard_key_bytes = 8 - 2 * max_distance

    def find_edges(batch: pa.RecordBatch, tile_ids: np.ndarray) -> pa.RecordBatch:
        node = batch["node"].to_numpy()
        side = batch["side"].to_numpy()
        row, byte_pos = is_indexed[batch["bucket"].to_numpy() >> 56].nonzero()
        byte = node[row] >> 8 * byte_pos & 0xFF
        left, right = _generate_posting_pairs(
            (tile_ids[row] * 8 + byte_pos) * 256 + byte, row
        )
        pairs, counts = np.unique(left * len(node) + right, return_counts=True)
        left, right = np.divmod(
            pairs[shard_key_bytes + counts >= 8 - max_distance], len(node)
        )
        distance = np.bitwise_count((node[left] ^ node[right]).view(np.uint64))
        is_match = (distance <= max_distance) & (side[left] + side[right] == 0)
        root = node[find_component_roots(len(node), left[is_match], right[is_match])]
        return pa.record_batch(
            {"node": node[node != root], "neighbour": root[node != root]}
        )

    byte_pairs = [
        F.shiftright("node", 16 * pair).bitwiseAND(0xFFFF) for pair in range(4)
    ]
    buckets = (
        F.shiftrightunsigned(F.xxhash64(*(byte_pairs[pair] for pair in shard)), 8)
        + (shard_id << 56)
        for shard_id, shard in enumerate(shards)
    )
    bucketed = fingerprints.select("node", F.explode(F.array(*buckets)).alias("bucket"))
    edges = map_tiles(
        replicate_to_tiles(bucketed, slice_rows),
        find_edges,
        "node long, neighbour long",
    )
    return materialize(edges)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash by bitwise majority vote over the shingle hashes."""
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(votes > len(hashes) // 2), "little", signed=True)


def _generate_posting_pairs(
    keys: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (earlier, later) row pairs in each posting list. ``rows`` must be ascending."""
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    pair_counts = np.searchsorted(keys, keys, side="right") - np.arange(len(keys)) - 1
    left = np.repeat(np.arange(len(keys)), pair_counts)
    offsets = (
        np.arange(len(left))
        - np.repeat(pair_counts.cumsum() - pair_counts, pair_counts)
        + 1
    )
    return rows[left], rows[left + offsets]
