"""Tests for size-balanced sharding that keeps each group in a single shard."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hashmark.llm import jobs
from hashmark.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    document_size,
    write_shards,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_dicts
from tests.llm.corpora import (
    corpus,
    preserves_extra_columns,
    sort_null_safe,
    random_text,
    to_sorted_tuples,
)


def validate_and_get_shard_sizes(rows, group_key):
    """Assert that no group is split across shards and slots are contiguous; return shard sizes."""
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        shards_by_group[group_key(row)].add(row["shard"])
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize(
    ("sizes", "parts", "expected"),
    [
        ([8, 7, 6, 5, 4], 2, [16, 14]),
        ([8, 7, 6, 5, 4], 3, [11, 11, 8]),
        ([5, 5], 4, [5, 5]),
        ([3, 1, 2], 1, [6]),
        ([], 3, []),
    ],
)
def test_differencing_matches_known_partitions(sizes, parts, expected):
    assert (
        np.bincount(partition_by_differencing(sizes, parts), sizes).tolist() == expected
    )


def test_shard_manifest_balances_documents_across_forty_shards(
    spark, medium_data, medium_texts
):
    rows = collect_dicts(jobs.shard_manifest(spark, medium_data))
    assert to_sorted_tuples(
        rows, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_null_safe(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in medium_texts.items()
    )
    sizes = validate_and_get_shard_sizes(rows, lambda row: medium_texts[row["doc_id"]])
    assert set(sizes) == set(range(40)) and max(sizes.values()) < 1.002 * min(
        sizes.values()
    )


def test_multilevel_sharding_balances_skewed_groups_deterministically(spark):
    rng = random.Random(1)
    rows = [(n, n, int(rng.lognormvariate(6, 1))) for n in range(20_000)]
    rows += [(20_000 + n, -1, 1000) for n in range(10_000)] + [(-2, -2, 2_000_000)]
    input_df = make_df(spark, "id long, family long, size long", rows)

    def run_sharding(df):
        return assign_shards(df, 6, F.col("size"), F.col("family"), items_per_part=16)

    actual = run_sharding(input_df).toArrow()
    *other_sizes, max_size = sorted(
        validate_and_get_shard_sizes(
            actual.to_pylist(), lambda row: row["family"]
        ).values()
    )
    assert max_size == 10_000_000 and other_sizes[-1] < 1.002 * other_sizes[0]
    assert_same_rows(run_sharding(input_df.repartition(5)), actual)


def test_writes_edge_case_rows_to_shard_partitions(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, "é"), (3, "é"), (3, "é"), (5, "e")]
    rows += [(4, random_text(1, 200_000))]
    write_shards(corpus(spark, rows), str(tmp_path / "shards"), 40)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(
        collect_dicts(stored_df), "doc_id", "text"
    ) == sort_null_safe(rows)
    assert preserves_extra_columns(collect_dicts(stored_df))
    sizes = validate_and_get_shard_sizes(
        collect_dicts(stored_df.withColumn("size", document_size())),
        lambda row: row["text"] or "",
    )
    assert [sizes[shard] for shard in range(1, 5)] == [54, 32, 17, 0]
    assert assign_shards(
        corpus(spark, []), 40, document_size(), F.col("text")
    ).isEmpty()
