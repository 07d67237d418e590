"""Tests for near-duplicate embedding detection, checked against all-pairs cosine similarity."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from hashmark.llm import jobs
from hashmark.llm.embeddings import LshTables, find_near_duplicate_vectors
from tests.builders import NAN, make_df
from tests.llm.corpora import sort_null_safe, reference_components


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = unit(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def create_vectors_df(spark, rows):
    df = make_df(spark, "vec_id long, embedding array<double>", rows).repartition(3)
    return df.selectExpr(
        "*", "1 AS node", "2 AS vector", "3 AS copies", "4 AS component_id"
    )


def brute_force_duplicate_groups(matrix):
    adjacency = (unit(matrix) @ unit(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    groups = reference_components(range(len(matrix)), np.argwhere(adjacency).tolist())
    return [(n, adjacency[n].sum(), group, n == group) for n, group in groups.items()]


def test_sample_embedding_groups_match_brute_force(spark, medium_data):
    table = pq.read_table(f"{medium_data}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_duplicate_groups(np.array(table["embedding"].to_pylist()))
    assert sorted(jobs.embedding_groups(spark, medium_data).collect()) == expected


@pytest.mark.parametrize("slice_rows", [512, 40])
def test_counts_each_link_once_with_skewed_clusters(spark, slice_rows):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(100, 24)))
    hot_cluster = make_vectors_at_cosine(base[[0] * 150], 0.955, rng)
    above_threshold, below_threshold = (
        make_vectors_at_cosine(base, cosine, rng) for cosine in (0.9001, 0.8999)
    )
    matrix = np.vstack(
        [
            base,
            hot_cluster,
            above_threshold * 7,
            below_threshold,
            hot_cluster[:20],
            hot_cluster[:5],
        ]
    )
    vectors = create_vectors_df(spark, enumerate(matrix.tolist()))
    result = find_near_duplicate_vectors(
        vectors, recall=1 - 1e-7, slice_rows=slice_rows
    )
    assert sorted(result.collect()) == brute_force_duplicate_groups(matrix)


@pytest.mark.parametrize("points", [10, 10**5, 10**9])
def test_tuned_lsh_tables_meet_recall_and_limit_false_positives(points):
    rng = np.random.default_rng(2)
    tables = LshTables.tuned(points, 0.9, 0.99, seed=0)
    unit_vectors = unit(rng.normal(size=(2000, 64)))
    buckets = tables.buckets(unit_vectors)
    neighbor_buckets = tables.buckets(make_vectors_at_cosine(unit_vectors, 0.9, rng))
    assert (buckets == neighbor_buckets).any(axis=1).mean() >= 0.975
    assert (buckets[1:] == buckets[:-1]).mean() * points <= 5000


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [float("inf"), 1.0],
    ] * 2
    expected = [(n, vector, 0, n) for n, vector in enumerate(invalid_vectors)]
    expected += [
        (20, [1e300, 0.0], 3, 20),
        (21, [1e-300, -0.0], 3, 20),
        (21, [1e-300, 0.0], 3, 20),
    ]
    expected += [
        (None, [2.0, 0.1], 3, 20),
        (22, [1.0, 0.0, 0.0], 0, 22),
        (None, [-1.0], 0, None),
    ]
    expected += [(23, [1.0] * 5000, 1, 23), (24, [2.0] * 5000, 1, 23)]
    result = find_near_duplicate_vectors(
        create_vectors_df(spark, [row[:2] for row in expected])
    )
    assert sort_null_safe(map(tuple, result.collect())) == sort_null_safe(
        (n, num_links, group, n == group) for n, _, num_links, group in expected
    )
    assert find_near_duplicate_vectors(create_vectors_df(spark, [])).isEmpty()


def test_result_is_independent_of_lsh_table_batch_size(spark):
    rng = np.random.default_rng(5)
    centroids = rng.standard_normal((20, 16)).repeat(10, axis=0)
    points = centroids + 0.3 * rng.standard_normal(centroids.shape)
    vectors = make_df(
        spark, "vec_id long, embedding array<double>", enumerate(points.tolist())
    )
    multi_pass, single_pass = (
        sorted(find_near_duplicate_vectors(vectors, tables_at_once=count).collect())
        for count in (2, 1000)
    )
    assert multi_pass == single_pass and sum(row.n_links for row in single_pass) > 500
