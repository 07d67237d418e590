"""Test nearest neighbours, clustering and fuzzy matching against brute-force results."""

import random
import re
import sys
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from hashmark.analytics.styles import RANK_COLUMNS, STYLE_MEASURES
from hashmark.functions.text import normalize_name
from hashmark.operators.clustering import cluster
from hashmark.operators.neighbours import CELL_POINTS, PROBES, Grid, nearest_neighbours
from hashmark.operators.similar_text import find_fuzzy_matches
from hashmark.plans import load_job_sql, teams
from tests.builders import make_df
from tests.compare import collect_dicts, collect_by_key, run_sql


def assert_nearest_neighbours(result, points, k):
    result = collect_by_key(result, "year", "team", "place")
    expected_rows = 0
    for (year, team), point in points.items():
        distances = {
            key: np.linalg.norm(point - p)
            for key, p in points.items()
            if key[1] != team
        }
        expected = sorted(distances.values())[:k]
        rows = [result[year, team, rank + 1] for rank in range(len(expected))]
        actual = {
            (row["similar_year"], row["similar_team"]): row["distance"] for row in rows
        }
        assert list(actual.values()) == pytest.approx(expected, abs=1e-12)
        assert [distances[key] for key in actual] == pytest.approx(expected, abs=1e-12)
        expected_rows += len(expected)
    assert len(result) == expected_rows


def load_season_vectors(data_dir, columns):
    profiles = run_sql(load_job_sql("team_profiles_by_season"), data_dir).to_pylist()
    vectors = {
        (row["year"], row["team"]): [row[name] for name in columns] for row in profiles
    }
    return {
        key: np.array(vector) for key, vector in vectors.items() if None not in vector
    }


@pytest.mark.parametrize(
    ("size", "cell_points"), [(240, 30), (12, 3), (3, 100), (0, 100)]
)
def test_neighbours_are_exact_when_all_cells_are_probed(
    spark, configure, size, cell_points
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = np.random.default_rng(9)
    points = {
        (n % 2, f"t{n // 2}"): rng.integers(0, 9, 3) / 8 if n % 3 else np.full(3, 0.5)
        for n in range(size)
    }
    schema = "year int, team string, x double, y double, z double"
    df = make_df(spark, schema, [(*key, *point) for key, point in points.items()])
    result = nearest_neighbours(
        df, ["year", "team"], ["x", "y", "z"], 5, "team", cell_points
    )
    assert_nearest_neighbours(result, points, 5)


def test_neighbours_are_exact_for_large_integer_coordinates(spark):
    points = {(1, f"t{n}"): np.array([10**9 + n * n]) for n in range(12)}
    df = make_df(
        spark, "year int, team string, x int", [(*key, *x) for key, x in points.items()]
    )
    assert_nearest_neighbours(
        nearest_neighbours(df, ["year", "team"], ["x"], 2, "team"), points, 2
    )


def generate_correlated_ranks(size):
    """Generate twelve rank features in four correlated groups of three, as in a team profile."""
    rng = np.random.default_rng(15)
    values = rng.normal(size=(size, 4)).repeat(3, axis=1) + rng.normal(size=(size, 12))
    return values.argsort(axis=0).argsort(axis=0) / size


def test_candidate_count_and_error_stay_bounded_as_dataset_grows():
    mean_candidate_counts = []
    for size in (30_000, 300_000):
        points = generate_correlated_ranks(size)
        grid = Grid.fit(points[:10_000], size / CELL_POINTS)
        assigned_cells = grid.nearest_cells(points, 1)[:, 0]
        within_tolerance = []
        counts = []
        for point, cells in zip(points, grid.nearest_cells(points[:100], PROBES)):
            distances = np.linalg.norm(points - point, axis=1)
            mask = np.isin(assigned_cells, cells)
            within_tolerance.append(
                np.sort(distances[mask])[1:6] <= 1.1 * np.sort(distances)[1:6]
            )
            counts.append(mask.sum())
        assert np.mean(within_tolerance) >= 0.95
        mean_candidate_counts.append(np.mean(counts))
    assert (
        mean_candidate_counts[1]
        < 1.25 * mean_candidate_counts[0]
        < 1.5 * CELL_POINTS * PROBES
    )


def test_approximate_neighbours_have_exact_distances_and_bounded_error(spark):
    points = generate_correlated_ranks(2000)
    feature_columns = [f"x{axis}" for axis in range(12)]
    schema = ", ".join(["team int", *(f"{name} double" for name in feature_columns)])
    df = make_df(spark, schema, [(team, *point) for team, point in enumerate(points)])
    result = nearest_neighbours(
        df, ["team"], feature_columns, 5, "team", cell_points=16
    ).toPandas()
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    assert (
        len(result)
        == len(result.drop_duplicates(["team", "similar_team"]))
        == 5 * len(points)
    )
    assert np.allclose(
        result.distance, distances[result.team, result.similar_team], atol=1e-12
    )
    assert (
        result.distance <= 1.1 * np.sort(distances)[result.team, result.place]
    ).mean() >= 0.95


def test_returns_k_neighbours_when_probed_cells_have_no_other_points(spark):
    df = make_df(spark, "team int, x double", [(n, float(n)) for n in range(32)])
    result = nearest_neighbours(df, ["team"], ["x"], 5, "team", cell_points=1, probes=1)
    assert len(collect_by_key(result, "team", "similar_team")) == 5 * 32


def test_similar_teams_match_brute_force(spark, medium_data):
    result = teams.similar_teams(spark, medium_data)
    assert_nearest_neighbours(result, load_season_vectors(medium_data, RANK_COLUMNS), 5)


def test_style_clusters_are_compact_with_correct_centroid_distances(spark, medium_data):
    points = load_season_vectors(medium_data, STYLE_MEASURES)
    result = collect_by_key(
        teams.team_style_clusters(spark, medium_data), "year", "team"
    )
    assert result.keys() == points.keys()
    matrix = np.array(list(points.values()))
    matrix = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)
    styles = np.array([result[key]["style"] for key in points])
    assert set(styles) == set(range(5))

    centroids = np.array([matrix[styles == style].mean(axis=0) for style in range(5)])
    distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    expected = distances[np.arange(len(styles)), styles]
    assert [result[key]["centre_distance"] for key in points] == pytest.approx(
        expected, abs=1e-9
    )
    assert (distances.argmin(axis=1) == styles).mean() >= 0.95
    assert (expected**2).sum() <= 0.75 * (matrix**2).sum()


def test_clusters_do_not_depend_on_row_order(spark):
    rng = random.Random(10)
    rows = [(n, rng.random(), rng.random()) for n in range(200)]

    def assign_clusters(df):
        return dict(
            cluster(df, ["id"], ["x", "y"], 5).select("id", "cluster").collect()
        )

    schema = "id int, x double, y double"
    shuffled_df = make_df(spark, schema, rows[::-1]).repartition(3)
    assert assign_clusters(make_df(spark, schema, rows)) == assign_clusters(shuffled_df)


@pytest.mark.parametrize(
    "values", [[0.0] * 60 + [0.001, 0.1, 10.0, 1000.0], [1.0, 1.0, 2.0], [3.0], []]
)
def test_at_most_k_distinct_points_get_one_cluster_each(spark, values):
    points = [(n, x, 0.1) for n, x in enumerate([*values, None, float("inf")])]
    df = make_df(spark, "id int, x double, y double", points)
    result = collect_dicts(cluster(df, ["id"], ["x", "y"], 5))
    assert len({row["cluster"] for row in result}) == len(set(values))
    assert [row["centre_distance"] for row in result] == pytest.approx(
        [0] * len(values), abs=1e-9
    )


def test_clustering_ignores_feature_whose_variance_overflows(spark):
    points = [(n, float(n % 2), (n % 3 - 1) * 1e300) for n in range(12)]
    result = cluster(
        make_df(spark, "id int, x double, y double", points), ["id"], ["x", "y"], 2
    )
    assert [row.centre_distance for row in result.collect()] == pytest.approx(
        [0] * 12, abs=1e-9
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
    return row[-1]


def test_fuzzy_matching_finds_all_pairs_within_max_edit_distance(spark):
    rng = random.Random(11)

    def apply_random_edits(word):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(word) + 1)
            word = (
                word[:index]
                + rng.choice(["", *"abc"])
                + word[index + rng.randrange(2) :]
            )
        return word

    left = {
        "".join(rng.choices("abc", k=length)) for length in [*range(1, 19)] * 5 + [90]
    }
    right = {apply_random_edits(word) for word in left for _ in range(12)}
    result = find_fuzzy_matches(
        make_df(
            spark,
            "team string, name string",
            [("A", word) for word in left] + [("B", "a")],
        ),
        make_df(spark, "team string, name string", [("A", word) for word in right] * 2),
        ["team"],
        "name",
    )
    candidates = ((a, b) for a in left for b in right if abs(len(a) - len(b)) <= 2)
    expected = [
        ("A", a, b, edits) for a, b in candidates if (edits := edit_distance(a, b)) <= 2
    ]
    assert sorted(result.collect()) == sorted(expected)


def test_normalize_name_matches_canonical_decomposition_for_all_of_unicode(spark):
    characters = [
        chr(n) for n in range(1, sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF
    ]
    names = [
        "".join(characters[start : start + 4096])
        for start in range(0, len(characters), 4096)
    ]
    df = make_df(spark, "name string", [(name,) for name in names])
    for name, normalized in df.withColumn(
        "plain", normalize_name(F.col("name"))
    ).collect():
        assert (
            normalized
            == re.sub("[^A-Za-z]", "", unicodedata.normalize("NFD", name)).lower()
        )
