"""Tests that sketch and bootstrap estimates stay within their documented error bounds."""

import math

import numpy as np
import pytest

from hashmark.analytics import efficiency, players
from hashmark.operators.bootstrap import draw_counts, ratio_intervals
from hashmark.operators.sketches import approx_distinct_counts, with_approximate_rank
from hashmark.plans import plays, load_job_sql, teams
from tests.builders import WEEK, feed, make_df
from tests.compare import assert_same_rows, collect_dicts, collect_by_key, run_sql

UNITS_SCHEMA = "team int, unit int, part bigint, whole bigint"


def assert_close_ranks(df, value_col, rank_col):
    for _, season in df.toPandas().sort_values(value_col).groupby("year"):
        assert (
            season[rank_col] - season[value_col].rank(pct=True)
        ).abs().max() <= 0.002
        assert (
            season[rank_col].is_monotonic_increasing
            and season[rank_col].between(0, 1).all()
        )
        assert (season.groupby(value_col)[rank_col].nunique() == 1).all()


def test_approximate_ranks_are_accurate_for_small_groups_and_many_ties(spark):
    rng = np.random.default_rng(12)
    tied_values = np.where(rng.random(60_000) < 1 / 3, 0.25, rng.normal(size=60_000))
    seasons = [
        [1.0],
        [1.0, 2.0],
        [5.0] * 7,
        [0.0, -0.0, 1.0],
        rng.random(300),
        tied_values,
    ]
    rows = [
        (year, float(value)) for year, values in enumerate(seasons) for value in values
    ]
    actual = with_approximate_rank(
        make_df(spark, "year int, x double", rows), "x", "rank", ["year"]
    )
    assert_close_ranks(actual, "x", "rank")


def test_percentiles_cover_all_current_plays_with_non_null_ppa(spark, medium_data):
    actual = plays.approx_play_percentiles(spark, medium_data)
    sql = f"SELECT play_id, year, ppa FROM ({load_job_sql('current_plays')}) WHERE ppa IS NOT NULL"
    assert_same_rows(actual.drop("ppa_rank"), run_sql(sql, medium_data))
    assert_close_ranks(actual, "ppa", "ppa_rank")


def test_gain_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = np.random.default_rng(13)
    sizes = {"one": 1, "few": 7, "some": 333, "hot": 50_000}
    gains = {
        team: {"yards": rng.geometric(0.2, size) - 3, "ppa": rng.normal(size=size)}
        for team, size in sizes.items()
    }
    rows = [
        (2019, team, *pair)
        for team, metrics in gains.items()
        for pair in zip(*metrics.values())
    ]
    prepared_df = make_df(
        spark, "year int, offense string, yards_gained int, ppa double", rows
    )
    for team, row in collect_by_key(
        efficiency.compute_gain_quantiles(prepared_df), "team"
    ).items():
        assert row["play_count"] == sizes[team]
        for column, estimate in list(row.items())[3:]:
            metric, percentile = column.split("_p")
            values = gains[team][metric]
            quantile = int(percentile) / 100
            assert estimate in values
            assert (values < estimate).sum() <= math.ceil(
                (quantile + 0.005) * sizes[team]
            )
            assert (values <= estimate).sum() >= math.floor(
                (quantile - 0.005) * sizes[team]
            )


def test_distinct_counts_merge_across_rollup_levels(spark):
    play_stats = [
        {**WEEK, "week": week, "play_id": week * 100_000 + n, "player_id": n % 9000}
        for week in (1, 2)
        for n in range(40_000)
    ]
    play_stats += [{**WEEK, "year": 2020, "play_id": 1, "player_id": None}] * 3
    actual = collect_by_key(
        players.coverage(feed(spark, "play_stats", play_stats)), "level", "year", "week"
    )
    expected = {
        ("week", 2019, 1): (40_000, 9000, 40_000),
        ("week", 2019, 2): (40_000, 9000, 40_000),
        ("week", 2020, 1): (3, 0, 1),
        ("year", 2019, -1): (80_000, 9000, 80_000),
        ("year", 2020, -1): (3, 0, 1),
        ("all", -1, -1): (80_003, 9000, 80_001),
    }
    assert actual.keys() == expected.keys()
    for key, (row_count, *distinct_counts) in expected.items():
        assert actual[key]["credit_count"] == row_count
        estimates = [actual[key]["player_count"], actual[key]["play_count"]]
        assert estimates == pytest.approx(distinct_counts, rel=0.03)


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    unique_df = spark.range(50_000, numPartitions=1)
    duplicated_df = unique_df.union(unique_df).repartition(7)
    expected, actual = (
        approx_distinct_counts(df, {"all": []}, {"ids": "id"}).first()
        for df in (unique_df, duplicated_df)
    )
    assert expected.ids == actual.ids


def test_coverage_returns_grand_total_row_for_empty_input(spark):
    actual = players.coverage(feed(spark, "play_stats", [])).collect()
    assert actual == [("all", -1, "all", -1, 0, 0, 0)]


def test_confidence_intervals_match_larger_reference_bootstrap(spark):
    rng = np.random.default_rng(14)
    sizes = [1, 1, 2, 3, 4, 5, 8, 12, 12, 30, 200] * 3 + [900, 1500]
    denominators = [rng.integers(20, 80, size) for size in sizes]
    numerators = [
        rng.binomial(denom, rng.uniform(0.2, 0.6, len(denom))) for denom in denominators
    ]
    rows = [
        (team, unit, numer, denom)
        for team in range(len(sizes))
        for unit, (numer, denom) in enumerate(zip(numerators[team], denominators[team]))
    ]
    intervals = ratio_intervals(make_df(spark, UNITS_SCHEMA, rows), ["team"])
    within_tolerance = {}
    for row in collect_dicts(intervals):
        numer, denom = numerators[row["team"]], denominators[row["team"]]
        assert (row["units"], row["ratio"]) == (len(numer), numer.sum() / denom.sum())
        assert (
            (numer / denom).min() <= row["low"] <= row["high"] <= (numer / denom).max()
        )
        sample_indices = rng.integers(len(numer), size=(10_000, len(numer)))
        ratios = numer[sample_indices].sum(axis=1) / denom[sample_indices].sum(axis=1)
        p02, p09, p91, p98 = np.quantile(
            ratios, [0.02, 0.09, 0.91, 0.98], method="inverted_cdf"
        )
        within_tolerance[row["team"]] = (
            p02 <= row["low"] <= p09 and p91 <= row["high"] <= p98
        )
    assert sum(within_tolerance.values()) >= 0.9 * len(sizes)
    assert all(within_tolerance[team] for team, size in enumerate(sizes) if size > 256)

    reordered = ratio_intervals(
        make_df(spark, UNITS_SCHEMA, rows[::-1]).repartition(3), ["team"]
    )
    assert_same_rows(reordered, intervals, tolerance=0)


def test_chunked_draw_counts_match_unchunked_resampling_distribution():
    chunks = [draw_counts(-5, 700, chunk, 256, resamples=4000) for chunk in range(3)]
    assert [counts.shape[1] for counts in chunks] == [256, 256, 188]
    assert (np.hstack(chunks).sum(axis=1) == 700).all()
    for counts in chunks:
        fraction = counts.shape[1] / 700
        assert counts.sum(axis=1).mean() == pytest.approx(700 * fraction, rel=0.01)
        assert counts.sum(axis=1).var() == pytest.approx(
            700 * fraction * (1 - fraction), rel=0.1
        )


def test_confidence_intervals_contain_exact_success_rate_per_offense(
    spark, medium_data
):
    actual = teams.success_rate_intervals(spark, medium_data)
    sql = f"""
        SELECT year, offense AS team, count(DISTINCT game_id) AS game_count,
            avg(success) AS success_rate
        FROM ({load_job_sql("prepare_plays")}) GROUP BY ALL
    """
    within_interval_df = actual.where("success_rate BETWEEN low AND high").drop(
        "low", "high"
    )
    assert_same_rows(within_interval_df, run_sql(sql, medium_data))
