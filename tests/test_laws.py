"""Tests for invariants within and across job outputs, using fuzzed feeds."""

from collections import Counter

import pytest

from hashmark.plans import all_jobs
from tests.builders import write_feeds
from tests.chaos import generate_fuzzed_feeds
from tests.compare import assert_same_rows, collect_dicts, collect_by_key

JOBS = all_jobs()


@pytest.fixture(scope="module")
def feeds():
    return generate_fuzzed_feeds(seed=2)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory, feeds):
    """Return a function that runs a job on the fuzzed feeds, with optional feed overrides."""
    baseline_dir = write_feeds(tmp_path_factory.mktemp("feeds"), **feeds)

    def run_job(name, **overrides):
        if not overrides:
            return JOBS[name](spark, baseline_dir)
        return JOBS[name](
            spark, write_feeds(tmp_path_factory.mktemp("feeds"), **feeds | overrides)
        )

    return run_job


def sum_by_key(rows, value_column, *keys):
    sums = Counter()
    for row in rows:
        sums[tuple(row[key] for key in keys)] += row[value_column]
    assert sums
    return sums


def test_situational_grouping_sets_have_equal_play_counts(run):
    rows_by_grouping_set = {}
    for row in collect_dicts(run("situational_splits")):
        grouping_set = tuple(
            row[name] != "all" for name in ("down", "distance_band", "field_zone")
        )
        rows_by_grouping_set.setdefault(grouping_set, []).append(row)
    counts = [
        sum_by_key(rows, "play_count", "year", "team")
        for rows in rows_by_grouping_set.values()
    ]
    assert counts == [counts[0]] * 4


def test_offensive_and_defensive_play_counts_match_per_game(run):
    rows = collect_dicts(run("team_game_efficiency"))
    assert sum_by_key(rows, "off_plays", "game_id") == sum_by_key(
        rows, "def_plays", "game_id"
    )


def test_later_weeks_never_change_earlier_profiles(run, feeds):
    full_df = run("weekly_profile_updates")
    last_week = full_df.groupBy().max("week").first()[0]
    earlier_plays = [play for play in feeds["plays"] if play["week"] < last_week]
    earlier_profiles = run("weekly_profile_updates", plays=earlier_plays).toArrow()
    assert earlier_profiles.num_rows > 0
    assert_same_rows(earlier_profiles, full_df.filter(full_df.week < last_week))


def test_audit_counts_reconcile_with_prepared_plays(run):
    outcomes = collect_dicts(run("play_filter_audit"))
    prepared_count = run("prepare_plays").count()
    assert all(
        share == pytest.approx(1)
        for share in sum_by_key(outcomes, "share", "year").values()
    )
    assert sum_by_key(outcomes, "row_count", "outcome")[("kept",)] == prepared_count
    columns = ("pass_only", "run_only", "both_words", "neither_word")
    assert (
        sum(
            row[name]
            for row in collect_dicts(run("play_keyword_audit"))
            for name in columns
        )
        == prepared_count
    )


def test_standings_are_zero_sum_per_season(run):
    rows = collect_dicts(run("team_standings"))
    assert sum_by_key(rows, "wins", "year") == sum_by_key(rows, "losses", "year")
    assert not any(sum_by_key(rows, "point_margin", "year").values())


def test_league_fourth_down_attempts_match_expected_total(run):
    rows = collect_dicts(run("fourth_down_decisions"))
    for row in rows:
        decisions = row["punts"] + row["kicks"] + row["attempts"]
        row["expected"] = row["expected_attempt_rate"] * decisions
    attempts, expected = (
        dict(sum_by_key(rows, name, "year")) for name in ("attempts", "expected")
    )
    assert expected == pytest.approx(attempts)


@pytest.mark.parametrize(
    ("name", "feed", "key"),
    [
        ("returning_usage", "player_usage", ["year", "team"]),
        ("garbage_time_usage_shift", "player_usage", ["year", "team", "player_id"]),
        ("reconcile_player_yards", "play_stats", ["game_id", "player_id", "stat"]),
        ("recruit_outcomes", "player_recruiting", ["position", "tier"]),
        ("pending_game_fetches", "games", ["game_id", "dataset"]),
    ],
)
def test_duplicate_feed_rows_do_not_change_output(run, feeds, name, feed, key):
    result_df = run(name, **{feed: feeds[feed] * 2})
    assert collect_by_key(result_df, *key)
    assert_same_rows(result_df, run(name))
