"""Tests for scan and shuffle counts in the physical plans of selected jobs."""

import re

from hashmark.plans import box_scores, games, plays


def count_plan_operators(df):
    """Return the scan, shuffle and broadcast counts in the plan before adaptive query execution."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    patterns = ("FileScan", r"\bExchange", "BroadcastExchange")
    return tuple(len(re.findall(pattern, plan)) for pattern in patterns)


def test_player_sections_are_matched_without_a_shuffle(spark, small_data):
    assert count_plan_operators(box_scores.player_box_scores(spark, small_data)) == (
        1,
        0,
        0,
    )


def test_current_plays_need_no_broadcast_and_shuffle_wide_rows_once(
    spark, configure, small_data
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert count_plan_operators(plays.current_plays(spark, small_data)) == (2, 3, 0)


def test_older_versions_are_dropped_before_the_shuffle(spark, small_data):
    plan = (
        plays.current_plays(spark, small_data)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(
        r"Exchange hashpartitioning\(play_id.*\n.*WindowGroupLimit.*1, Partial", plan
    )


def test_matchups_compute_current_games_once(spark, small_data):
    matchups_df = games.pregame_matchups(spark, small_data)
    assert not any(path.endswith("/games.parquet") for path in matchups_df.inputFiles())
    assert count_plan_operators(matchups_df)[1] <= 11
