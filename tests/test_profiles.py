"""Tests for team profiles against hand-calculated expected values."""

from fractions import Fraction
from itertools import product

import pytest

from hashmark.analytics.plays import REQUIRED_COLUMNS, prepare
from hashmark.analytics.profiles import (
    DEFENSE_MEASURES,
    MEASURES,
    OFFENSE_MEASURES,
    compute_team_measures,
    profile_teams,
    with_display_names,
)
from hashmark.functions.football import (
    FAILURE_TYPES,
    PlayRules,
    is_passing_down,
    is_standard_down,
)
from hashmark.plans.plays import prepare_plays
from hashmark.plans.teams import team_profiles
from tests.builders import feed, make_df, play
from tests.compare import collect_dicts, final_plan, collect_by_key

PLAYS_SCHEMA = """id int, offense string, defense string, away string, period int, offense_score int,
    defense_score int, yard_line int, down int, distance int, yards_gained int, play_type string,
    play_text string, ppa double, extra string"""

# Team D appears only on defense and team E only on offense. No measure uses the last column.
PLAYS = [
    (1, "A", "B", "B", 1, 50, 0, 25, 1, 10, 5, "Rush", "x run", 0.5, "e"),
    (2, "A", "B", "B", 2, 36, 0, 30, 2, 10, 7, "Pass Reception", "x pass", 1.5, "e"),
    (3, "A", "B", "B", 2, 37, 0, 30, 1, 10, 9, "Rush", "x run", 1.0, "e"),
    (4, "A", "C", "A", 3, 0, 26, 100, 3, 4, 3, "Rush", "x run", -0.5, "e"),
    (5, "A", "C", "A", 3, 0, 27, 50, 1, 10, 9, "Rush", "x run", 1.0, "e"),
    (
        6,
        "B",
        "A",
        "B",
        4,
        20,
        0,
        0,
        4,
        0,
        1,
        "Rushing Touchdown",
        "x 1 Yd Run",
        2.0,
        "e",
    ),
    (7, "B", "A", "B", 4, 21, 0, 50, 1, 10, 9, "Rush", "x run", 1.0, "e"),
    (8, "B", "A", "B", 5, 0, 0, 50, 1, 10, 9, "Rush", "x run", 1.0, "e"),
    (9, "B", "A", "A", 1, 0, 0, 95, 1, 10, 4, "Rush", "x run", 0.25, "e"),
    (
        10,
        "B",
        "C",
        "C",
        1,
        0,
        0,
        40,
        3,
        5,
        20,
        "Pass Interception Return",
        "x pass",
        -2.0,
        "e",
    ),
    (
        11,
        "B",
        "C",
        "C",
        1,
        0,
        0,
        40,
        1,
        10,
        0,
        "Pass Interception",
        "x pass",
        -2.0,
        "e",
    ),
    (
        12,
        "C",
        "A",
        "A",
        1,
        0,
        0,
        50,
        2,
        8,
        9,
        "Fumble Recovery (Own)",
        "x run",
        0.75,
        "e",
    ),
    (
        13,
        "C",
        "D",
        "D",
        1,
        0,
        0,
        50,
        2,
        7,
        7,
        "Pass Reception",
        "Brunson pass",
        1.0,
        "e",
    ),
    (14, "C", "D", "D", 1, 0, 0, 50, 1, 10, 9, "Rush", "x run", None, "e"),
    (15, "C", "D", "D", 1, 0, 0, 50, 1, 10, 9, "Rush", "x run", 1.0, None),
    (16, "E", "D", "D", 1, 0, 0, 50, 0, 10, 10, "Rush", "x run", 1.0, "e"),
    (17, "E", "B", "B", 1, 0, 0, 50, 1, 10, -7, "Sack", "x sacked", -1.0, "e"),
    (18, "E", "B", "B", 1, 0, 0, 50, 4, 10, 40, "Punt", "x punt", 0.0, "e"),
]

EXPECTED_PROFILES = """
    team                 A    B    C    E
    offense_success      2/3  2/3  1/2  0
    o_success_rank       7/8  7/8  1/2  1/4
    passing_o_success    1    1    1    -
    pass_o_success_rank  2/3  2/3  2/3  -
    rushing_o_success    1/2  0    1/2  0
    rush_o_success_rank  7/8  3/8  7/8  3/8
    offense_isoppp       1    0    1    -
    o_isoppp_rank        5/6  1/3  5/6  -
    pass_o_isoppp        3/2  -2   1    -
    pass_o_isoppp_rank   1    1/3  2/3  -
    rush_o_isoppp        1/2  -    1    -
    rush_o_isoppp_rank   1/2  -    1    -
    std_downs_run_rate   1    1/2  1    0
    pass_downs_run_rate  0    0    1    -
    defense_success      1/3  2/3  1/2  -
    d_success_rank       1/4  1    5/8  -
    passing_d_success    -    1    1    -
    pass_d_success_rank  -    2/3  2/3  -
    rushing_d_success    0    1    0    -
    rush_d_success_rank  3/8  1    3/8  -
    defense_isoppp       2    1    -2   -
    d_isoppp_rank        1    5/8  1/4  -
    pass_d_isoppp        -    3/2  -2   -
    pass_d_isoppp_rank   -    1    1/3  -
    rush_d_isoppp        -    1/2  -    -
    rush_d_isoppp_rank   -    1/2  -    -
"""


@pytest.fixture(scope="module")
def plays(spark):
    return make_df(spark, PLAYS_SCHEMA, PLAYS)


def test_prepare_filters_cleans_and_labels_plays(plays):
    rows = (
        prepare(plays)
        .select("id", "yard_line", "distance", "success", "run_attempt")
        .collect()
    )
    assert sorted(rows) == [
        (1, 25, 10, 1, 1),
        (2, 30, 10, 1, 0),
        (4, 1, 4, 0, 1),
        (6, 99, 1, 1, 0),
        (9, 5, 10, 0, 1),
        (10, 40, 5, 1, 0),
        (12, 50, 8, 0, 1),
        (13, 50, 7, 1, 1),
        (16, 50, 10, 0, 1),
        (17, 50, 10, 0, 0),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_profiles_match_expected_values_and_are_sorted_by_team(plays, partitions):
    (_, *teams), *measure_rows = (
        line.split() for line in EXPECTED_PROFILES.strip().splitlines()
    )
    profiles = profile_teams(plays.repartition(partitions)).toArrow().to_pydict()
    assert list(profiles) == ["team", *(name for name, *_ in measure_rows)]
    assert profiles["team"] == teams
    for name, *values in measure_rows:
        expected = [
            None if value == "-" else float(Fraction(value)) for value in values
        ]
        assert profiles[name] == pytest.approx(expected), name


def test_prepare_allows_nulls_outside_subset(plays):
    plays_by_id = collect_by_key(prepare(plays, subset=REQUIRED_COLUMNS), "id")
    assert 15 in plays_by_id and 14 not in plays_by_id


def test_prepare_applies_custom_rules(plays):
    failure_types = (*FAILURE_TYPES, "Pass Interception Return")
    rules = PlayRules(
        failure_types=failure_types, margin_limits=(37, 26, 20), run_keyword="Run"
    )
    plays_by_id = collect_by_key(prepare(plays, rules), "id")
    assert (
        plays_by_id[10]["success"],
        plays_by_id[6]["run_attempt"],
        3 in plays_by_id,
    ) == (0, 1, True)


def test_extreme_values_do_not_overflow(spark):
    max_int = 2**31 - 1
    rows = [
        play(1, yard_line=max_int, distance=max_int),
        play(2, period=2, offense_score=max_int, defense_score=-max_int),
    ]
    actual = collect_dicts(
        prepare(feed(spark, "plays", rows)).select("play_id", "yard_line")
    )
    assert actual == [{"play_id": 1, "yard_line": 100 - max_int}]


def test_means_that_differ_only_by_summation_order_tie(spark):
    ppa_by_team = {"A": [0.1, 0.2, 0.3], "B": [0.3, 0.2, 0.1]}
    rows = [
        play(1, offense=team, ppa=ppa)
        for team, values in ppa_by_team.items()
        for ppa in values
    ]
    ranked_df = compute_team_measures(
        prepare(feed(spark, "plays", rows).coalesce(1)), ["offense_isoppp"]
    )
    assert [row["o_isoppp_rank"] for row in collect_dicts(ranked_df)] == [0.75, 0.75]


@pytest.mark.parametrize(
    "names", [OFFENSE_MEASURES, DEFENSE_MEASURES], ids=["offense", "defense"]
)
def test_rates_are_between_zero_and_one_and_ranks_have_expected_sum(
    spark, medium_data, names
):
    measures_pdf = compute_team_measures(
        prepare_plays(spark, medium_data), names
    ).toPandas()
    for name in names:
        if "isoppp" not in name:
            assert measures_pdf[name].dropna().between(0, 1).all()
        if rank_column := MEASURES[name].rank:
            assert measures_pdf[rank_column].sum() == pytest.approx(
                (measures_pdf[name].count() + 1) / 2
            )


def test_every_positive_down_is_either_standard_or_passing(spark):
    situations_df = make_df(
        spark, "down int, distance int", product(range(-1, 6), range(-2, 12))
    )
    match_count = is_standard_down().cast("int") + is_passing_down().cast("int")
    assert all(
        count == (down >= 1)
        for down, count in situations_df.select("down", match_count).collect()
    )


def test_missing_required_columns_raise_value_error(plays):
    with pytest.raises(ValueError, match="down, ppa"):
        profile_teams(plays.drop("ppa", "down"))


def test_display_names_have_spaces(plays):
    names = with_display_names(profile_teams(plays)).columns
    assert names[:3] == ["team", "offense success", "o success rank"]
    assert not any("_" in name for name in names)


def test_all_measures_use_one_scan_and_one_shuffle(spark, small_data):
    plan = final_plan(
        compute_team_measures(prepare_plays(spark, small_data), ranked=False)
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_ranks_use_materialized_means_and_avoid_single_partition(spark, small_data):
    profiles_df = team_profiles(spark, small_data)
    assert not any(path.endswith("/plays.parquet") for path in profiles_df.inputFiles())
    plan = final_plan(profiles_df)
    assert "SinglePartition" not in plan and "Python" not in plan
