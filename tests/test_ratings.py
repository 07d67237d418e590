"""Tests for ratings and drive outcome probabilities against dense, single-node reference solutions."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from hashmark.analytics import elo
from hashmark.plans import plays, ratings, load_job_sql
from tests.builders import feed, game, play, write_feeds
from tests.chaos import generate_fuzzed_feeds
from tests.compare import collect_by_key, run_sql


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    feeds = generate_fuzzed_feeds(seed=4)
    play_rows = [
        *feeds["plays"],
        play(-1, offense="Only attacks", defense="Only defends"),
    ]
    game_rows = [
        *feeds["games"],
        game(-1, "Unbeaten", "Winless"),
        game(-2, "Tied", "Tied too", 3, 3),
    ]
    return write_feeds(
        tmp_path_factory.mktemp("chaos"), games=game_rows, plays=play_rows
    )


@pytest.fixture(scope="module")
def results(data):
    team_games_pdf = run_sql(load_job_sql("team_game_results"), data).to_pandas()
    return team_games_pdf.assign(
        margin=team_games_pdf.points_for - team_games_pdf.points_against
    )


def one_hot_encode(values, categories):
    return (values.to_numpy()[:, None] == np.array(categories, dtype=object)).astype(
        float
    )


def assert_ratings_close(actual, expected):
    actual = {
        key: tuple(row.values())[2:]
        for key, row in collect_by_key(actual, "year", "team").items()
    }
    assert actual.keys() == expected.keys()
    for key, values in expected.items():
        approx_values = (
            None if v is None else pytest.approx(v, rel=1e-9, abs=1e-12) for v in values
        )
        assert actual[key] == tuple(approx_values), key


def test_margin_ratings_match_linear_system_solution(spark, data, results):
    expected = {}
    for year, season in results.groupby("year"):
        teams = sorted(set(season.team))
        team_matrix = one_hot_encode(season.team, teams)
        opponent_matrix = one_hot_encode(season.opponent, teams)
        game_counts, margins = team_matrix.sum(axis=0), team_matrix.T @ season.margin
        rating = np.linalg.solve(
            np.diag(game_counts + 2) - team_matrix.T @ opponent_matrix, 200 + margins
        )
        expected |= {
            (year, t): row
            for t, row in zip(teams, zip(game_counts, margins / game_counts, rating))
        }
    assert_ratings_close(ratings.margin_ratings(spark, data), expected)


def test_win_graph_scores_match_pagerank_solution(spark, data, results):
    expected = {}
    for year, season in results.groupby("year"):
        teams, wins_pdf = sorted(set(season.team)), season[season.result == "W"]
        win_matrix = one_hot_encode(wins_pdf.team, teams).T @ one_hot_encode(
            wins_pdf.opponent, teams
        )
        wins, losses = win_matrix.sum(axis=1), win_matrix.sum(axis=0)
        transition_matrix = np.where(
            losses > 0, win_matrix / np.maximum(losses, 1), 1 / len(teams)
        )
        score = np.linalg.solve(
            np.eye(len(teams)) - 0.85 * transition_matrix, np.full(len(teams), 0.15)
        )
        expected |= {
            (year, team): row for team, row in zip(teams, zip(wins, losses, score))
        }
    assert_ratings_close(ratings.win_graph_rank(spark, data), expected)


def test_adjusted_success_matches_ridge_regression(spark, data):
    expected = {}
    for year, season in (
        run_sql(load_job_sql("prepare_plays"), data).to_pandas().groupby("year")
    ):
        teams, mean = sorted({*season.offense, *season.defense}), season.success.mean()
        design_matrix = np.hstack(
            [
                one_hot_encode(season.offense, teams),
                one_hot_encode(season.defense, teams),
            ]
        )
        normal_matrix = design_matrix.T @ design_matrix + 100 * np.eye(2 * len(teams))
        effects = np.linalg.solve(
            normal_matrix, design_matrix.T @ (season.success - mean)
        )
        counts = design_matrix.sum(axis=0)
        adjusted_rates = np.where(counts > 0, mean + effects, None)
        rows = zip(*counts.reshape(2, -1), *adjusted_rates.reshape(2, -1))
        expected |= {(year, team): row for team, row in zip(teams, rows)}
    assert_ratings_close(ratings.opponent_adjusted_success(spark, data), expected)


def test_elo_applies_weekly_updates_in_chronological_order(spark, data, results):
    current_ratings = defaultdict(lambda: 1500.0)
    expected = {}
    weeks = results.groupby(
        [results.year, results.season_type != "regular", results.week]
    )
    for (year, _, _), week in weeks:
        prior_ratings = current_ratings.copy()
        for team, games in week.groupby("team"):
            residuals = [
                {"W": 1, "T": 0.5, "L": 0}[game.result]
                - 1
                / (
                    1
                    + 10 ** ((prior_ratings[game.opponent] - prior_ratings[team]) / 400)
                )
                for game in games.itertuples()
            ]
            current_ratings[team] += 32 * np.mean(residuals)
            games_played, _, peak = expected.get((year, team), (0, None, -np.inf))
            expected[year, team] = (
                games_played + len(games),
                current_ratings[team],
                max(peak, current_ratings[team]),
            )
    assert_ratings_close(ratings.elo_ratings(spark, data), expected)


def test_elo_excludes_games_with_null_week(spark):
    games_df = feed(spark, "games", [game(1), game(2, week=None)])
    expected = {(2019, "A"): (1, 1516, 1516), (2019, "B"): (1, 1484, 1484)}
    assert_ratings_close(elo.compute_season_ratings(games_df), expected)


def test_season_projection_approximates_exact_outcome_probabilities(spark, tmp_path):
    conference_fields = {"home_conference": "East", "away_conference": "East"}
    games = [
        game(1, "C", "A", year=2018, season_type="postseason"),
        game(2, "B", "D", week=7, **conference_fields),
        game(3, "A", "E", None, None, week=2),
        game(4, "A", "B", None, None, week=8, **conference_fields),
        game(5, "B", "C", 0, 99, week=9, **conference_fields),
        game(6, "F", "G", 3, 3),
        game(7, "B", "H", None, None, year=2020, week=8),
    ]
    data_dir = write_feeds(tmp_path, games=games)
    actual = collect_by_key(ratings.season_projection(spark, data_dir), "year", "team")

    # Before week 8, B and C are rated 1516 and A 1484. B then loses to C and drops back to 1500.
    upset_prob = 1 / (1 + 10 ** (32 / 400))
    expected = {
        (2019, "A"): (0, 1, upset_prob, upset_prob, upset_prob),
        (2019, "B"): (1, 2, 2.5 - upset_prob, 1 - upset_prob / 2, (1 - upset_prob) / 2),
        (2019, "C"): (0, 1, 0.5, 0.5, 0.5),
        (2019, "D"): (0, 0, 0, 0, 0),
        **dict.fromkeys([(2019, "F"), (2019, "G")], (0, 0, 0, 0, None)),
        **dict.fromkeys([(2020, "B"), (2020, "H")], (0, 1, 0.5, 0.5, None)),
    }
    assert actual.keys() == expected.keys()
    for key, (*exact_values, winning_prob, first_place_prob) in expected.items():
        row = list(actual[key].values())
        assert row[2:5] == pytest.approx(exact_values), key
        assert row[5:] == pytest.approx(
            [winning_prob, first_place_prob], abs=0.03 if exact_values[1] else 0
        ), key


def test_drive_probabilities_match_markov_chain_solution(spark, data):
    transitions = f"""
        SELECT [
            down::VARCHAR,
            CASE WHEN distance <= 3 THEN 'short' WHEN distance <= 7 THEN 'medium' ELSE 'long' END,
            (spot // 10)::VARCHAR
        ]::VARCHAR AS state,
        lead(state, 1, result) OVER (PARTITION BY game_id, drive_number ORDER BY play_id) AS to
        FROM ({load_job_sql("snaps")}) JOIN ({load_job_sql("drive_summaries")}) USING (game_id, drive_number)
        WHERE down BETWEEN 1 AND 4 AND distance IS NOT NULL AND spot BETWEEN 1 AND 99
    """
    transitions = run_sql(transitions, data).to_pandas()
    transition_matrix = pd.crosstab(
        transitions["state"], transitions["to"], normalize="index"
    )
    transient = transition_matrix.reindex(columns=transition_matrix.index, fill_value=0)
    probs = np.linalg.solve(
        np.eye(len(transition_matrix)) - transient,
        transition_matrix[["touchdown", "field_goal"]],
    )
    expected = dict(
        zip(transition_matrix.index, zip(transitions.groupby("state").size(), *probs.T))
    )

    rows = plays.drive_touchdown_chances(spark, data).collect()
    actual = {f"[{row.down}, {row.distance_band}, {row.zone}]": row[3:] for row in rows}
    assert actual.keys() == expected.keys()
    for state, values in expected.items():
        assert actual[state] == pytest.approx(values, abs=1e-12)


def test_unreachable_outcome_has_exactly_zero_probability(spark, tmp_path):
    drive = [play(1), play(2), play(3, down=4, play_type="Field Goal Good")]
    actual = plays.drive_touchdown_chances(
        spark, write_feeds(tmp_path, plays=drive)
    ).collect()
    assert sorted(actual) == [(1, "long", 3, 2, 0.0, 1.0), (4, "long", 3, 1, 0.0, 1.0)]


@pytest.mark.parametrize(
    "job",
    [
        ratings.margin_ratings,
        ratings.win_graph_rank,
        ratings.opponent_adjusted_success,
        ratings.elo_ratings,
        ratings.season_projection,
        ratings.schedule_components,
        plays.drive_touchdown_chances,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_feeds(tmp_path, games=[], plays=[])).collect() == []
