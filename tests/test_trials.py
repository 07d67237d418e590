"""Test vectorized simulations that pack all trials for a team into one row."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hashmark.analytics import projection
from hashmark.operators.trials import aggregate_vectors, pack, spread, unpack
from hashmark.storage import materialize
from tests.builders import feed, make_df, game


@pytest.mark.parametrize("operation", [np.add, np.maximum])
def test_vectors_are_aggregated_across_tasks_and_batches(spark, configure, operation):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    values = np.random.default_rng(1).random((100, 5))
    names = np.array(["large"] * 90 + [None] * 9 + ["single"])
    rows = zip(names, range(100), map(pack, values))
    partitioned_df = spread(
        make_df(spark, "name string, id int, vector binary", rows), ["name", "id"]
    )
    result = dict(
        aggregate_vectors(partitioned_df, ["name"], "vector", operation).collect()
    )
    assert result.keys() == set(names)
    for name, vector in result.items():
        assert unpack(vector) == pytest.approx(operation.reduce(values[names == name]))


def test_projection_simulates_all_trials_without_materializing_per_trial_rows(
    spark, monkeypatch
):
    materialized_dfs = []
    trials = 50
    conference = "ABCD"
    pairs = [*combinations(conference, 2), *((team, "Outsider") for team in conference)]
    defaults = {"week": 9, "home_conference": "East"}
    games = [
        game(
            game_id,
            home,
            away,
            **defaults,
            away_conference="East" if away in conference else None,
        )
        for game_id, (home, away) in enumerate(pairs)
    ]

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(projection, "materialize", materialize_and_record)
    result = projection.project_seasons(
        feed(spark, "games", games), trials=trials
    ).collect()
    assert max(df.count() for df in materialized_dfs) == 2 * len(games)

    # All teams have equal ratings, so the home team wins when the hash is non-negative.
    home_win_exprs = (
        f"xxhash64({game_id}L, int(id)) >= 0" for game_id in range(len(pairs))
    )
    winning_seasons = Counter()
    first_places = Counter()
    for outcomes in spark.range(1, trials + 1).selectExpr(*home_win_exprs).collect():
        winners = [
            home if home_won else away
            for (home, away), home_won in zip(pairs, outcomes)
        ]
        conference_wins = Counter(winners[:6])
        winning_seasons.update(
            team for team, wins in Counter(winners).items() if wins > 2
        )
        first_places.update(
            team
            for team, wins in conference_wins.items()
            if wins == max(conference_wins.values())
        )
    assert {
        row.team: (row.winning_chance, row.first_place_chance) for row in result
    } == {
        **{
            team: (winning_seasons[team] / trials, first_places[team] / trials)
            for team in conference
        },
        "Outsider": (winning_seasons["Outsider"] / trials, None),
    }
