"""Monte Carlo simulation of the remaining regular season from midseason Elo ratings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.analytics import elo
from hashmark.analytics.games import (
    SIDE_COLUMNS,
    get_latest_games,
    is_conference_game,
    last_conference,
    unpivot_game_sides,
    win_credit,
)
from hashmark.functions.numbers import value_where, sum_where
from hashmark.operators.joins import lookup
from hashmark.operators.trials import aggregate_vectors, pack, spread, unpack
from hashmark.storage import materialize

# At this trial count, the standard error of an estimated probability is at most 0.011.
DEFAULT_TRIALS = 2000

_TEAM_KEYS = ["year", "team"]


def project_seasons(
    games: DataFrame, week: int = 8, trials: int = DEFAULT_TRIALS
) -> DataFrame:
    """Project each team's wins and its probabilities of a winning record and conference first place.

    Regular-season games before ``week`` use their actual results. The rest are simulated, even if
    they have a score. Outcomes come from a hash of the game ID and trial, so runs are deterministic.
    """
    team_games = materialize(_get_season_sides(games, week))
    is_remaining = F.col("chance").isNotNull()
    in_conference = F.col("in_conference")
    wins = F.count_if(F.col("credit") == 1)
    team_totals = materialize(
        team_games.groupBy(*_TEAM_KEYS).agg(
            wins.alias("wins"),
            F.count_if(is_remaining).alias("open_games"),
            (wins + sum_where(is_remaining, "chance")).alias("expected_wins"),
            last_conference().alias("conference"),
            F.count("*").alias("games"),
            F.count_if(in_conference).alias("conference_games"),
            sum_where(~is_remaining, "credit").alias("credit"),
            sum_where(in_conference, "credit").alias("conference_credit"),
        )
    )

    simulations = materialize(
        _simulate_remaining_games(team_totals, team_games.filter(is_remaining), trials)
    )
    return (
        team_totals.select(*_TEAM_KEYS, "wins", "open_games", "expected_wins")
        .join(simulations.select(*_TEAM_KEYS, "winning_chance"), _TEAM_KEYS)
        .join(_compute_first_place_probabilities(simulations), _TEAM_KEYS, "left")
    )


def _get_season_sides(games: DataFrame, week: int) -> DataFrame:
    """Return one row per team and regular-season game.

    Games before ``week`` have a win ``credit``; remaining games have a win probability, ``chance``.
    """
    is_remaining = F.col("week") >= week
    team_games = unpivot_game_sides(get_latest_games(games, *SIDE_COLUMNS)).filter(
        (F.col("season_type") == "regular")
        & (is_remaining | F.col("result").isNotNull())
    )
    ratings = materialize(elo.compute_ratings_before_week(games, week))
    for side in ("team", "opponent"):
        team_games = lookup(
            team_games, ratings.toDF("year", side, f"{side}_rating"), ["year", side]
        )
    win_probability = elo.expected_score(F.col("team_rating"), F.col("opponent_rating"))
    return team_games.fillna(
        elo.INITIAL_RATING, ["team_rating", "opponent_rating"]
    ).withColumns(
        {
            "in_conference": is_conference_game(),
            "credit": F.when(~is_remaining, win_credit()),
            "chance": F.when(is_remaining, win_probability),
        }
    )


def _simulate_remaining_games(
    teams: DataFrame, remaining_games: DataFrame, trials: int
) -> DataFrame:
    """Simulate each team's ``winning_chance`` and its per-trial ``conference_share`` vector."""

    def simulate_win(trial: Column) -> Column:
        uniform_sample = (
            F.shiftrightunsigned(F.xxhash64("game_id", trial), 12) + 0.5
        ) / 2**52
        return F.when(F.col("is_home"), uniform_sample).otherwise(
            1 - uniform_sample
        ) < F.col("chance")

    @F.udf("double", useArrow=False)
    def estimate_winning_record_prob(
        conference_wins: bytes, other_wins: bytes, credit: float, games: int
    ) -> float:
        return float(
            np.mean(2 * (credit + unpack(conference_wins) + unpack(other_wins)) > games)
        )

    @F.udf("binary", useArrow=False)
    def compute_win_shares(
        simulated_wins: bytes, credit: float, games: int
    ) -> bytes | None:
        return pack((credit + unpack(simulated_wins)) / games) if games else None

    group_keys = [*_TEAM_KEYS, "in_conference"]
    in_conference = F.col("in_conference")
    team_games = remaining_games.select(
        *group_keys, "game_id", "is_home", "chance"
    ).fillna(False, "in_conference")
    outcomes = F.transform(F.sequence(F.lit(1), F.lit(trials)), simulate_win)
    simulated_games = spread(team_games, [*group_keys, "game_id"]).withColumn(
        "won", outcomes
    )
    win_totals = (
        aggregate_vectors(simulated_games, group_keys, "won", np.add)
        .groupBy(*_TEAM_KEYS)
        .agg(
            value_where(in_conference, "won").alias("inside"),
            value_where(~in_conference, "won").alias("other"),
        )
    )
    return lookup(teams, win_totals.hint("merge"), _TEAM_KEYS).select(
        *_TEAM_KEYS,
        "conference",
        estimate_winning_record_prob("inside", "other", "credit", "games").alias(
            "winning_chance"
        ),
        compute_win_shares("inside", "conference_credit", "conference_games").alias(
            "conference_share"
        ),
    )


def _compute_first_place_probabilities(simulations: DataFrame) -> DataFrame:
    """Compute the fraction of trials in which each team leads or ties for first in its conference.

    Teams without conference games are excluded.
    """

    @F.udf("double", useArrow=False)
    def estimate_first_place_prob(team_shares: bytes, leader_shares: bytes) -> float:
        return float(np.mean(unpack(team_shares) == unpack(leader_shares)))

    conference_keys = ["year", "conference"]
    share_column = "conference_share"
    teams = simulations.select(*conference_keys, "team", share_column).filter(
        F.col(share_column).isNotNull()
    )
    max_shares = aggregate_vectors(
        spread(teams, [*conference_keys, "team"]),
        conference_keys,
        share_column,
        np.maximum,
    )
    return lookup(
        teams,
        max_shares.withColumnRenamed(share_column, "best").hint("merge"),
        conference_keys,
    ).select(
        *_TEAM_KEYS,
        estimate_first_place_prob(share_column, "best").alias("first_place_chance"),
    )
