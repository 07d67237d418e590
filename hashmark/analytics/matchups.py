"""Point-in-time pregame features for both teams in each game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.analytics.betting import compute_consensus_lines
from hashmark.analytics.efficiency import aggregate_offense_totals
from hashmark.analytics.games import (
    SIDE_COLUMNS,
    get_latest_games,
    margin,
    unpivot_game_sides,
)
from hashmark.analytics.recruiting import compute_roster_talent
from hashmark.functions.football import season_phase
from hashmark.functions.numbers import value_where
from hashmark.operators.joins import lookup
from hashmark.storage import materialize

SIDE_MEASURES = ("games", "form", "success", "talent")


def build_pregame_features(
    games: DataFrame,
    prepared_plays: DataFrame,
    team_recruiting: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Build one feature row per completed game from each team's prior weeks of the season.

    ``form`` is the mean point margin. To avoid data leakage, results from the game's own week are
    excluded from every column except ``home_margin``.
    """
    latest_games = materialize(get_latest_games(games, *SIDE_COLUMNS, "start_time"))
    team_results = (
        unpivot_game_sides(latest_games)
        .dropna(subset="result")
        .withColumn("phase", season_phase())
    )
    team_week_keys = ["year", "team", "phase", "week"]
    weekly_totals = (
        team_results.join(
            aggregate_offense_totals(prepared_plays, "game_id"),
            ["game_id", "team"],
            "left",
        )
        .groupBy(*team_week_keys)
        .agg(
            F.count("*").alias("games"),
            F.sum(margin()).alias("margin"),
            F.sum("plays").alias("plays"),
            F.sum("successes").alias("successes"),
        )
    )

    def sum_prior_weeks(name: str) -> Column:
        """Sum a column over prior weeks; the window has one row per week regardless of game count."""
        window = Window.partitionBy("year", "team").orderBy("phase", "week")
        return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    team_features = weekly_totals.select(
        *team_week_keys,
        F.coalesce(sum_prior_weeks("games"), F.lit(0)).alias("games"),
        (sum_prior_weeks("margin") / sum_prior_weeks("games")).alias("form"),
        (sum_prior_weeks("successes") / sum_prior_weeks("plays")).alias("success"),
    ).join(compute_roster_talent(team_recruiting), ["year", "team"], "left")

    side_filters = {"home": F.col("is_home"), "away": ~F.col("is_home")}
    pivot_exprs = {
        side: value_where(is_side, "team") for side, is_side in side_filters.items()
    }
    for name in SIDE_MEASURES:
        pivot_exprs |= {
            f"{side}_{name}": value_where(is_side, name)
            for side, is_side in side_filters.items()
        }
    return (
        lookup(team_results, team_features, team_week_keys)
        .groupBy("game_id")
        .agg(
            F.max("year").alias("year"),
            *(expr.alias(name) for name, expr in pivot_exprs.items()),
            value_where(side_filters["home"], margin())
            .try_cast("int")
            .alias("home_margin"),
        )
        .join(compute_consensus_lines(lines, latest_games), "game_id", "left")
        .select("game_id", "year", *pivot_exprs, "spread", "home_margin")
    )
