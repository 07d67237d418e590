"""Win probability and game margin models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.analytics.games import get_team_results
from hashmark.analytics.plays import current
from hashmark.functions import football
from hashmark.functions.numbers import clamp, finite_or_null
from hashmark.models import features
from hashmark.models.base import ChanceModel, LinearModel
from hashmark.operators.joins import lookup


def game_state() -> list[Column | str]:
    """Return the input columns for ``WinProbabilityModel``, derived from a raw play.

    ``yard_line`` counts from the offense's goal. ``venue`` is 1 at home, -1 away and 0 if unknown.
    """
    offense = F.col("offense")
    venue = (
        F.when(offense == F.col("home"), 1)
        .when(offense == F.col("away"), -1)
        .otherwise(0)
    )
    passthrough_columns = [
        "offense_score",
        "defense_score",
        "period",
        "clock",
        "down",
        "distance",
    ]
    return [
        *passthrough_columns,
        football.spot().alias("yard_line"),
        venue.alias("venue"),
    ]


def with_outcome(snaps: DataFrame, games: DataFrame) -> DataFrame:
    """Filter to snaps whose offense won or lost the game, and add the 0/1 ``offense_won`` label."""
    decided_games = get_team_results(games).filter(F.col("result") != "T")
    offense_won = (F.col("result") == "W").cast("int").alias("offense_won")
    outcomes = decided_games.select(
        "game_id", F.col("team").alias("offense"), offense_won
    )
    return lookup(snaps, outcomes, ["game_id", "offense"], "inner")


def time_remaining_weight() -> Column:
    """Return the weight of a point, as score volatility scales with the square root of time left."""
    return 1 / F.sqrt(features.game_fraction_remaining() + 0.02)


class WinProbabilityModel(ChanceModel):
    """Predicts the offense's win probability from the ``game_state`` columns."""

    label = "offense_won"
    prediction = "win_chance"
    # Plays in a game share a label, so the effective sample size is smaller than the row count.
    ridge = 30.0

    @staticmethod
    def examples(plays: DataFrame, games: DataFrame) -> DataFrame:
        """Return current regulation scrimmage plays from decided games, including garbage time."""
        is_eligible = (
            football.is_scrimmage()
            & football.is_regulation()
            & football.lead().isNotNull()
        )
        snaps = current(
            plays, "game_id", "year", "offense", *game_state(), where=is_eligible
        )
        return with_outcome(snaps, games)

    @staticmethod
    def features() -> dict[str, Column]:
        base_features = {
            "possession": F.lit(1.0),
            "lead": features.lead(),
            "field": features.field_position(),
            "down": (features.down() - 1) / 3,
            "distance": features.log_distance(),
        }
        return {
            **{
                f"urgent_{name}": value * time_remaining_weight()
                for name, value in base_features.items()
            },
            "lead": features.lead(),
            "home_field": F.col("venue") * F.sqrt(features.game_fraction_remaining()),
        }


class GameMarginModel(LinearModel):
    """Predicts the home margin from ``matchups.build_pregame_features``, excluding the spread."""

    label = "home_margin"
    prediction = "predicted_margin"
    ridge = 5.0

    @staticmethod
    def features() -> dict[str, Column]:
        def build_team_features(side: str) -> dict[str, Column]:
            """Return strength features, 0 for average or unknown teams. Small samples shrink toward 0."""
            games_played = F.col(f"{side}_games")
            talent = F.col(f"{side}_talent")
            shrinkage_factor = games_played / (games_played + 3)
            raw_features = {
                "form": F.col(f"{side}_form") / 14 * shrinkage_factor,
                "success": (F.col(f"{side}_success") - 0.42) / 0.1 * shrinkage_factor,
                "talent": talent / 50,
                "has_talent": finite_or_null(talent).isNotNull().cast("double") * 4,
            }
            return {
                name: clamp(F.coalesce(finite_or_null(value), F.lit(0.0)), -20.0, 20.0)
                for name, value in raw_features.items()
            }

        home = build_team_features("home")
        away = build_team_features("away")
        return {f"{name}_edge": home[name] - away[name] for name in home}
