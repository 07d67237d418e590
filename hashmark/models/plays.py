"""Play-level models that are trained on and score prepared plays."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.analytics.plays import (
    current,
    get_latest_prepared_plays,
    with_filter_flag,
)
from hashmark.functions import football
from hashmark.functions.numbers import clamp
from hashmark.models import features
from hashmark.models.base import ChanceModel, LinearModel, sigmoid
from hashmark.operators.joins import lookup
from hashmark.operators.series import SeriesSpec, with_next
from hashmark.sources.datasets import Dataset
from hashmark.storage import materialize

_SITUATION_COLUMNS = ("down", "distance", "yard_line")
_SCOREBOARD_COLUMNS = ("period", "offense_score", "defense_score")


class ExpectedPointsModel(LinearModel):
    """Predicts the offense's expected next score of the half from down, distance and yard line."""

    label = "next_score"
    prediction = "expected_points"

    @staticmethod
    def examples(plays: DataFrame) -> DataFrame:
        """Return the latest prepared plays, labelled with the next score of the half.

        The label is signed from the offense's perspective, and is 0 if neither team scores.
        """
        is_scoring_play = (
            football.points_scored().isNotNull()
            & F.col("offense").isNotNull()
            & football.is_regulation()
        )
        score = F.when(
            is_scoring_play,
            F.struct("offense", football.points_scored().alias("points")),
        )
        is_second_half = (F.col("period") > 2).alias("second_half")
        columns = [
            "game_id",
            "year",
            "offense",
            "kept",
            *_SITUATION_COLUMNS,
            is_second_half,
            score.alias("score"),
        ]
        latest_plays = current(
            with_filter_flag(plays), *columns, where=F.col("kept") | is_scoring_play
        )
        half_spec = SeriesSpec.numbered(plays, ["game_id", "second_half"], "play_id")

        upcoming_score = F.coalesce("score", "later_score")
        sign = F.when(upcoming_score["offense"] == F.col("offense"), 1).otherwise(-1)
        next_score = F.coalesce(sign * upcoming_score["points"], F.lit(0)).alias(
            "next_score"
        )
        return (
            with_next(latest_plays, half_spec, later_score=F.col("score"))
            .filter("kept")
            .select("play_id", "year", *_SITUATION_COLUMNS, next_score)
        )

    @staticmethod
    def features() -> dict[str, Column]:
        down_field_interaction = (features.down() - 1) / 3 * features.field_position()
        return {
            **features.down_distance_features(),
            **features.field_position_features(),
            "down_field": down_field_interaction,
        }

    def predict(self) -> Column:
        return clamp(super().predict(), -7.0, 7.0)


class PlaySuccessModel(ChanceModel):
    """Predicts a play's success probability from the game situation, without team features."""

    label = "success"
    prediction = "success_chance"

    @staticmethod
    def examples(plays: DataFrame) -> DataFrame:
        """Return the latest prepared plays with their game situation and success label."""
        return get_latest_prepared_plays(
            plays,
            "year",
            "offense",
            *_SITUATION_COLUMNS,
            *_SCOREBOARD_COLUMNS,
            "success",
        )

    @staticmethod
    def features() -> dict[str, Column]:
        return {
            **features.down_distance_features(),
            **features.field_position_features(),
            "no_down": (F.col("down") < 1).eqNullSafe(True),
            "lead": features.lead(),
        }


class LeagueRunModel(ChanceModel):
    """Predicts the league-average run probability for a game situation."""

    label = "run_attempt"
    prediction = "run_chance"

    @staticmethod
    def features() -> dict[str, Column]:
        minutes_played = F.round((1 - features.game_fraction_remaining()) * 60)
        is_end_of_half = F.col("period").isin(2, 4) & (
            features.period_fraction_remaining() <= 2 / 15
        )
        return {
            **features.down_distance_features(),
            "passing_down": football.is_passing_down().eqNullSafe(True),
            "short": features.distance() <= 2,
            "red_zone": features.field_position() >= 0.6,
            "lead": features.lead(),
            "late_lead": features.lead() * minutes_played / 60,
            "end_of_half": is_end_of_half.eqNullSafe(True),
        }


@dataclass(frozen=True)
class RunCallModel:
    """Predicts run probability from the league model plus a per-offense log-odds offset.

    The offsets (``habits``) are stored as a DataFrame rather than as weights, because their number
    grows with the data. An offense that was not seen in training gets no offset.
    """

    league: LeagueRunModel
    habits: DataFrame

    # L2 penalty that shrinks offsets towards 0. For scale, a play with p = 0.5 has weight 0.25.
    shrinkage: ClassVar[float] = 8.0

    @staticmethod
    def examples(plays: DataFrame) -> DataFrame:
        """Return the latest prepared plays with their pre-snap columns and run label."""
        columns = [
            "year",
            "offense",
            *_SITUATION_COLUMNS,
            *_SCOREBOARD_COLUMNS,
            "clock",
            "run_attempt",
        ]
        return get_latest_prepared_plays(plays, *columns)

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit the league model, then take one damped Newton step per offense on its residuals."""
        league = LeagueRunModel.fit(examples)
        prob = F.col(league.prediction)
        offset = F.sum(F.col(league.label) - prob) / (
            F.sum(prob * (1 - prob)) + cls.shrinkage
        )
        scored = league.score(examples).filter(F.lit(bool(league.weights)))
        return cls(
            league, materialize(scored.groupBy("offense").agg(offset.alias("habit")))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``run_chance`` to prepared plays."""
        log_odds = self.league.log_odds() + F.coalesce("habit", F.lit(0.0))
        joined = lookup(df, self.habits, ["offense"])
        return joined.withColumn(self.league.prediction, sigmoid(log_odds)).drop(
            "habit"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the league model and the offense offsets to ``model_dir``."""
        self.league.save(spark, model_dir)
        Dataset(spark, f"{model_dir}/habits.parquet").write(self.habits)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written by ``save``."""
        offsets = Dataset(spark, f"{model_dir}/habits.parquet").read()
        return cls(LeagueRunModel.load(spark, model_dir), offsets)
