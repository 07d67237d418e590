"""Model training and scoring jobs.

Jobs named after a model train on earlier seasons and score the latest one. They save the fitted
model to ``<output_dir>/<job name>``; reload it with the model class's ``load`` method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.models.base import LinearModel, split_latest_season
from hashmark.models.fourth_downs import (
    FourthDownAdvisor,
    current_snaps,
    with_team_totals,
)
from hashmark.models.games import GameMarginModel, WinProbabilityModel
from hashmark.models.plays import ExpectedPointsModel, PlaySuccessModel, RunCallModel
from hashmark.plans.games import pregame_matchups
from hashmark.sources.feeds import read_as_stored, read_feed
from hashmark.sources.schemas import GAMES, PLAYS, PREDICTED_POINTS
from hashmark.storage import output_folder


def expected_points_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the expected value of the next score from down, distance and field position."""
    examples = ExpectedPointsModel.examples(read_as_stored(spark, data_dir, PLAYS))
    predictions = _fit_and_score(
        ExpectedPointsModel, examples, output_dir, "expected_points_model"
    )
    return predictions.select("play_id", "next_score", "expected_points")


def play_success_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each play's success probability, the baseline for success above expected."""
    examples = PlaySuccessModel.examples(read_as_stored(spark, data_dir, PLAYS))
    predictions = _fit_and_score(
        PlaySuccessModel, examples, output_dir, "play_success_model"
    )
    above_expected = (F.col("success") - F.col("success_chance")).alias(
        "above_expected"
    )
    return predictions.select(
        "play_id", "offense", "success", "success_chance", above_expected
    )


def run_call_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether an offense will run, from the pre-snap situation and its tendencies."""
    examples = RunCallModel.examples(read_as_stored(spark, data_dir, PLAYS))
    predictions = _fit_and_score(RunCallModel, examples, output_dir, "run_call_model")
    return predictions.select("play_id", "offense", "run_attempt", "run_chance")


def win_probability_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the offense's win probability from the score, clock and field position."""
    plays = read_feed(spark, data_dir, PLAYS)
    games = read_feed(spark, data_dir, GAMES)
    examples = WinProbabilityModel.examples(plays, games)
    predictions = _fit_and_score(
        WinProbabilityModel, examples, output_dir, "win_probability_model"
    )
    return predictions.select("play_id", "game_id", "offense_won", "win_chance")


def game_margin_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict game margins from form, efficiency and recruiting, with the edge over the spread."""
    examples = pregame_matchups(spark, data_dir)
    predictions = _fit_and_score(
        GameMarginModel, examples, output_dir, "game_margin_model"
    )
    edge = (F.col("predicted_margin") + F.col("spread")).alias("edge")
    return predictions.select(
        "game_id", "home_margin", "spread", "predicted_margin", edge
    )


def fourth_down_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend go, kick or punt on each fourth down and total the cost of each team's decisions.

    This is a retrospective analysis, so its models train on all seasons.
    """
    snaps = current_snaps(read_feed(spark, data_dir, PLAYS))
    games = read_feed(spark, data_dir, GAMES)
    grid = read_feed(spark, data_dir, PREDICTED_POINTS)
    return with_team_totals(FourthDownAdvisor.fit(snaps, games, grid).advise(snaps))


def _fit_and_score(
    model_cls: type[LinearModel | RunCallModel],
    examples: DataFrame,
    output_dir: str | None,
    job: str,
) -> DataFrame:
    spark = examples.sparkSession
    train_df, test_df = split_latest_season(examples)
    model = model_cls.fit(train_df)
    model.save(spark, f"{output_folder(spark, output_dir, job)}/{job}")
    return model.score(test_df)
