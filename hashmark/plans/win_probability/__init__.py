"""Jobs that analyze the API's play-by-play win probability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashmark.analytics import win_probability
from hashmark.sources.feeds import read_feed
from hashmark.sources.schemas import GAMES, PLAYS, WIN_PROBABILITY


def win_probability_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win probability added (WPA) by each play.

    Returns one row per data point with a non-null probability. ``home_wpa`` is the change to the
    next such point, from the home team's perspective.
    """
    return win_probability.compute_wpa(read_feed(spark, data_dir, WIN_PROBABILITY))


def game_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each game's total swing, changes of favourite and winner's lowest win probability.

    Returns one row per game and variant. Games without a winner are kept, with nulls in the last
    two columns.
    """
    probabilities = read_feed(spark, data_dir, WIN_PROBABILITY)
    return win_probability.summarize_swings(
        probabilities, read_feed(spark, data_dir, GAMES)
    )


def top_swing_plays(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each week's plays with the largest absolute change in win probability.

    Ties are broken by game and play number. ``home_wpa`` keeps its sign.
    """
    probabilities = read_feed(spark, data_dir, WIN_PROBABILITY)
    return win_probability.get_top_swings(
        probabilities, read_feed(spark, data_dir, PLAYS), count
    )


def win_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate win probabilities, with and without the spread, against actual results.

    Returns one row per variant and probability bin of width 0.1. In a well-calibrated bin, the mean
    probability is close to the home win rate. A lower Brier score is better.
    """
    probabilities = read_feed(spark, data_dir, WIN_PROBABILITY)
    return win_probability.compute_calibration(
        probabilities, read_feed(spark, data_dir, GAMES)
    )
