"""Betting line history and comparisons with game results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashmark.analytics import backtest, betting
from hashmark.plans.games import pregame_matchups
from hashmark.sources.datasets import write_dataset
from hashmark.sources.feeds import read_feed
from hashmark.sources.schemas import BETTING_LINES, GAMES
from hashmark.storage import output_folder


def betting_line_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write an SCD Type 2 history of betting lines per game and provider.

    Consecutive duplicate snapshots are merged. The validity intervals have no gaps or overlaps, so
    they support point-in-time lookups.
    """
    output_dir = output_folder(spark, output_dir, "betting_line_history")
    history_df = betting.build_line_history(read_feed(spark, data_dir, BETTING_LINES))
    return write_dataset(history_df, f"{output_dir}/betting_line_history.parquet")


def closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each provider's opening line and its last line before a game starts.

    Returns one row per game and provider. Snapshots taken at or after kickoff are ignored, since
    they may reflect in-game information.
    """
    lines_df = read_feed(spark, data_dir, BETTING_LINES)
    games_df = read_feed(spark, data_dir, GAMES)
    return betting.get_opening_and_closing_lines(lines_df, games_df)


def against_the_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season record against the closing spread and the over/under.

    A game's line is the median of its providers' closing lines. Games without a spread are
    excluded.
    """
    lines_df = read_feed(spark, data_dir, BETTING_LINES)
    games_df = read_feed(spark, data_dir, GAMES)
    return betting.compute_records_against_spread(lines_df, games_df)


def provider_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's opening and closing line errors against actual results."""
    lines_df = read_feed(spark, data_dir, BETTING_LINES)
    games_df = read_feed(spark, data_dir, GAMES)
    return betting.compute_provider_errors(lines_df, games_df)


def spread_backtest(
    spark: SparkSession, data_dir: str, min_edge: float = 3.0
) -> DataFrame:
    """Backtest form, success rate and recruiting talent as signals against the closing spread.

    Returns one row per signal and week with bets. Each week's bets use a linear fit on earlier
    weeks only, so later results never change a row.
    """
    games_df = read_feed(spark, data_dir, GAMES)
    return backtest.backtest(pregame_matchups(spark, data_dir), games_df, min_edge)
