"""Extracts that span every season in the data directory, used as input for backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashmark.plans import feeds
from hashmark.sources.feeds import read_feed
from hashmark.sources.schemas import GAMES


def regular_season_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plays for regular-season weeks 1 to 14 across all seasons."""
    return feeds.season_plays(spark, data_dir, year=None)


def regular_season_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load games for regular-season weeks 1 to 14 across all seasons."""
    return feeds.season_games(spark, data_dir, year=None)


def regular_season_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load betting lines for regular-season weeks 1 to 14 across all seasons."""
    return feeds.season_betting_lines(spark, data_dir, year=None)


def regular_season_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load player game logs for regular-season weeks 1 to 14 across all seasons."""
    return feeds.season_player_game_logs(spark, data_dir, year=None)


def all_team_recruiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load team recruiting rankings for all years."""
    return feeds.team_recruiting_class(spark, data_dir, year=None)


def all_high_school_recruits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load high school recruits for all years."""
    return feeds.player_recruiting_class(spark, data_dir, year=None)


def spread_adjusted_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the spread-adjusted win probability for every game in the games feed."""
    game_ids_df = read_feed(spark, data_dir, GAMES).select("id")
    return feeds.game_win_probability(
        spark, data_dir, game_ids_df, spread_adjusted=True
    )


def usage_outside_garbage_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flattened player usage for all seasons, excluding garbage time."""
    return feeds.season_player_usage(
        spark, data_dir, year=None, exclude_garbage_time=True
    )


def all_player_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flattened player usage for all seasons, both with and without garbage time."""
    return feeds.season_player_usage(
        spark, data_dir, year=None, exclude_garbage_time=None
    )


def first_down_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load predicted points for first downs."""
    return feeds.predicted_points_for_down(spark, data_dir, down=1)


def all_predicted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load predicted points for all four downs as one flat table."""
    return feeds.predicted_points_for_down(spark, data_dir, down=range(1, 5))


def plays_of_weeks(
    spark: SparkSession, data_dir: str, week_start: int = 1, week_end: int = 15
) -> DataFrame:
    """Load plays for a range of weeks across all seasons and season types."""
    return feeds.season_plays(
        spark, data_dir, None, week_start, week_end, season_type=None
    )


def games_of_week(spark: SparkSession, data_dir: str, week: int = 1) -> DataFrame:
    """Load games for one regular-season week across all seasons."""
    return feeds.season_games(
        spark, data_dir, year=None, week_start=week, week_end=None
    )
