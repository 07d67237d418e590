"""Results, standings, streaks and matchups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashmark.analytics import games, matchups
from hashmark.plans.plays import prepare_plays
from hashmark.sources.feeds import read_feed
from hashmark.sources.schemas import BETTING_LINES, GAMES, TEAM_RECRUITING


def team_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sequentially numbered result per team and completed game.

    Only the latest version of each game is used. ``game_order`` is ordered by year, season type
    (regular season first), week and game id.
    """
    return games.get_ordered_results(read_feed(spark, data_dir, GAMES))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season records, strength of schedule and ranks within each conference.

    Returns one row per year and team. A tie counts as half a win, and teams with equal conference
    records share a rank.
    """
    return games.compute_standings(read_feed(spark, data_dir, GAMES))


def winning_streaks(spark: SparkSession, data_dir: str, min_wins: int = 2) -> DataFrame:
    """Find every team's winning streaks, across seasons.

    Returns one row per streak. A loss or tie ends a streak; ``ended_by`` is null for active streaks.
    """
    return games.find_win_streaks(read_feed(spark, data_dir, GAMES), min_wins)


def pregame_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pregame features for each completed game from prior weeks, team talent and the spread.

    Features exclude data from the game's own week, so the rows can be used to train and backtest a
    model without target leakage.
    """
    return matchups.build_pregame_features(
        read_feed(spark, data_dir, GAMES),
        prepare_plays(spark, data_dir),
        read_feed(spark, data_dir, TEAM_RECRUITING),
        read_feed(spark, data_dir, BETTING_LINES),
    )
