"""Player statistics, efficiency and usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashmark.analytics import players, usage
from hashmark.sources.feeds import read_as_stored, read_feed
from hashmark.sources.schemas import PLAY_STATS, PLAYER_GAME_LOGS, PLAYER_USAGE, PLAYS


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested, string-valued game logs and aggregate them into numeric season totals.

    Returns one row per year, player and statistic, across all teams and season types. Duplicate
    logs are counted once.
    """
    return players.aggregate_season_totals(read_feed(spark, data_dir, PLAYER_GAME_LOGS))


def season_stat_leaders(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each season's top players per statistic, including ties at the cutoff.

    Only positive totals are ranked. The name and team are the most frequent values in the
    player's logs.
    """
    return players.get_stat_leaders(
        read_feed(spark, data_dir, PLAYER_GAME_LOGS), places
    )


def player_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute play success and predicted points added (PPA) to rushers, passers and receivers.

    Returns one row per year, player and role, ranked by mean PPA within the role. No minimum
    sample size is applied, so check ``play_count``.
    """
    play_stats = read_feed(spark, data_dir, PLAY_STATS)
    return players.compute_efficiency_by_role(
        play_stats, read_as_stored(spark, data_dir, PLAYS)
    )


def reconcile_player_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player yardage discrepancies between the game logs and the play stats.

    Returns one row per game, player and yardage type that differs or appears in only one feed.
    """
    game_logs = read_feed(spark, data_dir, PLAYER_GAME_LOGS)
    return players.find_yard_discrepancies(
        game_logs, read_feed(spark, data_dir, PLAY_STATS)
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player and play counts in the play stats per week, per season and overall.

    This is a cheap check on feed coverage. Row counts are exact, and the distinct counts are
    typically accurate to within one percent.
    """
    return players.coverage(read_feed(spark, data_dir, PLAY_STATS))


def garbage_time_usage_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's usage and rank within the team with and without garbage time.

    Returns one row per year, team and player. A positive ``shift`` means the player is used more
    while the game is competitive.
    """
    return usage.compare_garbage_time_usage(read_feed(spark, data_dir, PLAYER_USAGE))


def returning_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each team's usage by whether players return, transfer or leave before the next season.

    Returns one row per year and team. Weighting by usage distinguishes starters from reserves.
    """
    return usage.compute_roster_turnover(read_feed(spark, data_dir, PLAYER_USAGE))
