"""Recruiting classes and their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashmark.analytics import recruiting
from hashmark.plans.plays import prepare_plays
from hashmark.sources.feeds import read_feed
from hashmark.sources.schemas import (
    GAMES,
    PLAYER_RECRUITING,
    PLAYER_USAGE,
    TEAM_RECRUITING,
)


def rolling_recruiting_talent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and rank each team's roster by its last four recruiting classes.

    A roster spans four classes, so a single class is not representative. Returns one row per year
    and team with at least one class in the window.
    """
    return recruiting.rank_roster_talent(read_feed(spark, data_dir, TEAM_RECRUITING))


def talent_versus_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well recruiting talent explains efficiency and winning in each season.

    Returns one row per year and measure, with the correlation across teams and least-squares fit.
    """
    classes = read_feed(spark, data_dir, TEAM_RECRUITING)
    games = read_feed(spark, data_dir, GAMES)
    return recruiting.estimate_talent_effects(
        classes, prepare_plays(spark, data_dir), games
    )


def recruit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many recruits get playing time, and how much, by position and rating.

    Returns one row per position and tier. Only recruits with a player ID can be tracked, so compare
    ``used`` with ``linked``.
    """
    recruits = read_feed(spark, data_dir, PLAYER_RECRUITING)
    return recruiting.summarize_recruit_outcomes(
        recruits, read_feed(spark, data_dir, PLAYER_USAGE)
    )


def link_recruits_to_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match recruits without a player ID to players on the same team by name.

    Returns one row per matched recruit. A ``candidates`` count above 1 means that the match is
    ambiguous.
    """
    recruits = read_feed(spark, data_dir, PLAYER_RECRUITING)
    return recruiting.link_to_players(
        recruits, read_feed(spark, data_dir, PLAYER_USAGE)
    )
