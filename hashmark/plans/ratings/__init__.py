"""Opponent-adjusted team ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashmark.analytics import elo, projection, ratings
from hashmark.plans.plays import prepare_plays
from hashmark.sources.feeds import read_feed
from hashmark.sources.schemas import GAMES


def margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each season's teams by margin and strength of schedule, in points centered on 100.

    The difference between two teams' ratings is their expected margin on a neutral field.
    """
    return ratings.compute_margin_ratings(read_feed(spark, data_dir, GAMES))


def opponent_adjusted_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each team's offensive and defensive success rates for opponent strength.

    Returns one row per year and team. Rates based on few plays are shrunk towards the season mean,
    and a lower ``adjusted_defense`` is better.
    """
    return ratings.compute_adjusted_success(prepare_plays(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating, updated weekly across all seasons.

    Ratings start at 1500 and carry over between years. Returns one row per year and team, with its
    final and peak ratings.
    """
    return elo.compute_season_ratings(read_feed(spark, data_dir, GAMES))


def season_projection(
    spark: SparkSession,
    data_dir: str,
    week: int = 8,
    trials: int = projection.DEFAULT_TRIALS,
) -> DataFrame:
    """Project each regular season from the Elo ratings before the given week.

    Returns one row per year and team, with wins to date, expected wins, and the probabilities of a
    winning record and of finishing first in the conference, including ties.
    """
    return projection.project_seasons(read_feed(spark, data_dir, GAMES), week, trials)


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's teams by PageRank on the win graph.

    Edges run from loser to winner, so beating a strong team counts for more. Margins are ignored
    and ties add no edges. Scores average 1 within each season.
    """
    return ratings.compute_pagerank_ratings(read_feed(spark, data_dir, GAMES))


def schedule_components(
    spark: SparkSession, data_dir: str, catch_all: str | None = "Unaffiliated"
) -> DataFrame:
    """Find the connected components of the schedule graph, within which ratings are comparable.

    Returns one row per year and team, with its component's size and alphabetically first team.
    """
    return ratings.find_schedule_components(
        read_feed(spark, data_dir, GAMES), catch_all
    )
