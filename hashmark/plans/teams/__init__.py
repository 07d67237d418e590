"""Team profiles and other team performance reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hashmark.analytics import efficiency, profiles, styles
from hashmark.plans.feeds import season_plays
from hashmark.plans.plays import prepare_plays
from hashmark.sources.datasets import write_dataset
from hashmark.sources.feeds import read_feed
from hashmark.sources.schemas import GAMES
from hashmark.storage import output_folder


def team_profiles(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    week_start: int | None = None,
    week_end: int | None = None,
    season_type: str | None = None,
    subset: Sequence[str] | None = None,
    schema: StructType | str | None = None,
    display_names: bool = False,
) -> DataFrame:
    """Build a 26-column profile of each offense, for one season or all seasons combined.

    Success rate measures how consistently a team moves the ball; explosiveness measures the value
    of its successful plays. Plays are read and filtered by ``season_plays``, and the result is
    sorted by team. Plays with a missing value in any feed column are dropped; ``subset`` limits
    that check to the given columns plus the required ones. A missing required column raises an
    error. ``display_names`` replaces underscores in column names with spaces.
    """
    plays = season_plays(
        spark, data_dir, year, week_start, week_end, season_type, schema
    )
    profiles_df = profiles.profile_teams(plays, subset=subset)
    return profiles.with_display_names(profiles_df) if display_names else profiles_df


def team_profiles_by_season(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile and rank teams within each season, and write the result partitioned by year."""
    output_dir = output_folder(spark, output_dir, "team_profiles_by_season")
    profiles_df = profiles.compute_team_measures(
        prepare_plays(spark, data_dir), by=["year"]
    )
    return write_dataset(
        profiles_df, f"{output_dir}/team_profiles_by_season.parquet", ["year"]
    )


def weekly_profile_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's season-to-date success rate, explosiveness and ranks by week.

    Returns one row per year, regular-season week and team that has played by then. Results are
    point-in-time: later weeks never change earlier rows.
    """
    return efficiency.compute_season_to_date(prepare_plays(spark, data_dir))


def team_game_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's offensive and defensive efficiency per game.

    Returns one row per game and team. A side with no plays has a count of 0 and null averages.
    """
    return efficiency.per_game(prepare_plays(spark, data_dir))


def conference_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offensive efficiency per conference and season, overall and in non-conference games.

    A team's conference comes from the latest record of the game. Only non-conference results are
    comparable across conferences.
    """
    games = read_feed(spark, data_dir, GAMES)
    return efficiency.aggregate_by_conference(prepare_plays(spark, data_dir), games)


def situational_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's run rate and efficiency by down, distance and field zone.

    Each team-season is aggregated overall, by down, by down and distance, and by zone. In subtotal
    rows, unused grouping columns are set to 'all'.
    """
    return efficiency.aggregate_by_situation(prepare_plays(spark, data_dir))


def approx_gain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each offense's gains per season.

    Means hide how much an offense depends on a few long plays. Each estimate is an observed value,
    with a relative rank error of at most 0.0005.
    """
    return efficiency.compute_gain_quantiles(prepare_plays(spark, data_dir))


def success_rate_intervals(
    spark: SparkSession, data_dir: str, confidence: float = 0.9
) -> DataFrame:
    """Compute a bootstrap confidence interval for each offense's season success rate.

    Plays within a game share an opponent and a date, so whole games are resampled. The interval
    indicates whether a difference between two teams exceeds sampling noise.
    """
    return efficiency.bootstrap_success_intervals(
        prepare_plays(spark, data_dir), confidence
    )


def similar_teams(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """For each team-season, find the most similar seasons of other teams.

    Seasons are compared by the Euclidean distance of their twelve profile ranks, across all years.
    Seasons with a missing rank are excluded.
    """
    return styles.find_similar_seasons(prepare_plays(spark, data_dir), count)


def team_style_clusters(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Cluster team-seasons by playing style.

    Returns one row per team and season, with its cluster ID in ``style`` and its distance from the
    centroid. Cluster IDs are arbitrary labels.
    """
    return styles.cluster_playing_styles(prepare_plays(spark, data_dir), count)
