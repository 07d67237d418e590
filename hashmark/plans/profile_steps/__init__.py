"""Jobs that compute subsets of the team profile.

All seasons are pooled. Defensive tables include every defense, even teams with no offensive plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashmark.analytics import profiles
from hashmark.analytics.profiles import DEFENSE_MEASURES, MEASURES, OFFENSE_MEASURES
from hashmark.plans.plays import prepare_plays


def off_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's success rate."""
    return _measure_unranked(spark, data_dir, "offense_success")


def off_pass_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's passing success rate."""
    return _measure_unranked(spark, data_dir, "passing_o_success")


def off_rush_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's rushing success rate."""
    return _measure_unranked(spark, data_dir, "rushing_o_success")


def def_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate allowed by each defense."""
    return _measure_unranked(spark, data_dir, "defense_success")


def def_pass_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the passing success rate allowed by each defense."""
    return _measure_unranked(spark, data_dir, "passing_d_success")


def def_rush_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rushing success rate allowed by each defense."""
    return _measure_unranked(spark, data_dir, "rushing_d_success")


def off_isoppp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's explosiveness."""
    return _measure_unranked(spark, data_dir, "offense_isoppp")


def off_pass_isoppp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's passing explosiveness."""
    return _measure_unranked(spark, data_dir, "pass_o_isoppp")


def off_rush_isoppp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's rushing explosiveness."""
    return _measure_unranked(spark, data_dir, "rush_o_isoppp")


def def_isoppp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explosiveness allowed by each defense."""
    return _measure_unranked(spark, data_dir, "defense_isoppp")


def def_pass_isoppp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the passing explosiveness allowed by each defense."""
    return _measure_unranked(spark, data_dir, "pass_d_isoppp")


def def_rush_isoppp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rushing explosiveness allowed by each defense."""
    return _measure_unranked(spark, data_dir, "rush_d_isoppp")


def standard_down_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's run rate on standard downs."""
    return _measure_unranked(spark, data_dir, "std_downs_run_rate")


def passing_down_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's run rate on passing downs."""
    return _measure_unranked(spark, data_dir, "pass_downs_run_rate")


def offense_success_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offenses by success rate."""
    return _measure_ranked(spark, data_dir, "offense_success")


def off_success_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offenses by overall, passing and rushing success rate."""
    return _measure_ranked(
        spark, data_dir, "offense_success", "passing_o_success", "rushing_o_success"
    )


def def_success_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank defenses by success rates allowed; rank 1 is the worst."""
    return _measure_ranked(
        spark, data_dir, "defense_success", "passing_d_success", "rushing_d_success"
    )


def off_isoppp_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offenses by overall, passing and rushing explosiveness."""
    return _measure_ranked(
        spark, data_dir, "offense_isoppp", "pass_o_isoppp", "rush_o_isoppp"
    )


def def_isoppp_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank defenses by explosiveness allowed; rank 1 is the worst."""
    return _measure_ranked(
        spark, data_dir, "defense_isoppp", "pass_d_isoppp", "rush_d_isoppp"
    )


def offense_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and rank all offensive measures."""
    return _measure_ranked(spark, data_dir, *OFFENSE_MEASURES)


def defense_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and rank all defensive measures."""
    return _measure_ranked(spark, data_dir, *DEFENSE_MEASURES)


def offense_success_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's overall, passing and rushing success rates."""
    return _measure_unranked(
        spark, data_dir, "offense_success", "passing_o_success", "rushing_o_success"
    )


def profiles_from_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offensive and defensive profiles separately, then join them."""
    partial_profiles = offense_profile(spark, data_dir), defense_profile(
        spark, data_dir
    )
    return profiles.join_measures(*partial_profiles)


def measures_for_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fourteen measures, unranked, with their display names."""
    return profiles.with_display_names(_measure_unranked(spark, data_dir, *MEASURES))


def measures_in_team_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fourteen measures, unranked and sorted by team."""
    return profiles.sort_by_team(_measure_unranked(spark, data_dir, *MEASURES))


def _measure_unranked(
    spark: SparkSession, data_dir: str, *measure_names: str
) -> DataFrame:
    return profiles.compute_team_measures(
        prepare_plays(spark, data_dir), measure_names, ranked=False
    )


def _measure_ranked(
    spark: SparkSession, data_dir: str, *measure_names: str
) -> DataFrame:
    return profiles.compute_team_measures(prepare_plays(spark, data_dir), measure_names)
