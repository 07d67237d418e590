"""Intermediate output of each play cleaning step, for debugging unexpected results.

Each filter is applied independently to the full feed. Repairs and labels are applied cumulatively
to the plays that pass all filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.analytics import plays
from hashmark.functions import football
from hashmark.plans.plays import prepare_plays
from hashmark.sources.feeds import read_as_stored
from hashmark.sources.schemas import PLAYS

_PLAY_VERSION_KEY = ("play_id", "fetched_at")


def scrimmage_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to runs and passes, excluding kicks, penalties and stoppages."""
    return read_as_stored(spark, data_dir, PLAYS).filter(football.is_scrimmage())


def complete_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to rows with no missing values."""
    raw_plays = read_as_stored(spark, data_dir, PLAYS)
    return raw_plays.filter(plays.is_complete(raw_plays))


def competitive_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to plays in regulation and outside garbage time."""
    return read_as_stored(spark, data_dir, PLAYS).filter(football.is_competitive())


def orient_yard_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the filtered plays' yard lines to yards from the offense's own goal line."""
    raw_plays = read_as_stored(spark, data_dir, PLAYS)
    return plays.normalize_yard_line(raw_plays.filter(plays.passes_filters(raw_plays)))


def nudge_goal_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move snaps recorded on a goal line into the field of play."""
    return plays.adjust_goal_line_snaps(orient_yard_line(spark, data_dir))


def repair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a distance of 0 with one yard."""
    return plays.repair_distance(nudge_goal_line(spark, data_dir))


def mirror_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flip yard lines that put the line to gain beyond the goal line."""
    return plays.repair_yard_line_overrun(repair_distance(spark, data_dir))


def gain_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ratio of yards gained to distance for each repaired play."""
    return plays.with_gain_ratio(mirror_overrun(spark, data_dir))


def success_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the success flag based on yardage only."""
    return plays.with_success(gain_ratio(spark, data_dir))


def forced_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the success flag for sacks, fumbles and other play types that always fail."""
    return plays.apply_failure_overrides(success_flag(spark, data_dir))


def run_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run label, play type and text of each filtered play."""
    labelled_df = plays.with_run_attempt(forced_failure(spark, data_dir))
    return labelled_df.select(
        *_PLAY_VERSION_KEY, "play_type", "play_text", "run_attempt"
    )


def pass_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared plays used for the passing measures."""
    return prepare_plays(spark, data_dir).filter(football.is_pass())


def run_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared plays used for the rushing measures."""
    return prepare_plays(spark, data_dir).filter(football.is_run())


def successful_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful prepared plays, which are used to measure explosiveness."""
    return prepare_plays(spark, data_dir).filter(football.is_successful())


def standard_downs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared plays on standard downs."""
    return prepare_plays(spark, data_dir).filter(football.is_standard_down())


def passing_downs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared plays on passing downs."""
    return prepare_plays(spark, data_dir).filter(football.is_passing_down())


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each feed row's text contains the pass and run keywords."""
    return read_as_stored(spark, data_dir, PLAYS).select(
        *_PLAY_VERSION_KEY,
        football.is_pass().alias("has_pass"),
        football.is_run().alias("has_run"),
    )


def margins_and_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score margin, field position and unrepaired gain ratio of each feed row."""
    return plays.with_gain_ratio(read_as_stored(spark, data_dir, PLAYS)).select(
        *_PLAY_VERSION_KEY,
        F.abs(football.lead()).alias("score_margin"),
        football.spot().alias("spot"),
        "yards_dist",
    )


def down_demands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's down type and the gain ratio required for success."""
    is_standard = football.is_standard_down()
    is_passing = football.is_passing_down()
    down_kind = F.when(is_standard, "standard").when(is_passing, "passing")
    return read_as_stored(spark, data_dir, PLAYS).select(
        *_PLAY_VERSION_KEY,
        down_kind.alias("down_kind"),
        football.needed_share().alias("needed_share"),
    )
