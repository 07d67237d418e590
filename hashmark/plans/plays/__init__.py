"""Play-level and drive-level jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashmark.analytics import (
    annotation,
    audits,
    drives,
    expected_points,
    fourth_downs,
    plays,
)
from hashmark.sources.datasets import write_dataset
from hashmark.sources.feeds import read_as_stored, read_feed
from hashmark.sources.schemas import (
    BETTING_LINES,
    GAMES,
    PLAY_STATS,
    PLAYS,
    PREDICTED_POINTS,
    WIN_PROBABILITY,
)
from hashmark.storage import output_folder


def prepare_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to complete scrimmage plays outside garbage time, repair them and label success.

    This is the input to every efficiency measure. Plays fetched repeatedly are not deduplicated.
    """
    return plays.prepare(read_as_stored(spark, data_dir, PLAYS))


def current_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the play feed to the latest version of each play, with a version count.

    The feed is append-only, so a corrected play appears multiple times. The latest row is kept
    as is; its nulls are never filled from older versions.
    """
    return plays.get_latest_with_version_counts(read_feed(spark, data_dir, PLAYS))


def annotated_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each current play enriched with its value, drive and game outcomes, and players.

    The table is partitioned by year, season type and week, and keeps all play columns so most
    queries need no further joins. Returns each play's identifiers and the added columns.
    """
    output_dir = output_folder(spark, output_dir, "annotated_plays")
    feeds = (GAMES, BETTING_LINES, PREDICTED_POINTS, WIN_PROBABILITY, PLAY_STATS)
    enrichment_dfs = (read_feed(spark, data_dir, feed) for feed in feeds)
    annotated_df = annotation.annotate_plays(
        read_as_stored(spark, data_dir, PLAYS), *enrichment_dfs
    )
    output_path = f"{output_dir}/annotated_plays.parquet"
    stored_df = write_dataset(
        annotated_df, output_path, PLAYS.partition_by, presorted=True
    )
    return stored_df.select(
        "play_id", "game_id", "year", "offense", *annotation.ANNOTATIONS
    )


def play_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped per season by cleaning rule and missing column.

    Detects when the API stops sending a column, which would silently empty the profiles. Returns
    one row per year, outcome and first missing column, with its share of the year's rows.
    """
    return audits.count_dropped_rows(read_as_stored(spark, data_dir, PLAYS))


def play_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often keyword matching for the pass and run splits misclassifies a play.

    Returns one row per year and play type, counting texts that match either, both or neither
    keyword, misses due to case sensitivity, and false positives where 'run' is part of a name.
    """
    return audits.audit_keyword_matches(prepare_plays(spark, data_dir))


def play_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose play-by-play has gaps, is truncated or does not match the listed score.

    Returns one row per game with plays. Games that are not ``complete`` should be refetched.
    """
    return audits.audit_feed_completeness(
        read_feed(spark, data_dir, PLAYS), read_feed(spark, data_dir, GAMES)
    )


def yard_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games with reversed yard lines, which would corrupt every field position measure."""
    return audits.audit_field_direction(read_feed(spark, data_dir, PLAYS))


def team_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of team names, which would be treated as separate teams."""
    games = read_feed(spark, data_dir, GAMES)
    return audits.find_team_name_variants(read_feed(spark, data_dir, PLAYS), games)


def play_text_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the action, players and yardage from the play descriptions.

    Returns one row per current play whose text contains an action. ``yards_agree`` indicates
    whether the parsed yardage matches the recorded gain.
    """
    return plays.extract_participants(read_feed(spark, data_dir, PLAYS))


def expected_points_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected points added from the grid values before and after each prepared play.

    Scoring plays use the points scored, and changes of possession use the opponent's negated
    expected points. The API's ``ppa`` is included for comparison.
    """
    grid = read_feed(spark, data_dir, PREDICTED_POINTS)
    return expected_points.points_added(prepare_plays(spark, data_dir), grid)


def approx_play_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentile rank of each current play's PPA within its season.

    The estimate is within 0.002 of the exact rank and avoids sorting a season's plays.
    """
    return plays.compute_ppa_percentiles(read_feed(spark, data_dir, PLAYS))


def drive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays into drives with their start, length and result.

    Returns one row per game and drive with at least one snap. Kickoffs, penalties and stoppages do
    not count as snaps, and the last snap determines the result.
    """
    return drives.summarize_drives(read_feed(spark, data_dir, PLAYS))


def drive_touchdown_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a drive ends in a touchdown or field goal from each state.

    Returns one row per down, distance bucket and ten-yard zone. Chaining the observed snap-to-snap
    transitions lets rare states use data from the common states they lead to.
    """
    return drives.compute_scoring_probabilities(read_feed(spark, data_dir, PLAYS))


def fourth_down_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's go-for-it rate with the league rate in the same situations.

    Returns one row per year and offense. A higher rate than expected indicates an aggressive team
    rather than one that simply faced short distances.
    """
    return fourth_downs.compute_go_for_it_rates(read_feed(spark, data_dir, PLAYS))
