"""Enrich the latest version of each play with data from the other feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.analytics import drives, win_probability
from hashmark.analytics.betting import compute_consensus_lines
from hashmark.analytics.expected_points import VALUATION_COLUMNS, points_added
from hashmark.analytics.games import SIDE_COLUMNS, get_latest_games, unpivot_game_sides
from hashmark.analytics.players import pivot_players_by_role
from hashmark.analytics.plays import with_filter_flag
from hashmark.operators.filters import column
from hashmark.operators.joins import append, enrich_and_sort, lookup
from hashmark.operators.ranges import range_bucket_id
from hashmark.operators.series import BLOCK_ROWS
from hashmark.operators.versions import keep_latest_wide
from hashmark.sources.schemas import SEASON_WEEK
from hashmark.storage import materialize

ANNOTATIONS = (
    "success",
    "points_added",
    "drive_result",
    "conference",
    "game_result",
    "spread",
    "win_prob",
    "home_wpa",
    "rusher_id",
    "passer_id",
    "receiver_id",
)


def annotate_plays(
    plays: DataFrame,
    games: DataFrame,
    lines: DataFrame,
    grid: DataFrame,
    win_probs: DataFrame,
    play_stats: DataFrame,
) -> DataFrame:
    """Return the latest version of each play with ``ANNOTATIONS`` appended, null where missing.

    Each feed is reduced to one row per key, so joins cannot drop or duplicate plays. Feeds are
    joined to a narrow projection first. The wide rows are then enriched in a single shuffle that
    leaves the result sorted by week, so it can be written partitioned by week without another.
    """
    latest_df = keep_latest_wide(
        plays.dropna(subset=["play_id", "fetched_at"]), ["play_id"]
    )
    metrics_df = materialize(_with_play_metrics(latest_df, grid))
    # Bucket by play_id quantiles so that even a very large drive is split across tasks.
    metrics_df = metrics_df.withColumn(
        "_ids", range_bucket_id(metrics_df, F.col("play_id"), BLOCK_ROWS)
    )
    block_keys = [
        *(name for name in SEASON_WEEK if name in plays.columns),
        *drives.DRIVE_KEYS,
        "_ids",
    ]

    per_block_df = _with_drive_annotations(metrics_df, block_keys, games, lines)
    per_play_df = _build_play_annotations(
        metrics_df.select(*block_keys, "play_id"), win_probs, play_stats
    )
    annotated_df = enrich_and_sort(
        metrics_df, block_keys, "play_id", per_block_df, per_play_df
    )
    with_side_df = annotated_df.withColumn(
        "_side", F.try_element_at("_drive._sides", "offense")
    )
    flattened_df = with_side_df.select(
        "*", "_drive.*", "_side.*", "_point.*", "_players.*"
    )
    return flattened_df.select(
        "play_id", *map(column, plays.drop("play_id").columns), *ANNOTATIONS
    )


def _with_play_metrics(plays: DataFrame, grid: DataFrame) -> DataFrame:
    """Add ``success`` and ``points_added`` to the raw plays; null for rows ``prepare`` drops."""
    flagged_df = with_filter_flag(plays.withColumn("_play", F.struct("*")))
    extra_cols = ("_play", "success", "kept")
    metrics_df = points_added(
        flagged_df.select("play_id", *VALUATION_COLUMNS, *extra_cols), grid, *extra_cols
    )
    metric_cols = (
        F.when(F.col("kept"), F.col(n)).alias(n) for n in ("success", "points_added")
    )
    return metrics_df.select("_play.*", *metric_cols)


def _with_drive_annotations(
    plays: DataFrame, block_keys: Sequence[str], games: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build a ``_drive`` struct (drive result, game result, spread) per block of latest plays."""
    latest_games = materialize(get_latest_games(games, *SIDE_COLUMNS, "start_time"))
    drive_results = drives.summarize_drives(plays, are_current=True).withColumnRenamed(
        "result", "drive_result"
    )
    side_entry = F.struct(
        "team", F.struct("conference", F.col("result").alias("game_result"))
    )
    game_results = (
        unpivot_game_sides(latest_games)
        .dropna(subset="result")
        .groupBy("game_id")
        .agg(F.map_from_entries(F.collect_list(side_entry)).alias("_sides"))
    )
    blocks_df = plays.select(*block_keys).distinct()
    blocks_df = lookup(
        blocks_df,
        drive_results.select(*drives.DRIVE_KEYS, "drive_result"),
        drives.DRIVE_KEYS,
    )
    for lookup_df in (
        compute_consensus_lines(lines, latest_games).select("game_id", "spread"),
        game_results,
    ):
        blocks_df = lookup(blocks_df, lookup_df, ["game_id"])
    return blocks_df.select(
        *block_keys, F.struct("drive_result", "spread", "_sides").alias("_drive")
    )


def _build_play_annotations(
    plays: DataFrame, win_probs: DataFrame, play_stats: DataFrame
) -> DataFrame:
    """Return separate ``_point`` (win probability) and ``_players`` rows per play, if available."""
    wpa_df = (
        win_probability.compute_wpa(
            win_probs.filter(F.col("spread_adjusted") == "false")
        )
        .groupBy(F.col("game_id").alias("_game"), "play_id")
        .agg(F.min_by(F.struct("win_prob", "home_wpa"), "play_number").alias("_point"))
    )
    roles_df = pivot_players_by_role(play_stats)
    players_df = roles_df.select(
        "play_id", F.struct(*roles_df.drop("play_id").columns).alias("_players")
    )
    joined_df = lookup(
        append([wpa_df, players_df]), plays.hint("merge"), ["play_id"], "inner"
    )
    matches_game = F.col("_point").isNull() | F.col("_game").eqNullSafe(
        F.col("game_id")
    )
    return joined_df.filter(matches_game).drop("_game")
