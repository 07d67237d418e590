"""Streaming jobs that process all available feed files and return their output table.

Rerunning a job with the same ``output_dir`` processes only new files. Each job stores its tables
and checkpoint in ``<output_dir>/<job name>``. To run a stream continuously instead, call ``start``
on the ``LiveTable`` built by ``hashmark.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashmark.sources.feeds import stream_feed
from hashmark.sources.schemas import (
    BETTING_LINES,
    GAME_PLAY_STATS,
    PLAY_STATS,
    PLAYS,
    RESPONSES,
)
from hashmark.storage import output_folder
from hashmark.streaming import aggregates, incremental, responses


def stream_play_stat_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode per-game play stat responses as they arrive and append them exactly once."""
    output_path = _job_output_path(spark, output_dir, "stream_play_stat_ingest")
    response_stream = stream_feed(spark, data_dir, RESPONSES)
    return responses.records(response_stream, GAME_PLAY_STATS, output_path).catch_up()


def stream_team_efficiency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each offense's season efficiency, handling duplicates and corrections.

    Only the latest version of each play is counted. A correction fully retracts the previous
    version's contribution, even if the team has changed.
    """
    output_path = _job_output_path(spark, output_dir, "stream_team_efficiency")
    return incremental.team_efficiency(
        stream_feed(spark, data_dir, PLAYS), output_path
    ).catch_up()


def stream_live_scoreboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest score and state of every game.

    An out-of-order play never overwrites more recent game state.
    """
    output_path = _job_output_path(spark, output_dir, "stream_live_scoreboard")
    return aggregates.scoreboard(
        stream_feed(spark, data_dir, PLAYS), output_path
    ).catch_up()


def stream_game_momentum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each offense's PPA over 30-minute windows sliding every 10 minutes."""
    output_path = _job_output_path(spark, output_dir, "stream_game_momentum")
    return aggregates.momentum(
        stream_feed(spark, data_dir, PLAYS), output_path
    ).catch_up()


def stream_line_moves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of alerts for spreads that a provider moved by at least one point.

    Snapshots are ordered by event time, so a late one may add, update or retract alerts.
    """
    output_path = _job_output_path(spark, output_dir, "stream_line_moves")
    return incremental.line_moves(
        stream_feed(spark, data_dir, BETTING_LINES), output_path
    ).catch_up()


def stream_credited_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the play and play stat streams, regardless of arrival order.

    Returns one row per play version and distinct play stat. Late data on either side still matches.
    """
    output_path = _job_output_path(spark, output_dir, "stream_credited_plays")
    plays = stream_feed(spark, data_dir, PLAYS)
    play_stats = stream_feed(spark, data_dir, PLAY_STATS)
    return incremental.credited_plays(plays, play_stats, output_path).catch_up()


def _job_output_path(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return f"{output_folder(spark, output_dir, job)}/{job}"
