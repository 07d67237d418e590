"""Jobs that ingest raw JSON responses into typed tables.

Failed responses and rejected elements are written to tables under ``<output_dir>/quarantine`` and
do not fail the job. Rerunning a job with the same output directory overwrites its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.analytics.box_scores import flatten_team_sections
from hashmark.analytics.expected_points import is_on_grid
from hashmark.analytics.profiles import sort_by_team, profile_teams
from hashmark.operators.filters import where_equal, where_weeks
from hashmark.operators.joins import append
from hashmark.sources import inference
from hashmark.sources.backfill import Backfill
from hashmark.sources.datasets import write_dataset
from hashmark.sources.feeds import read_feed
from hashmark.sources.responses import decode, load, validate
from hashmark.sources.schemas import (
    BETTING_LINES,
    BOX_SCORES,
    GAME_PLAY_STATS,
    GAMES,
    PLAYS,
    PREDICTED_POINTS,
    RAW_FEEDS,
    RESPONSES,
    Feed,
    get_feed,
)
from hashmark.storage import output_folder


def validate_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Assign each response a status, count its valid records and quarantine the rest.

    With ``strict``, any quarantined data raises a ``BadResponseError`` identifying the response.
    """
    output_dir = output_folder(spark, output_dir, "validate_responses")
    batch = validate(read_feed(spark, data_dir, RESPONSES))
    batch.set_aside(f"{output_dir}/quarantine")
    if strict:
        batch.require_clean()
    return batch.summary()


def ingest_play_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = PLAYS,
) -> DataFrame:
    """Decode play responses and write the plays partitioned by year, season type and week.

    Pass a different ``feed`` to decode with its schema.
    """
    output_dir = output_folder(spark, output_dir, "ingest_play_responses")
    return _store_records(read_feed(spark, data_dir, RESPONSES), feed, output_dir)


def season_profiles_from_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int | None = 2019,
    week_start: int = 1,
    week_end: int | None = 15,
    season_type: str | None = "regular",
) -> DataFrame:
    """Ingest a season's raw play responses and write the plays and team profiles."""
    output_dir = output_folder(spark, output_dir, "season_profiles_from_responses")
    week_responses = where_weeks(
        read_feed(spark, data_dir, RESPONSES), week_start, week_end
    )
    season_responses = where_equal(week_responses, year=year, season_type=season_type)
    plays = _store_records(season_responses, PLAYS, output_dir).select(
        *PLAYS.schema.names
    )
    return sort_by_team(
        write_dataset(profile_teams(plays), f"{output_dir}/team_profiles.parquet")
    )


def ingest_box_score_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each game's latest valid box score as a typed document; return flattened team rows."""
    output_dir = output_folder(spark, output_dir, "ingest_box_score_responses")
    box_scores = _load_latest_response_records(
        spark, data_dir, BOX_SCORES, output_dir
    ).dropna(subset="game_id")
    stored_df = write_dataset(box_scores, f"{output_dir}/{BOX_SCORES.name}.parquet")
    teams = flatten_team_sections(stored_df, keys=["game_id", "response_id"])
    return teams.select(*teams.drop("response_id").columns, "response_id")


def predicted_points_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the grid for downs 1-4, using the latest valid response per down and distance."""
    output_dir = output_folder(spark, output_dir, "predicted_points_grid")
    cells = _load_latest_response_records(spark, data_dir, PREDICTED_POINTS, output_dir)
    grid = cells.filter(F.col("down").between(1, 4) & is_on_grid())
    return write_dataset(grid, f"{output_dir}/{PREDICTED_POINTS.name}.parquet")


def backfill_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill betting lines from responses one season at a time, skipping completed seasons."""
    output_dir = output_folder(spark, output_dir, "backfill_lines")
    backfill = Backfill(
        read_feed(spark, data_dir, RESPONSES), BETTING_LINES, output_dir
    )
    backfill.run()
    return backfill.table.read()


def resume_line_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 1,
) -> DataFrame:
    """Simulate a ``backfill_lines`` failure between a write and its checkpoint, then resume.

    The first run completes ``stop_after`` seasons and writes one more without marking it complete.
    """
    output_dir = output_folder(spark, output_dir, "resume_line_ingest")
    interrupted_backfill = Backfill(
        read_feed(spark, data_dir, RESPONSES), BETTING_LINES, output_dir
    )
    interrupted_backfill.run(max_seasons=stop_after)
    for year in interrupted_backfill.pending()[:1]:
        interrupted_backfill.write(year)
    return backfill_lines(spark, data_dir, output_dir)


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types observed in each feed.

    The API publishes no schema, so this report is used to detect new, renamed or newly quoted
    fields. Returns one row per dataset and field.
    """
    return inference.schema_drift(read_feed(spark, data_dir, RESPONSES))


def ingest_with_inferred_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "plays",
) -> DataFrame:
    """Write the records of any dataset, registered or not, using an inferred schema.

    Intended for exploring a new feed. Regular loads should declare a schema, which needs fewer
    passes over the data and keeps the columns stable.
    """
    output_dir = output_folder(spark, output_dir, "ingest_with_inferred_schema")
    batch = inference.screen_without_schema(
        read_feed(spark, data_dir, RESPONSES), dataset
    )
    batch.set_aside(f"{output_dir}/quarantine/{dataset}")
    return write_dataset(
        inference.decode_with_inferred_schema(batch),
        f"{output_dir}/inferred_{dataset}.parquet",
    )


def decoded_responses(
    spark: SparkSession, data_dir: str, dataset: str = "games"
) -> DataFrame:
    """Decode one dataset's responses with its declared schema, without writing output."""
    feed = get_feed(dataset, RAW_FEEDS)
    return decode(read_feed(spark, data_dir, RESPONSES), feed).records(feed)


def decoded_grid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all fetched grid records, including the down and distance from each request."""
    return decoded_responses(spark, data_dir, PREDICTED_POINTS.name)


def decoded_play_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the per-game play stat responses into a single table."""
    return decode(read_feed(spark, data_dir, RESPONSES), GAME_PLAY_STATS).records(
        GAME_PLAY_STATS
    )


def stored_and_waiting_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored games with games from pending responses, by column name."""
    pending_games = decoded_responses(spark, data_dir, GAMES.name)
    return append([read_feed(spark, data_dir, GAMES), pending_games])


def _store_records(responses: DataFrame, feed: Feed, output_dir: str) -> DataFrame:
    records = load(responses, feed, output_dir).records(feed)
    return write_dataset(
        records, f"{output_dir}/{feed.name}.parquet", feed.partition_by
    )


def _load_latest_response_records(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str
) -> DataFrame:
    batch = load(read_feed(spark, data_dir, RESPONSES), feed, output_dir)
    return (
        batch.latest_per(feed.request)
        .records(feed)
        .select(*feed.schema.names, "response_id")
    )
