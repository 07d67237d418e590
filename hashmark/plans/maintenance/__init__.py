"""Jobs that persist feeds, update stored tables and identify missing data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.analytics.audits import find_missing_downloads, compute_weekly_checksums
from hashmark.operators.joins import append, union_with_label, lookup
from hashmark.operators.versions import keep_latest_wide
from hashmark.sources import schemas
from hashmark.sources.feeds import feed_dataset, feed_table, read_feed
from hashmark.sources.responses import load
from hashmark.sources.schemas import GAMES, PLAYS, RESPONSES, SEASON_WEEK, Feed
from hashmark.sources.updates import refresh_partitions, upsert
from hashmark.storage import materialize, output_folder


def copy_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "player_recruiting",
    format: str = "json",
) -> DataFrame:
    """Write a partitioned copy of a feed as "parquet" or "json" and read it back.

    The output directory can be used as the data directory of other jobs, and the logged path can
    be opened by any reader.
    """
    output_dir = output_folder(spark, output_dir, "copy_feed")
    feed = schemas.get_feed(dataset)
    target = feed_dataset(spark, output_dir, feed, format)
    target.write(read_feed(spark, data_dir, feed))
    return target.read()


def write_partitioned_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write plays by season and week as JSON and Parquet, and checksum each written partition."""
    output_dir = output_folder(spark, output_dir, "write_partitioned_plays")
    checksums = {}
    for file_format in ("json", "parquet"):
        stored_df = copy_feed(
            spark, data_dir, f"{output_dir}/{file_format}", PLAYS.name, file_format
        )
        checksums[file_format] = compute_weekly_checksums(stored_df)
    return union_with_label("format", checksums)


def refresh_late_weeks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime | str = "2020-01-01T00:00:00Z",
) -> DataFrame:
    """Overwrite only the weekly play partitions that have rows fetched since the cutoff.

    If the target has not been written yet, plays fetched before the cutoff are loaded first. A
    timezone-naive cutoff is treated as UTC. Returns each week's row counts before and after.
    """
    since = datetime.fromisoformat(str(cutoff))
    since = since if since.tzinfo else since.replace(tzinfo=UTC)
    plays = read_feed(spark, data_dir, PLAYS)
    target = feed_dataset(
        spark, output_folder(spark, output_dir, "refresh_late_weeks"), PLAYS
    )
    if not target.current():
        target.write(plays.filter(F.col("fetched_at") < F.lit(since)))

    def count_rows_by_week(count_col: str) -> DataFrame:
        return materialize(
            target.read().groupBy(*SEASON_WEEK).agg(F.count("*").alias(count_col))
        )

    counts_before = count_rows_by_week("rows_before")
    is_rewritten = refresh_partitions(target, plays, since).alias("rewritten")
    counts_after = count_rows_by_week("rows_after")
    weekly_counts = lookup(counts_after, counts_before, SEASON_WEEK).fillna(
        {"rows_before": 0}
    )
    return weekly_counts.select(*SEASON_WEEK, "rows_before", "rows_after", is_rewritten)


def upsert_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert plays from pending responses into the table of current plays.

    Returns the full table, with ``action`` set to 'inserted', 'updated' or 'kept'. Only changed
    rows are written, and the upsert is idempotent.
    """
    return _upsert_feed(
        spark, data_dir, PLAYS, output_folder(spark, output_dir, "upsert_plays")
    )


def upsert_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched results, corrections and schedule changes into the table of current games.

    Works like ``upsert_plays``. A game rescheduled to another week is not duplicated.
    """
    return _upsert_feed(
        spark, data_dir, GAMES, output_folder(spark, output_dir, "upsert_games")
    )


def pending_game_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the per-game datasets that still need to be downloaded for completed games.

    Returns one row per game and missing dataset. ``attempts`` counts the responses received so
    far, which helps identify repeatedly failing downloads.
    """
    expected_feeds = (
        PLAYS,
        schemas.BOX_SCORES,
        schemas.PLAY_STATS,
        schemas.WIN_PROBABILITY,
    )
    datasets = {feed.name: read_feed(spark, data_dir, feed) for feed in expected_feeds}
    games = read_feed(spark, data_dir, GAMES)
    responses = read_feed(spark, data_dir, RESPONSES)
    return find_missing_downloads(games, datasets, responses)


def _upsert_feed(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str
) -> DataFrame:
    """Upsert and return all rows with ``action``, seeding a new table from the latest feed rows."""
    # A correction may move a row to another week, so the table is keyed rather than partitioned.
    table = feed_table(spark, output_dir, feed)
    if not table.exists():
        table.replace(keep_latest_wide(read_feed(spark, data_dir, feed), feed.keys))
    batch = load(read_feed(spark, data_dir, RESPONSES), feed, output_dir)
    actions = upsert(table, batch.records(feed))
    unchanged_df, merged_df = table.read_apart()
    labelled_df = merged_df.join(actions.hint("merge"), list(feed.keys), "left")
    return (
        append([unchanged_df, labelled_df])
        .select(*labelled_df.columns)
        .fillna({"action": "kept"})
    )
