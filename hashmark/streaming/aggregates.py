"""Streaming aggregations of the play feed that are unaffected by arrival order and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.sources.tables import Table
from hashmark.streaming.runner import LiveTable


def scoreboard(plays: DataFrame, output_dir: str) -> LiveTable:
    """Maintain one row per game, taken from its latest play that has both teams and scores."""
    is_home_offense = F.col("offense") == F.col("home")
    offense_score = F.col("offense_score")
    defense_score = F.col("defense_score")
    valid_plays = plays.dropna(
        subset=["home", "away", "offense_score", "defense_score"]
    ).filter(is_home_offense | (F.col("offense") == F.col("away")))
    states = valid_plays.select(
        "game_id",
        "play_id",
        "home",
        "away",
        F.when(is_home_offense, offense_score)
        .otherwise(defense_score)
        .alias("home_score"),
        F.when(is_home_offense, defense_score)
        .otherwise(offense_score)
        .alias("away_score"),
        "offense",
        "period",
        "down",
        "distance",
        "play_type",
        "fetched_at",
    )
    state = F.struct(*states.drop("game_id").columns)
    latest = F.max_by(state, F.struct("play_id", "fetched_at")).alias("newest")
    games = (
        states.groupBy("game_id")
        .agg(latest)
        .select("game_id", "newest.*")
        .drop("fetched_at")
    )
    return _upsert_aggregate(games, ["game_id"], output_dir, "scoreboard")


def momentum(
    plays: DataFrame,
    output_dir: str,
    window_duration: str = "30 minutes",
    slide_duration: str = "10 minutes",
) -> LiveTable:
    """Aggregate each offense's play count, total PPA and max PPA over sliding event-time windows.

    Plays are not deduplicated, and there is no watermark, so windows accept late data indefinitely.
    """
    windows = (
        plays.dropna(subset=["wallclock", "offense", "ppa"])
        .groupBy(
            "game_id", "offense", F.window("wallclock", window_duration, slide_duration)
        )
        .agg(
            F.count("*").alias("play_count"),
            F.sum("ppa").alias("total_ppa"),
            F.max("ppa").alias("best_ppa"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    keys = ["game_id", "offense", "window_start"]
    metrics = windows.select(*keys, "window_end", "play_count", "total_ppa", "best_ppa")
    return _upsert_aggregate(metrics, keys, output_dir, "momentum")


def _upsert_aggregate(
    df: DataFrame, keys: list[str], output_dir: str, name: str
) -> LiveTable:
    """Upsert a streaming aggregate into a table; each micro-batch writes only the changed rows."""
    table = Table(df.sparkSession, f"{output_dir}/{name}.parquet", df.schema, keys=keys)
    return LiveTable(df, table.merge, table.read, output_dir, "update")
