"""Play impact, game swings and calibration based on the provider's win probabilities.

``win_prob`` is the home team's win probability before a play. A series is one game in one variant
(spread-adjusted or unadjusted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashmark.analytics.games import get_winners
from hashmark.analytics.plays import current
from hashmark.operators.series import SeriesSpec, with_next
from hashmark.sources.schemas import SEASON_WEEK
from hashmark.storage import materialize

SERIES_KEYS = ("game_id", "spread_adjusted")


def compute_wpa(win_probability: DataFrame) -> DataFrame:
    """Compute ``home_wpa``, the win probability change to the next point; null at a series' end."""
    points = _points(win_probability)
    with_next_prob = with_next(
        points, _build_series(win_probability), after=F.col("win_prob")
    )
    return with_next_prob.select(
        *points.columns, (F.col("after") - F.col("win_prob")).alias("home_wpa")
    )


def summarize_swings(win_probability: DataFrame, games: DataFrame) -> DataFrame:
    """Summarize swings, favourite changes and the winner's minimum win probability per series."""
    win_prob = F.col("win_prob")
    home_favoured = F.when(win_prob != 0.5, win_prob > 0.5)
    swing = F.coalesce(F.abs(F.col("after") - win_prob), F.lit(0.0))
    points = _points(win_probability)
    series_spec = _build_series(win_probability)
    series_stats = (
        with_next(points, series_spec, after=win_prob, favoured_next=home_favoured)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("point_count"),
            F.sum(swing).alias("total_swing"),
            F.max(swing).alias("largest_swing"),
            F.count_if(home_favoured != F.col("favoured_next")).alias(
                "favourite_changes"
            ),
            F.min(win_prob).alias("home_low"),
            (1 - F.max(win_prob)).alias("away_low"),
        )
    )
    home_won = F.col("home_won")
    winner_min_prob = F.when(home_won, F.col("home_low")).when(
        ~home_won, F.col("away_low")
    )
    return (
        series_stats.join(get_winners(games), "game_id", "left")
        .withColumn("winner_low", winner_min_prob)
        .drop("home_low", "away_low", "home_won")
    )


def get_top_swings(
    win_probability: DataFrame, plays: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's top plays by absolute change in unadjusted win probability."""
    wpa = compute_wpa(win_probability.filter(F.col("spread_adjusted") == "false"))
    current_plays = current(plays, "game_id", *SEASON_WEEK, "fetched_at")
    abs_wpa = F.round(F.abs("home_wpa"), 9)
    rank_window = Window.partitionBy(*SEASON_WEEK).orderBy(
        abs_wpa.desc(), "game_id", "play_number"
    )
    # Spark applies the window limit in each task before the shuffle, avoiding a full sort per week.
    top_plays = materialize(
        wpa.dropna(subset="home_wpa")
        .join(current_plays, ["game_id", "play_id"])
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    # Play text accounts for most of the table's size, so join it last, for the top plays only.
    version_keys = ["play_id", "fetched_at"]
    play_texts = plays.join(top_plays, version_keys, "left_semi").select(
        *version_keys, "offense", "play_text"
    )
    output_cols = [
        "game_id",
        "play_number",
        "play_id",
        "offense",
        "play_text",
        "home_wpa",
    ]
    return top_plays.join(play_texts.distinct(), version_keys).select(
        *SEASON_WEEK, "place", *output_cols
    )


def compute_calibration(win_probability: DataFrame, games: DataFrame) -> DataFrame:
    """Compare predicted probabilities with observed home win rates, in ten buckets per variant."""
    win_prob = F.col("win_prob")
    home_won = F.col("home_won")
    bucket = F.least(F.floor(win_prob * 10), F.lit(9)).cast("int")
    game_buckets = (
        _points(win_probability)
        .filter(win_prob.between(0, 1))
        .groupBy(*SERIES_KEYS, bucket.alias("bucket"))
        .agg(
            F.count("*").alias("points"),
            F.sum(win_prob).alias("chances"),
            F.sum((1 - win_prob) ** 2).alias("error_if_won"),
            F.sum(win_prob**2).alias("error_if_lost"),
        )
    )
    point_count = F.sum("points")
    squared_error = F.when(home_won, F.col("error_if_won")).otherwise(
        F.col("error_if_lost")
    )
    return (
        game_buckets.join(get_winners(games), "game_id")
        .groupBy("spread_adjusted", "bucket")
        .agg(
            point_count.alias("point_count"),
            F.count("*").alias("game_count"),
            (F.sum("chances") / point_count).alias("mean_win_prob"),
            (F.sum(F.col("points") * home_won.cast("int")) / point_count).alias(
                "home_win_share"
            ),
            (F.sum(squared_error) / point_count).alias("brier"),
        )
    )


def _points(win_probability: DataFrame) -> DataFrame:
    non_null = win_probability.dropna(subset="win_prob")
    return non_null.select(
        *SERIES_KEYS, "play_number", "play_id", "win_prob"
    ).distinct()


def _build_series(win_probability: DataFrame) -> SeriesSpec:
    return SeriesSpec.numbered(win_probability, SERIES_KEYS, "play_number")
