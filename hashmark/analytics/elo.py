"""Elo ratings, updated weekly and carried over between seasons.

All games in a week use the ratings from the start of that week, but weeks must be processed
sequentially. Each week therefore takes one join of ratings to matchups and one aggregation by team.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.analytics.games import get_team_results, win_credit
from hashmark.functions.football import season_phase
from hashmark.operators.joins import append, lookup
from hashmark.sources.schemas import SEASON_WEEK
from hashmark.storage import materialize

INITIAL_RATING = 1500.0
K_FACTOR = 32.0

_WEEK_KEYS = ("year", "phase", "week")
# Maximum number of weeks chained in one query plan before its lineage is truncated.
_MAX_CHAINED_WEEKS = 6

_Week = tuple[int, int, int]


def expected_score(rating: Column, opponent_rating: Column) -> Column:
    """Return a team's win probability, counting a tie as half a win."""
    return 1 / (1 + F.pow(10, (opponent_rating - rating) / 400))


def compute_season_ratings(
    games: DataFrame, initial_rating: float = INITIAL_RATING, k_factor: float = K_FACTOR
) -> DataFrame:
    """Compute each team's game count, final rating and peak rating for every season it played.

    Each week, a rating changes by ``k_factor`` times the mean of actual minus expected score.
    Games with an unknown week cannot be ordered and are excluded.
    """
    return (
        append(_replay_weeks(games, [], initial_rating, k_factor).values())
        .filter(F.col("game_count") > 0)
        .groupBy("year", "team")
        .agg(
            F.sum("game_count").alias("game_count"),
            F.max_by("rating", "leg").alias("rating"),
            F.max("peak_rating").alias("peak_rating"),
        )
    )


def compute_ratings_before_week(
    games: DataFrame,
    week: int,
    initial_rating: float = INITIAL_RATING,
    k_factor: float = K_FACTOR,
) -> DataFrame:
    """Return each team's rating before the given regular-season week of every year in ``games``."""
    years = games.select("year").dropna().distinct().collect()
    cutoffs = [(row.year, 0, week) for row in years]
    history = _replay_weeks(games, cutoffs, initial_rating, k_factor)
    snapshots = (
        history[max(end_week for end_week in history if end_week < cutoff)].withColumn(
            "year", F.lit(cutoff[0])
        )
        for cutoff in cutoffs
    )
    return append([history[()].limit(0), *snapshots]).select("year", "team", "rating")


def _replay_weeks(
    games: DataFrame, cutoffs: Sequence[_Week], initial_rating: float, k_factor: float
) -> dict[tuple, DataFrame]:
    """Process all weeks in small batches that never cross a cutoff or a season boundary.

    Returns:
        A mapping from each batch's last week to every team's final rating, game count and peak
        rating for that batch. The empty tuple maps to the initial ratings.
    """
    matchups = materialize(
        get_team_results(games)
        .dropna(subset=SEASON_WEEK)
        .groupBy("year", season_phase().alias("phase"), "week", "team", "opponent")
        .agg(F.count("*").alias("games"), F.sum(win_credit()).alias("credit"))
        # Write each large week to its own files so that a weekly update can skip the other weeks.
        .hint("rebalance", *_WEEK_KEYS)
        .sortWithinPartitions(*_WEEK_KEYS)
    )
    batches: list[list[_Week]] = []
    for week_key in sorted(
        map(tuple, matchups.select(*_WEEK_KEYS).distinct().collect())
    ):
        batch_start = (
            batches[-1][0]
            if batches and len(batches[-1]) < _MAX_CHAINED_WEEKS
            else None
        )
        if (
            batch_start
            and batch_start[0] == week_key[0]
            and not any(batch_start < cutoff <= week_key for cutoff in cutoffs)
        ):
            batches[-1].append(week_key)
        else:
            batches.append([week_key])

    initial_stats = {
        "game_count": F.lit(0).cast("bigint"),
        "peak_rating": F.lit(None).cast("double"),
    }
    ratings = (
        matchups.select("team")
        .distinct()
        .withColumns({"rating": F.lit(initial_rating), **initial_stats})
    )
    history = {
        (): ratings.withColumns({"year": F.lit(None).cast("int"), "leg": F.lit(0)})
    }
    for batch_number, batch in enumerate(batches, start=1):
        ratings = ratings.withColumns(initial_stats)
        for year, phase, week in batch:
            in_week = (
                (F.col("year") == year)
                & (F.col("phase") == phase)
                & (F.col("week") == week)
            )
            ratings = _play(ratings, matchups.filter(in_week), k_factor)
        ratings = materialize(ratings)
        history[batch[-1]] = ratings.withColumns(
            {"year": F.lit(year), "leg": F.lit(batch_number)}
        )
    return history


def _play(ratings: DataFrame, matchups: DataFrame, k_factor: float) -> DataFrame:
    """Update team ratings with one week's results.

    The opponent's rating comes from a window over the two rows of each matchup. This spreads the
    games of a skewed key, such as a catch-all team, across tasks and reads the ratings only once,
    so weekly updates can be chained.
    """
    matchup_window = Window.partitionBy(
        F.least("team", "opponent"), F.greatest("team", "opponent")
    )
    rating, games = F.col("rating"), F.col("games")
    expected = expected_score(rating, F.sum(rating).over(matchup_window) - rating)
    updated_rating = F.max(rating) + k_factor * F.sum("surprise") / F.sum(games)
    return (
        lookup(ratings, matchups, ["team"])
        .withColumn("surprise", F.col("credit") - games * expected)
        .groupBy("team")
        .agg(
            F.coalesce(updated_rating, F.max(rating)).alias("rating"),
            (F.max("game_count") + F.coalesce(F.sum(games), F.lit(0))).alias(
                "game_count"
            ),
            F.greatest(F.max("peak_rating"), updated_rating).alias("peak_rating"),
        )
    )
