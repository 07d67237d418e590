"""Efficiency metrics by game, week, conference and situation. All functions take prepared plays."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.analytics.games import get_latest_games
from hashmark.functions import football
from hashmark.functions.numbers import mean_where, sum_where
from hashmark.operators.bootstrap import ratio_intervals
from hashmark.operators.joins import lookup
from hashmark.operators.nested import stack
from hashmark.operators.ranking import with_percentile_rank, with_percentile_ranks
from hashmark.operators.sketches import QUANTILE_ACCURACY
from hashmark.storage import materialize


def per_game(prepared_plays: DataFrame) -> DataFrame:
    """Compute play count, success rate, mean PPA and explosiveness per game and team.

    Each metric is reported for both offense and defense.
    """

    def build_metrics(side: str) -> list[Column]:
        on_side = F.col("side") == side
        return [
            F.count_if(on_side).alias(f"{side}_plays"),
            mean_where(on_side, "success").alias(f"{side}_success"),
            mean_where(on_side, "ppa").alias(f"{side}_ppa"),
            mean_where(on_side & football.is_successful(), "ppa").alias(
                f"{side}_isoppp"
            ),
        ]

    sides = {"off": {"team": F.col("offense")}, "def": {"team": F.col("defense")}}
    return (
        prepared_plays.select(
            "game_id", "success", "ppa", stack(**sides).alias("side", "team")
        )
        .groupBy("game_id", "team")
        .agg(*build_metrics("off"), *build_metrics("def"))
    )


def compute_season_to_date(prepared_plays: DataFrame) -> DataFrame:
    """Compute cumulative success rate, explosiveness and ranks per offense and regular-season week.

    Metrics are forward-filled through bye weeks. The windows operate on one row per week.
    """
    regular_plays = prepared_plays.filter(F.col("season_type") == "regular")
    weekly_totals = materialize(aggregate_offense_totals(regular_plays, "year", "week"))
    season_weeks = weekly_totals.groupBy("year").agg(
        F.collect_set("week").alias("weeks")
    )

    season_window = Window.partitionBy("year", "team").orderBy("week")
    plays = F.sum("plays").over(season_window)
    successes = F.sum("successes").over(season_window)
    cumulative_df = weekly_totals.withColumns(
        {
            "play_count": plays,
            "success_rate": successes / plays,
            "isoppp": F.try_divide(
                F.sum("successful_ppa").over(season_window), successes
            ),
            "next_week": F.lead("week").over(season_window),
        }
    ).withColumn(
        "change", F.col("success_rate") - F.lag("success_rate").over(season_window)
    )

    def is_in_fill_range(week: Column) -> Column:
        return (week >= F.col("week")) & F.coalesce(
            week < F.col("next_week"), F.lit(True)
        )

    change = F.when(F.col("as_of") == F.col("week"), F.col("change")).otherwise(0.0)
    filled_df = (
        lookup(cumulative_df, season_weeks, ["year"])
        .withColumn("as_of", F.explode(F.filter("weeks", is_in_fill_range)))
        .withColumns({"week": F.col("as_of"), "success_change": change})
        .select(
            "year",
            "week",
            "team",
            "play_count",
            "success_rate",
            "isoppp",
            "success_change",
        )
    )
    rank_cols = {"success_rate": "success_rank", "isoppp": "isoppp_rank"}
    return with_percentile_ranks(
        materialize(filled_df), rank_cols, "team", ["year", "week"]
    ).select(
        "year",
        "week",
        "team",
        "play_count",
        *chain(*rank_cols.items()),
        "success_change",
    )


def aggregate_by_conference(prepared_plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute overall and non-conference offensive efficiency per conference and season."""

    def select_by_side(home_col: str, away_col: str) -> Column:
        is_home = F.col("team") == F.col("home")
        is_away = F.col("team") == F.col("away")
        return F.when(is_home, F.col(home_col)).when(is_away, F.col(away_col))

    latest_games = get_latest_games(
        games, "home", "away", "home_conference", "away_conference"
    )
    is_non_conference = ~F.col("conference").eqNullSafe(
        select_by_side("away_conference", "home_conference")
    )
    non_conference_rate = F.try_divide(
        sum_where(is_non_conference, "successes"), sum_where(is_non_conference, "plays")
    )
    conference_stats = (
        aggregate_offense_totals(prepared_plays, "year", "game_id")
        .join(latest_games, "game_id")
        .withColumn("conference", select_by_side("home_conference", "away_conference"))
        .dropna(subset="conference")
        .groupBy("year", "conference")
        .agg(
            F.count_distinct("team").alias("team_count"),
            F.sum("plays").alias("play_count"),
            (F.sum("successes") / F.sum("plays")).alias("success_rate"),
            F.try_divide(F.sum("successful_ppa"), F.sum("successes")).alias("isoppp"),
            non_conference_rate.alias("outside_success_rate"),
        )
    )
    return with_percentile_rank(
        materialize(conference_stats), "success_rate", "success_rank", ["year"]
    )


def aggregate_by_situation(prepared_plays: DataFrame) -> DataFrame:
    """Aggregate each offense's season overall, by down, by down and distance, and by field zone.

    Dimensions that are not part of a grouping set are filled with 'all'.
    """
    dimensions = {
        "down": F.col("down").cast("string"),
        "distance_band": football.distance_band(),
        "field_zone": football.field_zone(),
    }
    team_keys = ["year", "team"]
    grouping_sets = [
        team_keys,
        [*team_keys, "down"],
        [*team_keys, "down", "distance_band"],
        [*team_keys, "field_zone"],
    ]
    return (
        prepared_plays.filter(F.col("down").between(1, 4))
        .withColumns({"team": F.col("offense"), **dimensions})
        .groupingSets(grouping_sets, *team_keys, *dimensions)
        .agg(
            F.count("*").alias("play_count"),
            F.avg("run_attempt").alias("run_rate"),
            F.avg("success").alias("success_rate"),
            F.avg("yards_gained").alias("mean_yards"),
            F.avg("ppa").alias("mean_ppa"),
        )
        .fillna("all", list(dimensions))
    )


def compute_gain_quantiles(prepared_plays: DataFrame) -> DataFrame:
    """Compute approximate quantiles of yards and PPA per play for each offense and season."""

    def build_quantile_cols(
        column: str, prefix: str, percentiles: list[int]
    ) -> list[Column]:
        quantiles = F.percentile_approx(
            column, [p / 100 for p in percentiles], QUANTILE_ACCURACY
        )
        return [
            quantiles[i].alias(f"{prefix}_p{percentile}")
            for i, percentile in enumerate(percentiles)
        ]

    return prepared_plays.groupBy("year", F.col("offense").alias("team")).agg(
        F.count("*").alias("play_count"),
        *build_quantile_cols("yards_gained", "yards", [50, 90, 99]),
        *build_quantile_cols("ppa", "ppa", [10, 50, 90]),
    )


def bootstrap_success_intervals(
    prepared_plays: DataFrame, confidence: float = 0.9
) -> DataFrame:
    """Bootstrap a confidence interval for each offense's season success rate, resampling games."""
    game_totals = aggregate_offense_totals(prepared_plays, "year", "game_id").drop(
        "successful_ppa"
    )
    sampling_units = game_totals.withColumnsRenamed(
        {"game_id": "unit", "successes": "part", "plays": "whole"}
    )
    intervals = ratio_intervals(sampling_units, ["year", "team"], confidence)
    return intervals.withColumnsRenamed(
        {"units": "game_count", "ratio": "success_rate"}
    )


def aggregate_offense_totals(prepared_plays: DataFrame, *group_cols: str) -> DataFrame:
    """Total plays, successes and successful-play PPA by ``group_cols`` and offense (``team``)."""
    return prepared_plays.groupBy(*group_cols, F.col("offense").alias("team")).agg(
        F.count("*").alias("plays"),
        F.sum("success").alias("successes"),
        sum_where(football.is_successful(), "ppa").alias("successful_ppa"),
    )
