"""Betting line history and accuracy against results. A negative spread favours the home team."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.analytics.games import get_latest_games, margin, get_team_results
from hashmark.functions.numbers import wide
from hashmark.operators.joins import lookup
from hashmark.operators.series import SeriesSpec, with_next, with_previous
from hashmark.storage import materialize

LINE_KEYS = ("game_id", "provider")


def build_line_history(lines: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots of an unchanged line into validity intervals (SCD Type 2).

    ``valid_to`` is exclusive, and null for the current interval. Snapshots are grouped into
    intervals by the timestamp of the next change.
    """
    series_spec = SeriesSpec.timed(lines, LINE_KEYS, "fetched_at")
    line = F.struct("spread", "over_under")
    lagged_df = with_previous(_get_distinct_snapshots(lines), series_spec, before=line)
    flagged_df = materialize(
        lagged_df.withColumn("changed", line != F.col("before")).drop("before")
    )
    return (
        with_next(
            flagged_df,
            series_spec,
            valid_to=F.when(F.col("changed"), F.col("fetched_at")),
        )
        .groupBy(*LINE_KEYS, "valid_to", "spread", "over_under")
        .agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("snapshots"))
        .select(
            *LINE_KEYS, "valid_from", "valid_to", "spread", "over_under", "snapshots"
        )
    )


def compute_spread_moves(lines: DataFrame) -> DataFrame:
    """Add the previous snapshot's timestamp and spread, and the change in spread.

    Expects distinct snapshots with a non-null spread. The new columns are null for the first one.
    """
    return with_previous(
        lines,
        SeriesSpec.timed(lines, LINE_KEYS, "fetched_at"),
        previous_fetched_at=F.col("fetched_at"),
        previous_spread=F.col("spread"),
    ).withColumn("spread_move", F.col("spread") - F.col("previous_spread"))


def get_opening_and_closing_lines(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Return each provider's first and last pregame quotes for each game."""
    return _aggregate_pregame_quotes(lines, get_latest_games(games, "start_time"))


def compute_consensus_lines(lines: DataFrame, latest_games: DataFrame) -> DataFrame:
    """Compute each game's ``spread`` and ``total`` as the median closing quote across providers.

    Args:
        latest_games: the output of ``get_latest_games``, including ``start_time``.
    """
    quotes = _aggregate_pregame_quotes(lines, latest_games)
    return quotes.groupBy("game_id").agg(
        F.median("closing_spread").alias("spread"),
        F.median("closing_over_under").alias("total"),
    )


def compute_records_against_spread(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each team's season record against the consensus spread and over/under."""
    team_spread = F.when(F.col("is_home"), F.col("spread")).otherwise(-F.col("spread"))
    cover_margin = margin() + team_spread
    total_points = wide("points_for") + F.col("points_against")
    consensus_lines = compute_consensus_lines(
        lines, get_latest_games(games, "start_time")
    )
    return (
        get_team_results(games)
        .join(consensus_lines.dropna(subset="spread"), "game_id")
        .groupBy("year", "team")
        .agg(
            F.count_if(cover_margin > 0).alias("covers"),
            F.count_if(cover_margin < 0).alias("misses"),
            F.count_if(cover_margin == 0).alias("pushes"),
            F.avg(cover_margin).alias("mean_cover_margin"),
            F.count_if(total_points > F.col("total")).alias("overs"),
            F.count_if(total_points < F.col("total")).alias("unders"),
        )
    )


def compute_provider_errors(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Compute the mean absolute error of each provider's lines per season, over completed games.

    ``home_bias`` is signed: a positive value means home teams outperformed the closing spread.
    """
    total_points = wide("points_for") + F.col("points_against")
    home_results = get_team_results(games).filter("is_home")
    scores = home_results.select(
        "game_id", "year", margin().alias("margin"), total_points.alias("points")
    )
    closing_residual = F.col("margin") + F.col("closing_spread")
    return (
        lookup(
            get_opening_and_closing_lines(lines, games), scores, ["game_id"], "inner"
        )
        .groupBy("year", "provider")
        .agg(
            F.count("*").alias("game_count"),
            F.avg(F.abs(F.col("margin") + F.col("opening_spread"))).alias(
                "opening_error"
            ),
            F.avg(F.abs(closing_residual)).alias("closing_error"),
            F.avg(closing_residual).alias("home_bias"),
            F.avg(F.abs(F.col("points") - F.col("closing_over_under"))).alias(
                "over_under_error"
            ),
        )
    )


def _get_distinct_snapshots(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_KEYS, "fetched_at", "spread", "over_under").distinct()


def _aggregate_pregame_quotes(lines: DataFrame, latest_games: DataFrame) -> DataFrame:
    def quoted_at(quote_col: str) -> Column:
        return F.when(F.col(quote_col).isNotNull(), F.col("fetched_at"))

    opening = F.min_by("spread", quoted_at("spread"))
    closing = F.max_by("spread", quoted_at("spread"))
    return (
        lookup(
            lines, latest_games.select("game_id", "start_time"), ["game_id"], "inner"
        )
        .filter(F.col("fetched_at") < F.col("start_time"))
        .groupBy(*LINE_KEYS)
        .agg(
            opening.alias("opening_spread"),
            closing.alias("closing_spread"),
            (closing - opening).alias("spread_move"),
            F.max_by("over_under", quoted_at("over_under")).alias("closing_over_under"),
            F.count_distinct("fetched_at").alias("snapshots"),
        )
    )
