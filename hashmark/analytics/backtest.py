"""Walk-forward backtest of single-signal models against the closing spread, refitted weekly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hashmark.analytics.games import get_latest_games
from hashmark.functions.football import season_phase
from hashmark.functions.numbers import finite_or_null
from hashmark.operators.joins import lookup
from hashmark.operators.nested import stack
from hashmark.storage import materialize

SIGNALS = ("form", "success", "talent")
# Amounts won and lost per bet at standard -110 odds.
PAYOUT, STAKE = 100, 110

_SIGNAL_WEEK_KEYS = ["signal", "year", "phase", "week"]


def backtest(
    matchups: DataFrame, games: DataFrame, min_edge: float = 3.0, min_games: int = 30
) -> DataFrame:
    """Return bet outcomes, profit and running balance for each signal and week with bets.

    A signal is the home team's value minus the away team's. A linear regression fitted on all prior
    weeks predicts the margin, and a bet is placed if it beats the spread by at least ``min_edge``.

    Args:
        matchups: the output of ``matchups.build_pregame_features``.
    """
    signal_diffs = {
        s: {"gap": finite_or_null(F.col(f"home_{s}") - F.col(f"away_{s}"))}
        for s in SIGNALS
    }
    samples = materialize(
        matchups.join(get_latest_games(games, "season_type", "week"), "game_id")
        .withColumns(
            {"phase": season_phase(), "margin": F.col("home_margin").cast("double")}
        )
        .select(
            stack(**signal_diffs).alias("signal", "gap"),
            *_SIGNAL_WEEK_KEYS[1:],
            "spread",
            "margin",
        )
        .dropna(subset=["gap", "margin"])
    )
    predicted_margin = F.col("mean_margin") + F.col("slope") * (
        F.col("gap") - F.col("mean_gap")
    )
    edge = F.round(predicted_margin + F.col("spread"), 6)
    cover_margin = F.signum(edge) * (F.col("margin") + F.col("spread"))
    return (
        lookup(
            samples,
            _fit_prior_week_regressions(samples, min_games),
            _SIGNAL_WEEK_KEYS,
            "inner",
        )
        .filter(F.abs(edge) >= min_edge)
        .groupBy(*_SIGNAL_WEEK_KEYS)
        .agg(
            F.count_if(cover_margin > 0).alias("covers"),
            F.count_if(cover_margin < 0).alias("misses"),
            F.count_if(cover_margin == 0).alias("pushes"),
        )
        .withColumn("profit", PAYOUT * F.col("covers") - STAKE * F.col("misses"))
        .withColumn("balance", F.sum("profit").over(_weekly_window()))
        .withColumn("phase", F.when(F.col("phase") == 0, "regular").otherwise("other"))
    )


def _weekly_window() -> WindowSpec:
    """Return a per-signal window over weekly aggregates; its size is independent of game count."""
    return Window.partitionBy("signal").orderBy(*_SIGNAL_WEEK_KEYS[1:])


def _fit_prior_week_regressions(samples: DataFrame, min_games: int) -> DataFrame:
    """Fit a least-squares regression for each week from the pooled moments of all prior weeks."""
    weekly_stats = samples.groupBy(*_SIGNAL_WEEK_KEYS).agg(
        F.count("*").alias("games"),
        F.avg("gap").alias("gap"),
        F.avg("margin").alias("margin"),
        F.var_pop("gap").alias("variance"),
        F.covar_pop("gap", "margin").alias("covariance"),
        F.round(F.min("gap"), 9).alias("low"),
        F.round(F.max("gap"), 9).alias("high"),
    )
    prior_weeks = _weekly_window().rowsBetween(Window.unboundedPreceding, -1)
    game_count = F.sum("games").over(prior_weeks)

    def pooled_mean(value: Column) -> Column:
        return F.sum(F.col("games") * value).over(prior_weeks) / game_count

    # Shift by the first week's mean to avoid catastrophic cancellation in the sums of squares.
    offset, margin = F.col("offset"), F.col("margin")
    variance = pooled_mean(F.col("variance") + offset**2) - pooled_mean(offset) ** 2
    covariance = pooled_mean(F.col("covariance") + offset * margin) - pooled_mean(
        offset
    ) * pooled_mean(margin)
    can_fit = (game_count >= min_games) & (
        F.min("low").over(prior_weeks) < F.max("high").over(prior_weeks)
    )
    return weekly_stats.withColumn(
        "offset", F.col("gap") - F.first("gap").over(_weekly_window())
    ).select(
        *_SIGNAL_WEEK_KEYS,
        pooled_mean(F.col("gap")).alias("mean_gap"),
        pooled_mean(margin).alias("mean_margin"),
        F.when(can_fit, F.try_divide(covariance, variance)).alias("slope"),
    )
