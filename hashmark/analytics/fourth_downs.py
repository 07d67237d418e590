"""Fourth-down decision analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.analytics.plays import current
from hashmark.functions import football
from hashmark.functions.numbers import clamp
from hashmark.operators.joins import lookup
from hashmark.storage import materialize


def call() -> Column:
    """Classify a play as 'punt', 'kick' (field goal) or 'go' (run or pass); null otherwise."""
    return (
        F.when(football.has_type("Punt"), "punt")
        .when(football.has_type(*football.FIELD_GOAL_TYPES), "kick")
        .when(football.has_type(*football.ATTEMPT_TYPES), "go")
    )


def is_decision() -> Column:
    """Return whether a row is a fourth-down snap with known offense, field position and distance."""
    condition = F.col("down") == 4
    for column in (call(), *map(F.col, ("offense", "away", "yard_line", "distance"))):
        condition &= column.isNotNull()
    return condition


def compute_go_for_it_rates(plays: DataFrame) -> DataFrame:
    """Compute each offense's fourth-down attempt rate and the league rate in the same situations.

    Situations are grouped by season, distance (clamped to 1 through 10) and ten-yard zone.
    """
    situation_keys = ["year", "to_go", "zone"]
    choice = F.col("choice")
    decision_counts = materialize(
        current(
            plays,
            "year",
            F.col("offense").alias("team"),
            clamp(F.col("distance"), 1, 10).alias("to_go"),
            football.ten_yard_zone(football.spot()).alias("zone"),
            call().alias("choice"),
            where=is_decision(),
        )
        .groupBy(*situation_keys, "team")
        .agg(
            F.count_if(choice == "punt").alias("punts"),
            F.count_if(choice == "kick").alias("kicks"),
            F.count_if(choice == "go").alias("attempts"),
            F.count("*").alias("decisions"),
        )
    )
    attempt_rate = F.sum("attempts") / F.sum("decisions")
    league_rates = decision_counts.groupBy(*situation_keys).agg(
        attempt_rate.alias("league_rate")
    )
    expected_rate = F.sum(F.col("league_rate") * F.col("decisions")) / F.sum(
        "decisions"
    )
    return (
        lookup(decision_counts, league_rates, situation_keys)
        .groupBy("year", "team")
        .agg(
            *(F.sum(name).alias(name) for name in ("punts", "kicks", "attempts")),
            attempt_rate.alias("attempt_rate"),
            expected_rate.alias("expected_attempt_rate"),
        )
    )
