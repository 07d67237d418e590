"""Drive summaries, state transitions and scoring probabilities."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hashmark.analytics.plays import current
from hashmark.functions import football
from hashmark.functions.football import has_type
from hashmark.operators.joins import append
from hashmark.operators.series import SeriesSpec, with_next

DRIVE_KEYS = ("game_id", "drive_number")

# Play types that count towards offensive yardage; other types report return or kick yards.
_ADVANCING_TYPES = ("Rush", "Pass Reception", "Sack", *football.TOUCHDOWN_TYPES)
_SCORING_RESULTS = ("touchdown", "field_goal")
_PROBABILITY_COLUMNS = {
    "down": "int",
    "distance_band": "string",
    "zone": "int",
    "snap_count": "bigint",
    "touchdown_chance": "double",
    "field_goal_chance": "double",
}


def summarize_drives(plays: DataFrame, are_current: bool = False) -> DataFrame:
    """Return one row per drive with its starting situation, snap count, yards and result.

    Args:
        are_current: whether ``plays`` is already deduplicated to the latest version of each play.
    """
    start = F.struct(
        "offense",
        F.col("period").alias("start_period"),
        football.spot().alias("start_yard"),
    )
    yards = F.when(has_type(*_ADVANCING_TYPES), F.col("yards_gained"))
    return (
        _get_drive_snaps(
            plays, start.alias("start"), yards.alias("yards"), are_current=are_current
        )
        .groupBy(*DRIVE_KEYS)
        .agg(
            F.min_by("start", "play_id").alias("start"),
            F.count("*").alias("snap_count"),
            F.coalesce(F.sum("yards"), F.lit(0)).alias("yards"),
            F.max_by("result", "play_id").alias("result"),
        )
        .select(*DRIVE_KEYS, "start.*", "snap_count", "yards", "result")
    )


def count_state_transitions(plays: DataFrame) -> DataFrame:
    """Count transitions from each ``state`` to a ``next_state`` or a drive ``result``.

    A state is a down, a distance band and a ten-yard zone, so there are at most 120.
    """
    spot = football.spot()
    is_valid = (
        F.col("down").between(1, 4)
        & F.col("distance").isNotNull()
        & spot.between(1, 99)
    )
    state = F.struct("down", football.distance_band(), football.ten_yard_zone(spot))
    snaps = _get_drive_snaps(plays, F.when(is_valid, state).alias("state"))

    series_spec = SeriesSpec.numbered(plays, DRIVE_KEYS, "play_id")
    state_pairs = with_next(snaps, series_spec, next_state=F.col("state"))
    drive_results = snaps.groupBy(*DRIVE_KEYS).agg(
        F.max_by("state", F.when(F.col("state").isNotNull(), F.col("play_id"))).alias(
            "state"
        ),
        F.max_by("result", "play_id").alias("result"),
    )
    transitions = append(
        [
            state_pairs.select("state", "next_state").dropna(),
            drive_results.dropna(subset="state"),
        ]
    )
    return transitions.groupBy("state", "next_state", "result").agg(
        F.count("*").alias("snaps")
    )


def compute_scoring_probabilities(plays: DataFrame) -> DataFrame:
    """Compute touchdown and field goal probabilities per state with an absorbing Markov chain.

    The transition counts are safe to collect: at most 120 by 128 cells, regardless of input size.
    """
    probabilities = _solve_absorbing_chain(count_state_transitions(plays).collect())
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PROBABILITY_COLUMNS.items()
    )
    return plays.sparkSession.createDataFrame(probabilities, schema)


def _get_drive_snaps(
    plays: DataFrame, *columns: Column, are_current: bool = False
) -> DataFrame:
    """Return the latest version of each snap, with the ``result`` if its drive ended there."""
    is_snap = has_type(*football.SNAP_TYPES) & F.col("drive_number").isNotNull()
    if are_current:
        return plays.where(is_snap).select(
            "play_id", *DRIVE_KEYS, _drive_result(), *columns
        )
    return current(plays, *DRIVE_KEYS, _drive_result(), *columns, where=is_snap)


def _drive_result() -> Column:
    is_lost_fumble = has_type("Fumble Recovery (Opponent)", "Fumble Return Touchdown")
    is_turnover_on_downs = (F.col("down") >= 4) & (
        F.col("yards_gained") < F.col("distance")
    )
    return (
        F.when(has_type(*football.TOUCHDOWN_TYPES), "touchdown")
        .when(has_type("Field Goal Good"), "field_goal")
        .when(has_type("Field Goal Missed"), "missed_field_goal")
        .when(has_type("Punt"), "punt")
        .when(has_type("Safety"), "safety")
        .when(F.col("play_type").contains("Interception") | is_lost_fumble, "turnover")
        .when(is_turnover_on_downs, "downs")
        .otherwise("other")
        .alias("result")
    )


def _solve_absorbing_chain(transitions: Sequence[Row]) -> pd.DataFrame:
    states = sorted({tuple(transition.state) for transition in transitions})
    state_index = {state: i for i, state in enumerate(states)}
    snap_counts = np.zeros((len(states), 1), dtype=np.int64)
    transition_matrix = np.zeros((len(states), len(states)))
    scoring_probs = np.zeros((len(states), len(_SCORING_RESULTS)))
    for transition in transitions:
        i = state_index[transition.state]
        snap_counts[i] += transition.snaps
        if transition.next_state is not None:
            transition_matrix[i, state_index[transition.next_state]] = transition.snaps
        elif transition.result in _SCORING_RESULTS:
            scoring_probs[i, _SCORING_RESULTS.index(transition.result)] = (
                transition.snaps
            )

    # Repeated squaring doubles the number of steps covered on each iteration. There is no
    # subtraction, so unreachable results keep a probability of exactly 0.
    transition_matrix, scoring_probs = (
        transition_matrix / snap_counts,
        scoring_probs / snap_counts,
    )
    for _ in range(64):
        scoring_probs, transition_matrix = (
            scoring_probs + transition_matrix @ scoring_probs,
            transition_matrix @ transition_matrix,
        )
    rows = [
        (*state, *snap_counts[i], *scoring_probs[i]) for state, i in state_index.items()
    ]
    return pd.DataFrame(rows, columns=list(_PROBABILITY_COLUMNS))
