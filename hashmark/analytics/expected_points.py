"""Expected points added (EPA) per play, based on the API's predicted points grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions import football
from hashmark.functions.numbers import wide
from hashmark.operators.joins import lookup

GRID_KEYS = ("down", "distance", "yard_line")
# Columns that ``points_added`` requires in addition to ``play_id``.
VALUATION_COLUMNS = (
    "game_id",
    "offense",
    "play_type",
    "yards_gained",
    "ppa",
    *GRID_KEYS,
)


def is_on_grid() -> Column:
    """Return whether ``distance`` is within the range requested for the grid."""
    return F.col("distance").between(1, 99)


def situation_struct(down: Column, distance: Column, yard_line: Column) -> Column:
    """Build the (down, distance, yard line) lookup key for ``with_expected_points``."""
    values = (down, distance, yard_line)
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in zip(GRID_KEYS, values))
    )


def first_down_at(yard_line: Column) -> Column:
    """Return the first-and-ten or first-and-goal situation at the given yard line."""
    return situation_struct(F.lit(1), F.least(F.lit(10), 100 - yard_line), yard_line)


def with_expected_points(
    df: DataFrame, grid: DataFrame, **situations: Column
) -> DataFrame:
    """Add an expected points column for each named situation, null if the grid has no match.

    Missing or duplicate keys in the grid never change the row count.
    """
    join_keys = [f"_cell_{name}" for name in GRID_KEYS]
    deduplicated_grid = (
        grid.dropna()
        .groupBy(*(wide(name).alias(key) for name, key in zip(GRID_KEYS, join_keys)))
        .agg(F.max("predicted_points").alias("_points"))
    )
    for name, situation in situations.items():
        keyed_df = df.withColumns(
            {key: situation[field] for field, key in zip(GRID_KEYS, join_keys)}
        )
        df = (
            lookup(keyed_df, deduplicated_grid, join_keys)
            .withColumnRenamed("_points", name)
            .drop(*join_keys)
        )
    return df


def points_added(
    prepared_plays: DataFrame, grid: DataFrame, *extra_columns: str
) -> DataFrame:
    """Compute expected points before and after each play, and EPA, from the offense's perspective.

    Args:
        extra_columns: additional play columns to pass through to the result.
    """
    down, distance, yard_line, gain = map(wide, (*GRID_KEYS, "yards_gained"))
    end_yard_line = yard_line + gain
    is_turnover = football.has_type(
        "Pass Interception Return", "Fumble Recovery (Opponent)"
    )
    is_turnover_on_downs = (gain < distance) & (down >= 4)
    next_situation = (
        F.when(is_turnover, first_down_at(100 - yard_line))
        .when(is_turnover_on_downs, first_down_at(100 - end_yard_line))
        .when(gain >= distance, first_down_at(end_yard_line))
        .otherwise(situation_struct(down + 1, distance - gain, end_yard_line))
    )
    plays_with_points = with_expected_points(
        prepared_plays,
        grid,
        points_before=situation_struct(down, distance, yard_line),
        _following=next_situation,
    )
    sign = F.when(is_turnover | is_turnover_on_downs, -1).otherwise(1)
    points_after = F.coalesce(football.points_scored(), sign * F.col("_following"))
    return plays_with_points.select(
        "play_id",
        "game_id",
        "offense",
        "ppa",
        "points_before",
        points_after.alias("points_after"),
        (points_after - F.col("points_before")).alias("points_added"),
        *extra_columns,
    )
