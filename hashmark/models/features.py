"""Pre-snap game state features, normalized to roughly unit scale.

Missing values are imputed with typical values and outliers are clamped, so features are never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashmark.functions import football
from hashmark.functions.numbers import clamp, wide

_PERIOD_SECONDS = 15 * 60


def down() -> Column:
    """Return the down, clamped to [1, 4]."""
    return _impute_and_clamp(F.col("down"), 1, 4, typical=1)


def distance() -> Column:
    """Return the yards to go, clamped to [1, 30]."""
    return _impute_and_clamp(F.col("distance"), 1, 30, typical=10)


def log_distance() -> Column:
    """Return the log of the yards to go, centered so that ten yards is 0."""
    return F.log(distance() / 10)


def field_position() -> Column:
    """Scale an offense-relative yard line from -1 (own goal line) to 1 (opponent's goal line)."""
    return _impute_and_clamp(F.col("yard_line"), 0, 100, typical=50) / 50 - 1


def lead() -> Column:
    """Return the offense's lead, in units of two touchdowns."""
    return _impute_and_clamp(football.lead(), -56, 56, typical=0) / 14


def period_fraction_remaining() -> Column:
    """Return the fraction of the period remaining. The feed encodes 0 as null in clock fields."""
    minutes, seconds = (
        F.coalesce(wide(f"clock.{p}"), F.lit(0)) for p in ("minutes", "seconds")
    )
    remaining = F.when(
        F.col("clock").isNotNull(), (minutes * 60 + seconds) / _PERIOD_SECONDS
    )
    return _impute_and_clamp(remaining, 0, 1, typical=0.5)


def period_progress() -> Column:
    """Scale the period from 0 (first) to 0.75 (fourth), with 1 for overtime."""
    return (_impute_and_clamp(F.col("period"), 1, 5, typical=2) - 1) / 4


def game_fraction_remaining() -> Column:
    """Return the fraction of regulation time remaining."""
    return F.greatest(
        0.75 - period_progress() + period_fraction_remaining() / 4, F.lit(0.0)
    )


def down_distance_features() -> dict[str, Column]:
    """Return distance features, down indicators and down-by-log-distance interaction terms."""
    features = {"distance": distance() / 10, "log_distance": log_distance()}
    for down_number in (2, 3, 4):
        is_down = (down() == down_number).cast("int")
        features[f"down_{down_number}"] = is_down
        features[f"down_{down_number}_log_distance"] = is_down * log_distance()
    return features


def field_position_features() -> dict[str, Column]:
    """Return polynomial features of field position, up to degree 3."""
    return {f"field_{power}": field_position() ** power for power in (1, 2, 3)}


def _impute_and_clamp(value: Column, low: float, high: float, typical: float) -> Column:
    return clamp(F.coalesce(value, F.lit(typical)), low, high)
