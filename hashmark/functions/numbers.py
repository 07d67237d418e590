"""Numeric column helpers shared by the analytics modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since NaN propagates through means and sorts above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return F.when(F.abs(value) < float("inf"), value)


def wide(name: str) -> Column:
    """Cast an integer column to bigint to prevent arithmetic overflow on extreme values."""
    return F.col(name).cast("bigint")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to an inclusive range; null becomes the lower bound."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def mean_where(condition: Column, name: str) -> Column:
    """Average a column over the rows matching a condition; null if none match."""
    return F.avg(F.when(condition, F.col(name)))


def sum_where(condition: Column, name: str) -> Column:
    """Sum a column over the rows matching a condition; 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))


def value_where(condition: Column, value: Column | str) -> Column:
    """Aggregate a group to the value of its single row matching a condition; null if none match."""
    return F.max(F.when(condition, F.col(value) if isinstance(value, str) else value))
