"""Filters built from request parameters, and helpers for missing values."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from hashmark.functions.numbers import nan_to_null


def where_equal(df: DataFrame, **values: object) -> DataFrame:
    """Keep rows whose columns equal the given values.

    Only ``None`` disables a filter; 0 and the empty string are treated as ordinary values.
    """
    for name, value in values.items():
        if value is not None:
            df = df.filter(F.col(name) == F.lit(value))
    return df


def where_any_equal(df: DataFrame, names: Iterable[str], value: object) -> DataFrame:
    """Keep rows where any of the columns equals ``value``; ``None`` disables the filter."""
    if value is None:
        return df
    return df.filter(
        reduce(operator.or_, (F.col(name) == F.lit(value) for name in names))
    )


def where_weeks(
    df: DataFrame, week_start: int | None, week_end: int | None
) -> DataFrame:
    """Keep rows from ``week_start`` (inclusive) to ``week_end`` (exclusive).

    If only ``week_start`` is given, keep just that week. If neither is given, keep all weeks.
    """
    if week_end is None:
        return where_equal(df, week=week_start)
    filtered = df.filter(F.col("week") < week_end)
    return (
        filtered if week_start is None else filtered.filter(F.col("week") >= week_start)
    )


def where_in(
    df: DataFrame, name: str, ids: int | Iterable[int] | DataFrame | None
) -> DataFrame:
    """Filter by a single id, an iterable of ids, or the ids in a DataFrame's first column."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return df.join(ids.select(ids[0].alias(name)), name, "left_semi")
    return df.filter(F.col(name).isin([ids] if isinstance(ids, int) else list(ids)))


def flag_to_string(flag: bool | str | None) -> str | None:
    """Convert a request flag to the feeds' format: booleans become 'true' and 'false'."""
    return str(flag).lower() if isinstance(flag, bool) else flag


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"input lacks the needed columns: {', '.join(missing)}")


def is_present(df: DataFrame, name: str) -> Column:
    """Return whether a column is neither null nor NaN. Nested struct fields are not checked."""
    value = column(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return value.isNotNull() & ~F.isnan(value)
    return value.isNotNull()


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every top-level double column."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns({name: nan_to_null(column(name)) for name in double_cols})


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
