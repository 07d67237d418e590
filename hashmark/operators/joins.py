"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashmark.operators.filters import column

# Small enough to sort wide rows in memory, and large enough to avoid small output files.
_ROWS_PER_TASK = 250_000


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key to a DataFrame whose join keys may be skewed.

    Spark broadcasts the table if it is small, and otherwise splits skewed partitions at run time.
    That skew join optimisation requires both sides to come directly from a shuffle, which an
    aggregate on the join keys does not. Null-safe equality forces a separate shuffle on each side;
    it also means that null keys match each other.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def enrich_and_sort(
    rows: DataFrame,
    group_cols: Sequence[str],
    key: str,
    group_attrs: DataFrame,
    row_attrs: DataFrame,
) -> DataFrame:
    """Add attributes to materialized wide rows and sort them by group and key in a single shuffle.

    Joins would shuffle the rows once per set of join keys, and sorting would shuffle them again.
    Instead, the attributes are unioned with the rows and propagated by window functions, so each
    group must fit in one task. Nulls in ``group_cols`` match, and missing attributes are null.

    Args:
        key: the non-null column that identifies a row within its group.
        group_attrs: the ``group_cols`` and group-level attributes; at most one row per group.
        row_attrs: the ``group_cols``, the ``key`` and row-level attributes; at most one non-null
            value per key in each attribute column.
    """
    group_attr_cols = group_attrs.drop(*group_cols).columns
    row_attr_cols = row_attrs.drop(*group_cols, key).columns
    group_window = Window.partitionBy(*group_cols).orderBy(F.asc_nulls_first(key))
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    key_window = group_window.rangeBetween(Window.currentRow, Window.currentRow)
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        rows.count() // _ROWS_PER_TASK,
    )
    payload = F.struct(*map(column, rows.drop(*group_cols, key).columns)).alias("_row")
    return (
        append([rows.select(*group_cols, key, payload), group_attrs, row_attrs])
        .repartitionByRange(num_partitions, *group_cols)
        .select(
            *group_cols,
            key,
            "_row",
            *(
                F.first(name).over(running_window).alias(name)
                for name in group_attr_cols
            ),
            *(
                F.first(name, ignorenulls=True).over(key_window).alias(name)
                for name in row_attr_cols
            ),
        )
        .filter(F.col("_row").isNotNull())
        .select(*group_cols, key, "_row.*", *group_attr_cols, *row_attr_cols)
    )


def append(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union like ``append``, adding a leading column that names each row's source DataFrame."""
    return append(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
