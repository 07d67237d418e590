"""Lag, lead and running totals over ordered series of any length.

A window over an entire series sorts it in one task. To avoid this, each series is split into blocks
(range buckets) of consecutive rows. Each block is aggregated, and a small window over the aggregates
computes its carry-over values, which are prepended to the block's own window as one extra row.

The input is read twice, so materialize it first unless it is cheap or ends in an aggregate whose
shuffle Spark can reuse.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hashmark.operators.ranges import range_bucket_id

# Approximate number of observed sort key values per block, regardless of gaps between them.
BLOCK_ROWS = 50_000

_BLOCK = "_block"
_INHERITED = "_inherited"


@dataclass(frozen=True)
class SeriesSpec:
    """The partitioning, ordering and bucketing of a series.

    Attributes:
        by: the partition columns that identify a series.
        order: the sort key, unique within a series.
        block: the range bucket id, which must be non-decreasing in the sort key.
    """

    by: Sequence[str]
    order: Column
    block: Column

    @classmethod
    def numbered(
        cls, rows: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> SeriesSpec:
        """Create a spec ordered by an integer column and bucketed by its quantiles in ``rows``.

        The column is scanned eagerly, so pass the stored table that the series are derived from.
        """
        return cls(
            group_cols,
            F.col(order_col),
            range_bucket_id(rows, F.col(order_col), BLOCK_ROWS),
        )

    @classmethod
    def timed(
        cls, rows: DataFrame, group_cols: Sequence[str], time_col: str
    ) -> SeriesSpec:
        """Like ``numbered``, for a timestamp column."""
        return cls(
            group_cols,
            F.col(time_col),
            range_bucket_id(rows, F.unix_micros(time_col), BLOCK_ROWS),
        )


def with_previous(rows: DataFrame, series: SeriesSpec, **values: Column) -> DataFrame:
    """Add a column per keyword argument holding its previous non-null value in the series."""
    return _with_nearest(rows, series, values, descending=False)


def with_next(rows: DataFrame, series: SeriesSpec, **values: Column) -> DataFrame:
    """Add a column per keyword argument holding its next non-null value in the series."""
    return _with_nearest(rows, series, values, descending=True)


def with_totals(
    rows: DataFrame, series: SeriesSpec, value_col: str, *, earlier: str, whole: str
) -> DataFrame:
    """Add a column's running total over preceding rows (``earlier``) and series total (``whole``)."""
    rows = rows.withColumn(_BLOCK, series.block)
    blocks_df = rows.groupBy(*series.by, _BLOCK).agg(F.sum(value_col).alias(value_col))
    preceding_blocks = _preceding_blocks_window(series, descending=False)
    all_blocks = preceding_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carryover_df = blocks_df.withColumns(
        {
            whole: F.sum(value_col).over(all_blocks),
            value_col: F.sum(value_col).over(preceding_blocks),
        }
    )
    preceding_rows = _preceding_rows_window(series, descending=False)
    total_exprs = {
        earlier: F.coalesce(F.sum(value_col).over(preceding_rows), F.lit(0)),
        whole: F.max(whole).over(preceding_rows),
    }
    return _apply_within_blocks(rows, carryover_df, total_exprs)


def _with_nearest(
    rows: DataFrame, series: SeriesSpec, values: dict[str, Column], descending: bool
) -> DataFrame:
    rows = rows.withColumns({_BLOCK: series.block, **values})
    boundary_agg = F.min_by if descending else F.max_by
    blocks_df = rows.groupBy(*series.by, _BLOCK).agg(
        *(
            boundary_agg(name, F.when(F.col(name).isNotNull(), series.order)).alias(
                name
            )
            for name in values
        )
    )

    def last_non_null(window: WindowSpec) -> dict[str, Column]:
        return {name: F.last(name, ignorenulls=True).over(window) for name in values}

    carryover_df = blocks_df.withColumns(
        last_non_null(_preceding_blocks_window(series, descending))
    )
    return _apply_within_blocks(
        rows, carryover_df, last_non_null(_preceding_rows_window(series, descending))
    )


def _apply_within_blocks(
    rows: DataFrame, carryover_df: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    flagged_df = carryover_df.withColumn(_INHERITED, F.lit(True))
    return (
        rows.unionByName(flagged_df, allowMissingColumns=True)
        .withColumns(window_exprs)
        .filter(F.col(_INHERITED).isNull())
        .drop(_BLOCK, _INHERITED)
    )


def _preceding_blocks_window(series: SeriesSpec, descending: bool) -> WindowSpec:
    order = F.desc(_BLOCK) if descending else F.asc(_BLOCK)
    return (
        Window.partitionBy(*series.by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _preceding_rows_window(series: SeriesSpec, descending: bool) -> WindowSpec:
    order = series.order.desc() if descending else series.order.asc()
    return (
        Window.partitionBy(*series.by, _BLOCK)
        .orderBy(F.asc_nulls_last(_INHERITED), order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
