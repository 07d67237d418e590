"""Exact ranks within groups of any size.

Rows are first counted per distinct value, so ties are aggregated before the shuffle. Cumulative
counts are computed in range buckets and joined back, so no task processes an entire group.

The input is read more than once and must be deterministic. Materialize it first if it sums doubles,
because floating-point rounding depends on the order in which shuffle blocks arrive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.numbers import nan_to_null, value_where
from hashmark.operators.joins import append, lookup
from hashmark.operators.series import SeriesSpec, with_totals

# Means that are equal to this many decimals are tied; further digits depend on summation order.
TIE_DECIMALS = 12
# Blocks per unit of log(1 + |value|): about 2,800 between 0 and 1, and 57,000 up to a million.
_BLOCKS_PER_LOG_UNIT = 4096


def with_percentile_rank(
    df: DataFrame,
    value_col: str,
    rank_col: str,
    group_cols: Sequence[str] = (),
    decimals: int = TIE_DECIMALS,
) -> DataFrame:
    """Add the percentile rank: the 1-based ascending rank, ties averaged, divided by the value count.

    The largest value has rank 1 unless it is tied. Null and NaN get a null rank and are not counted.
    This is neither ``percent_rank`` nor ``cume_dist``: 0.1, 0.2, 0.2, 0.4 rank as 0.25, 0.625,
    0.625, 1.
    """
    counts_df = _with_rank_counts(
        df, F.round(nan_to_null(value_col), decimals), group_cols
    )
    avg_rank = F.col("_below") + (F.col("_ties") + 1) / 2
    pct_rank = F.when(F.col("_value").isNotNull(), F.try_divide(avg_rank, "_all"))
    return counts_df.withColumn(rank_col, pct_rank).drop(
        "_value", "_ties", "_below", "_all"
    )


def with_percentile_ranks(
    df: DataFrame,
    rank_cols: Mapping[str, str],
    key_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add percentile ranks for several columns, using no more shuffles than for a single column.

    Args:
        rank_cols: mapping of input column name to output rank column name.
        key_col: the column that identifies a row within its group.
    """
    id_cols = [*group_cols, key_col]
    unpivoted_df = df.unpivot(id_cols, list(rank_cols), "_column", "_number")
    ranks_df = with_percentile_rank(
        unpivoted_df, "_number", "_rank", [*group_cols, "_column"]
    )
    passthrough_aggs = (
        F.max(name).alias(name) for name in df.columns if name not in id_cols
    )
    rank_aggs = (
        value_where(F.col("_column") == source, "_rank").alias(name)
        for source, name in rank_cols.items()
    )
    return append([df, ranks_df]).groupBy(*id_cols).agg(*passthrough_aggs, *rank_aggs)


def with_place(
    df: DataFrame, value_col: str, rank_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add the descending rank within each group, like SQL ``RANK``; null values get a null rank."""
    counts_df = _with_rank_counts(df, F.col(value_col), group_cols)
    greater_count = F.col("_all") - F.col("_below") - F.col("_ties")
    rank = F.when(F.col("_value").isNotNull(), greater_count + 1)
    return counts_df.withColumn(rank_col, rank).drop(
        "_value", "_ties", "_below", "_all"
    )


def top_places(
    df: DataFrame,
    value_col: str,
    rank_col: str,
    group_cols: Sequence[str],
    max_rank: int,
) -> DataFrame:
    """Keep rows whose rank, as defined by ``with_place``, is at most ``max_rank``, including ties.

    Only a group's top ``max_rank`` distinct values can qualify, so each task emits no more than that.
    """
    desc_window = Window.partitionBy(*group_cols).orderBy(F.desc(value_col))
    top_values_df = (
        _count_by_value(df, value_col, group_cols)
        .withColumn("_order", F.row_number().over(desc_window))
        .filter(F.col("_order") <= max_rank)
        .withColumn(rank_col, F.sum("_ties").over(desc_window) - F.col("_ties") + 1)
        .filter((F.col(rank_col) <= max_rank) & (F.col("_ties") > 0))
    )
    return lookup(
        df,
        top_values_df.select(*group_cols, value_col, rank_col),
        [*group_cols, value_col],
        "inner",
    )


def _count_by_value(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(*group_cols, value_col).agg(F.count(value_col).alias("_ties"))


def _with_rank_counts(
    df: DataFrame, value: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Add the value and the counts of equal, smaller and all non-null values in its group."""
    df = df.withColumn("_value", value)
    block_id = F.floor(
        F.signum("_value") * F.log1p(F.abs("_value")) * _BLOCKS_PER_LOG_UNIT
    )
    series = SeriesSpec(group_cols, F.col("_value"), block_id)
    value_counts_df = _count_by_value(df, "_value", group_cols)
    rank_counts_df = with_totals(
        value_counts_df, series, "_ties", earlier="_below", whole="_all"
    )
    return lookup(df, rank_counts_df, [*group_cols, "_value"])
