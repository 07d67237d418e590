"""Approximate ranks and distinct counts from mergeable sketches, avoiding sorts and exact counting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.operators.joins import union_with_label, lookup
from hashmark.storage import materialize

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2 ** 15 HyperLogLog registers give distinct counts a standard error of 0.6 percent.
_REGISTER_BITS = 15
# Ranks are found by binary search over 2 ** 9 - 1 evenly spaced quantiles.
_SEARCH_STEPS = 9


def with_approximate_rank(
    df: DataFrame, value_col: str, rank_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add the percentile rank of a non-null value within its group, accurate to within 0.002.

    Each value is located among its group's quantiles by binary search, so the rows are never sorted.
    The rank is a non-decreasing function of the value, and ties get the midpoint of their range.
    """
    num_quantiles = 2**_SEARCH_STEPS - 1
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    quantiles_df = df.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, probabilities, QUANTILE_ACCURACY).alias("_cuts"),
        F.count(value_col).alias("_count"),
    )
    search_df = lookup(df, materialize(quantiles_df), group_cols)
    search_df = search_df.withColumns({"_under": F.lit(0), "_up_to": F.lit(0)})
    lower_bound = F.col("_under")
    upper_bound = F.col("_up_to")
    for step in (2**power for power in reversed(range(_SEARCH_STEPS))):
        is_below = F.get("_cuts", lower_bound + (step - 1)) < F.col(value_col)
        is_at_or_below = F.get("_cuts", upper_bound + (step - 1)) <= F.col(value_col)
        search_df = search_df.withColumns(
            {
                "_under": lower_bound + is_below.cast("int") * step,
                "_up_to": upper_bound + is_at_or_below.cast("int") * step,
            }
        )
    rank = (lower_bound + upper_bound) / (2 * num_quantiles) + 0.5 / F.col("_count")
    return search_df.select(*df.columns, F.least(rank, F.lit(1.0)).alias(rank_col))


def approx_distinct_counts(
    df: DataFrame, levels: Mapping[str, Sequence[str]], count_cols: Mapping[str, str]
) -> DataFrame:
    """Estimate distinct counts at several grouping levels in a single pass over the input.

    Args:
        levels: mapping of level name to its grouping columns.
        count_cols: mapping of output column name to the integer or string column to count.

    Returns:
        ``level``, the grouping columns (null where unused), the exact ``rows`` and the estimates.
    """
    all_group_cols = list(
        dict.fromkeys(name for columns in levels.values() for name in columns)
    )
    sketches_df = df.groupBy(*all_group_cols).agg(
        F.count("*").alias("rows"),
        *(
            F.hll_sketch_agg(source, _REGISTER_BITS).alias(name)
            for name, source in count_cols.items()
        ),
    )
    estimates = {
        name: _estimate_cardinality(F.hll_union_agg(name)) for name in count_cols
    }
    totals = {"rows": F.sum("rows"), **estimates}
    agg_exprs = [
        F.coalesce(total, F.lit(0)).alias(name) for name, total in totals.items()
    ]
    level_dfs = {
        level: sketches_df.groupBy(*columns).agg(*agg_exprs)
        for level, columns in levels.items()
    }
    return union_with_label("level", level_dfs).select(
        "level", *all_group_cols, *totals
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate cardinality; the self-union makes an unmerged sketch independent of insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
