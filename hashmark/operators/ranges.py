"""Range buckets and range filters derived from a column's value distribution."""

from __future__ import annotations

import heapq
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds are embedded in the query plan, so cap the number of ranges and widen them instead.
MAX_RANGES = 1 << 15

_SAMPLES_PER_RANGE = 16
# Gaps between values are detected on a grid of about 2 ** _CELL_BITS cells.
_CELL_BITS = 14


def range_bucket_id(df: DataFrame, value: Column, rows_per_range: int) -> Column:
    """Return the range bucket id of an integer value; ids are non-decreasing in the value.

    The bounds are quantiles of the distinct values in ``df``, so sparse or clustered values are
    split as evenly as dense ones. Sampling is hash-based, so the bounds are deterministic, unlike
    those of ``repartitionByRange``. Equal values share a bucket, and null maps to bucket 0.
    """
    values = df.select(value.cast("long").alias("value"))
    stride = max(rows_per_range, values.count() // MAX_RANGES) // _SAMPLES_PER_RANGE + 1
    sample = (
        values.filter(F.pmod(F.xxhash64("value"), F.lit(stride)) == 0)
        .dropna()
        .distinct()
    )
    sorted_sample = sorted(
        sample.limit(2 * MAX_RANGES * _SAMPLES_PER_RANGE).toArrow()[0].to_pylist()
    )
    bounds = sorted_sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    bounds_array = F.from_json(F.lit(str(bounds)), "array<long>")
    steps = F.array(
        *(F.lit(1 << bit) for bit in range(len(bounds).bit_length(), -1, -1))
    )

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), bisect)


def build_range_filter(df: DataFrame, name: str, max_ranges: int = 128) -> Column:
    """Build a predicate matching every value of an integer column, with few false positives.

    The predicate is an OR of ranges that exclude the widest gaps between the values in ``df``.
    With Parquet predicate pushdown, a scan of files sorted by that column reads only the pages
    whose statistics overlap those ranges.
    """
    value = F.col(name)
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None:
        return F.lit(False)
    cell = F.shiftright(
        value.cast("long"), max((high - low).bit_length() - _CELL_BITS, 0)
    )
    cell_bounds = sorted(
        df.dropna(subset=name).groupBy(cell).agg(F.min(value), F.max(value)).collect()
    )
    gaps = [
        (left[2], right[1])
        for left, right in pairwise(cell_bounds)
        if right[1] - left[2] > 1
    ]
    widest_gaps = sorted(
        heapq.nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    edges = [low, *chain.from_iterable(widest_gaps), high]
    return _any_of([value.between(*bounds) for bounds in zip(edges[::2], edges[1::2])])


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR as a balanced tree to keep the expression shallow."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )
