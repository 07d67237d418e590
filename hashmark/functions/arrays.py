"""Array expressions that remain efficient on very large arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Spark re-evaluates an expression inside a lambda for each element, even if it is constant.
    """
    return F.transform(F.array(value), func)[0]


def cumulative_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Appending to an array copies it, so the sums are computed in small blocks.
    """

    def prefix_sums(initial: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial).cast("array<int>"),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def sum_block(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda acc, x: acc + x)

    def accumulate_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            prefix_sums(F.lit(0), F.transform(blocks, sum_block)), 1, F.size(blocks)
        )
        return F.flatten(
            F.zip_with(
                offsets,
                blocks,
                lambda offset, block: F.slice(
                    prefix_sums(offset, block), 2, _BLOCK_SIZE
                ),
            )
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    return let(let(numbers, split_into_blocks), accumulate_blocks)


def between(bounds: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to each pair of adjacent elements in a non-empty array."""

    def map_pairs(values: Column) -> Column:
        pair_count = F.size(values) - 1
        return F.zip_with(
            F.slice(values, 1, pair_count), F.slice(values, 2, pair_count), func
        )

    return let(bounds, map_pairs)


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the array elements covered by any span.

    Each span has a zero-based ``start`` and an exclusive ``stop``. Spans may overlap or extend past
    the end of the array, but both fields must be in ascending order across spans.
    """

    def slice_gaps(values: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["stop"])
        stops = F.concat(spans["start"], F.array(F.size(values)))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.slice(
                values, start + 1, F.greatest(stop - start, F.lit(0))
            ),
        )

    return F.flatten(let(items, slice_gaps))
