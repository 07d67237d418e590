"""A fuzzy join that finds every pair of strings within edit distance 2, without a cross join.

Each string is split into five segments. Two edits affect at most two of them, so a matching string
contains the other three unchanged, at nearly the same offsets. Hashes of these triples are the join
keys. Edit distance is computed only for candidates that share a hash, and thus most of their characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2

_SEGMENTS = 5
_EDITED_SEGMENT_COMBINATIONS = list(combinations(range(_SEGMENTS), MAX_EDITS))


def find_fuzzy_matches(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Match distinct values of ``text_col`` that share ``join_keys`` and are within ``MAX_EDITS``.

    The left side is exploded into more rows, so it should be the smaller one.

    Returns:
        The ``join_keys`` columns, ``left``, ``right`` and their Levenshtein distance as ``edits``.
    """
    unshifted_alignments = (
        (first, second, 0, 0) for first, second in _EDITED_SEGMENT_COMBINATIONS
    )
    index_df = _signatures(
        right.select(*join_keys, F.col(text_col).alias("right")),
        join_keys,
        "right",
        unshifted_alignments,
    )
    probe_df = _signatures(
        left.select(*join_keys, F.col(text_col).alias("left")),
        join_keys,
        "left",
        _alignments(),
    )
    return (
        probe_df.join(index_df, ["signature", *join_keys])
        .select(
            *join_keys,
            "left",
            "right",
            F.levenshtein("left", "right", MAX_EDITS).alias("edits"),
        )
        .filter(F.col("edits") >= 0)
        .distinct()
    )


def _alignments() -> Iterable[tuple[int, int, int, int]]:
    """Yield the two edited segment indices, the shift of the text between them, and the length delta."""
    for first, second in _EDITED_SEGMENT_COMBINATIONS:
        if second == first + 1:
            yield from (
                (first, second, 0, length_delta) for length_delta in range(-2, 3)
            )
        else:
            yield from (
                (first, second, a, a + b) for a in (-1, 0, 1) for b in (-1, 0, 1)
            )


def _signatures(
    df: DataFrame,
    join_keys: Sequence[str],
    text_col: str,
    alignments: Iterable[tuple[int, int, int, int]],
) -> DataFrame:
    """Hash the unedited segments for each distinct string and alignment."""
    alignment_array = F.expr(
        f"array({', '.join(f'struct{alignment}' for alignment in alignments)})"
    )
    first, second, shift, length_delta = (F.col(f"col{i}") for i in range(1, 5))
    length = F.length(text_col) - length_delta

    def slice_segments(
        from_segment: Column, to_segment: Column, offset: Column
    ) -> Column:
        start, end = (
            (s * length / _SEGMENTS).cast("int") for s in (from_segment, to_segment)
        )
        return F.substring(text_col, start + offset + 1, end - start)

    signature = F.xxhash64(
        length,
        first,
        second,
        slice_segments(F.lit(0), first, F.lit(0)),
        slice_segments(first + 1, second, shift),
        slice_segments(second + 1, F.lit(_SEGMENTS), length_delta),
    )
    exploded_df = df.distinct().select(*join_keys, text_col, F.inline(alignment_array))
    # Force a sort-merge join: the planner ignores a generator's fan-out and might broadcast the result.
    return exploded_df.select(*join_keys, text_col, signature.alias("signature")).hint(
        "merge"
    )
