"""Bloom filter pre-filtering to avoid shuffling wide rows when only some keys are affected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is capped at 2 ** 20 64-bit words, regardless of the number of keys.
_ADDRESS_BITS = 20


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches for the given keys.

    The keys are aggregated into a Bloom filter of bounded size, which is broadcast, so the rows
    are read twice but not shuffled. Every row is in exactly one output. More keys only raise the
    false positive rate of the second output, which needs an exact join or aggregate anyway.

    Args:
        keys: the keys to match, with a subset of the columns of ``rows``; matching is null-safe.
    """
    word_index, mask = _bloom_word_and_mask(
        [F.col(name).cast(rows.schema[name].dataType) for name in keys.columns]
    )
    bloom_df = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_df, might_contain, "left_anti"), rows.join(
        bloom_df, might_contain, "left_semi"
    )


def _bloom_word_and_mask(key: Sequence[Column]) -> tuple[Column, Column]:
    """Return a key's word index in the filter and the mask of its two bits in that word."""
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("bigint")
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6)
    )
    return F.shiftrightunsigned(key_hash, 64 - _ADDRESS_BITS), first_bit.bitwiseOR(
        second_bit
    )
