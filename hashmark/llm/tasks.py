"""Shared helpers for Python-side operators: Arrow row streaming and word hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

Rows = Iterable[tuple]

# Polynomial hash base: 2 ** 64 divided by the golden ratio. It is odd, so invertible mod 2 ** 64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_INVERSE_HASH_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))
_BATCH_ROWS = 512


def map_partition_rows(
    df: DataFrame, func: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Apply a generator function to each partition's row tuples, using small Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Rows:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_ROWS):
                yield from zip(
                    *(c.to_pylist() for c in batch.slice(start, _BATCH_ROWS).columns)
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = iter(func(iter_rows(batches)))
        while chunk := list(islice(output_rows, _BATCH_ROWS)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute the Karp-Rabin rolling hash of each word n-gram, in constant time per n-gram."""
    count = len(hashes) - ngram_size + 1
    if count <= 0:
        return np.empty(0, np.int64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.full(len(hashes), HASH_BASE).cumprod(), out=prefix_sums[1:])
    ngram_hashes = (prefix_sums[ngram_size:] - prefix_sums[:count]) * np.full(
        count, _INVERSE_HASH_BASE
    ).cumprod()
    return ngram_hashes.view(np.int64)
