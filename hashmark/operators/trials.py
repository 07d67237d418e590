"""Per-trial simulation values, stored as a vector in one row instead of one row per trial.

A vector is a binary column of compressed doubles. Its values have low cardinality, so it takes
less than a byte per trial. A single-element vector represents the same value in every trial.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each row represents thousands of values, so tasks are sized by row count rather than shuffle bytes.
_ROWS_PER_TASK = 10_000


def pack(values: np.ndarray | float) -> bytes:
    """Serialize values into a compressed vector of doubles."""
    return zlib.compress(np.asarray(values, "<f8").tobytes(), 1)


def unpack(vector: bytes | None) -> np.ndarray:
    """Deserialize a compressed vector, treating null as 0 in every trial."""
    return (
        np.zeros(1) if vector is None else np.frombuffer(zlib.decompress(vector), "<f8")
    )


def spread(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort materialized rows by a unique key, so large groups span several tasks."""
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // _ROWS_PER_TASK
    )
    return df.repartitionByRange(num_partitions, *order_cols).sortWithinPartitions(
        *order_cols
    )


def aggregate_vectors(
    df: DataFrame, group_cols: Sequence[str], vector_col: str, operation: np.ufunc
) -> DataFrame:
    """Reduce a column of vectors or arrays element-wise to one vector per group.

    Each task first pre-aggregates consecutive rows of the same group. After ``spread``, a group
    of any size therefore shuffles about one vector per task.
    """

    def to_numpy(scalar: pa.Scalar) -> np.ndarray:
        if isinstance(scalar, pa.ListScalar):
            return scalar.values.to_numpy(zero_copy_only=False).astype(float)
        return unpack(scalar.as_py())

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, vectors = batch.select(group_cols).to_pylist(), batch[vector_col]
            runs = [list(run) for _, run in groupby(range(len(keys)), keys.__getitem__)]
            partials = [
                pack(reduce(operation, (to_numpy(vectors[i]) for i in run)))
                for run in runs
            ]
            group_keys = batch.select(group_cols).take(
                pa.array([run[0] for run in runs], pa.int64())
            )
            yield group_keys.append_column(vector_col, pa.array(partials, pa.binary()))

    @F.udf("binary", useArrow=False)
    def merge_partials(partials: list[bytes]) -> bytes:
        return (
            partials[0]
            if len(partials) == 1
            else pack(reduce(operation, map(unpack, partials)))
        )

    schema = StructType(
        [*df.select(*group_cols).schema, StructField(vector_col, BinaryType())]
    )
    partials_df = df.select(*group_cols, vector_col).mapInArrow(
        pre_aggregate, schema.toNullable()
    )
    return partials_df.groupBy(*group_cols).agg(
        merge_partials(F.collect_list(vector_col)).alias(vector_col)
    )
