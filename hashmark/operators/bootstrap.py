"""Bootstrap confidence intervals for a ratio of sums, seeded for reproducibility.

Each group's units are numbered and split into chunks that are resampled in separate tasks. The
number of draws per chunk is multinomial. Each chunk derives its count independently by repeatedly
bisecting the group with binomial draws. All chunks share the seeds for those draws, so the
bootstrap is exact at any size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.joins import lookup
from hashmark.operators.series import SeriesSpec, with_totals
from hashmark.storage import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESAMPLES = 500
CHUNK_UNITS = 256


def ratio_intervals(
    units: DataFrame,
    by: Sequence[str],
    confidence: float = 0.9,
    resamples: int = RESAMPLES,
    chunk_units: int = CHUNK_UNITS,
) -> DataFrame:
    """Compute a percentile bootstrap interval for ``sum(part) / sum(whole)`` in each group.

    Args:
        units: the ``by`` columns, an integer ``unit`` id and the bigints ``part`` and ``whole``.

    Returns:
        The ``by`` columns, the number of ``units``, the exact ``ratio``, ``low`` and ``high``.
    """

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numerators, denominators = [], []
            for chunk in batch[
                ["seed", "units", "chunk", "part", "whole"]
            ].itertuples():
                counts = draw_counts(
                    chunk.seed, chunk.units, chunk.chunk, chunk_units, resamples
                )
                numerators.append(counts @ chunk.part)
                denominators.append(counts @ chunk.whole)
            yield batch.assign(part=numerators, whole=denominators)

    units = materialize(units).withColumn("_one", F.lit(1))
    series_spec = SeriesSpec.numbered(units, by, "unit")
    # Resampling is expensive relative to its input size, so AQE must not coalesce these partitions.
    num_partitions = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        with_totals(units, series_spec, "_one", earlier="_number", whole="units")
        .withColumns(
            {"seed": F.xxhash64(*by), "chunk": F.floor(F.col("_number") / chunk_units)}
        )
        .repartition(num_partitions, "seed", "chunk")
        .groupBy(*by, "seed", "units", "chunk")
        .agg(F.sort_array(F.collect_list(F.struct("part", "whole"))).alias("listed"))
        .select(*by, "seed", "units", "chunk", "listed.part", "listed.whole")
    )
    tail_size = int(resamples * (1 - confidence) / 2 + 0.5)
    ratios = F.sort_array(F.collect_list("_ratio"))
    intervals = (
        chunks.mapInPandas(resample, chunks.schema)
        .select(
            *by, F.posexplode(F.arrays_zip("part", "whole")).alias("_resample", "_sum")
        )
        .groupBy(*by, "_resample")
        .agg(F.try_divide(F.sum("_sum.part"), F.sum("_sum.whole")).alias("_ratio"))
        .groupBy(*by)
        .agg(
            F.get(ratios, tail_size).alias("low"),
            F.get(ratios, resamples - 1 - tail_size).alias("high"),
        )
    )
    totals = units.groupBy(*by).agg(
        F.count("*").alias("units"),
        F.try_divide(F.sum("part"), F.sum("whole")).alias("ratio"),
    )
    return lookup(totals, intervals, by)


def draw_counts(
    seed: int, num_units: int, chunk_index: int, chunk_units: int, resamples: int
) -> np.ndarray:
    """Return how many times each unit in a chunk is drawn in each resample of its group."""
    draws = np.full(resamples, num_units)
    low = 0
    high = num_units
    while True:
        rng = np.random.default_rng([seed % 2**64, low, high])
        if high - low <= chunk_units:
            return rng.multinomial(draws, np.full(high - low, 1 / (high - low)))
        middle = low + max((high - low) // chunk_units // 2, 1) * chunk_units
        lower_draws = rng.binomial(draws, (middle - low) / (high - low))
        if chunk_index * chunk_units < middle:
            draws, high = lower_draws, middle
        else:
            draws, low = draws - lower_draws, middle
