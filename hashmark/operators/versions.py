"""Deduplication and change detection for versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashmark.operators.sieve import split_by_bloom_filter


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = ("fetched_at",)
) -> DataFrame:
    """Deduplicate by key, keeping the latest row according to ``order_cols``.

    Spark applies the limit of one row per key both before and after the shuffle, so each task
    shuffles one row per key regardless of the number of versions. Nulls in ``order_cols`` are oldest.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_cols))
    ranked_df = df.withColumn("_recency", F.row_number().over(latest_first_window))
    return ranked_df.filter(F.col("_recency") == 1).drop("_recency")


def keep_latest_wide(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``keep_latest``, for a stored table whose rows are much wider than their keys.

    The keys are counted first, so most rows without duplicates are neither sorted nor
    shuffled. The input is read three times and must be deterministic.
    """
    duplicate_keys_df = (
        df.groupBy(*keys).agg(F.count("*").alias("_versions")).filter("_versions > 1")
    )
    unique_df, candidates_df = split_by_bloom_filter(
        df, duplicate_keys_df.select(*keys)
    )
    return unique_df.unionByName(keep_latest(candidates_df, keys))


def filter_newer_changes(
    changes_df: DataFrame,
    current_df: DataFrame,
    keys: Sequence[str],
    version_col: str = "fetched_at",
) -> DataFrame:
    """Return changes with a new key or newer version, with ``action`` set to 'inserted' or 'updated'.

    Both inputs must have one row per key. If the versions are equal, the change is ignored.
    """
    stored_version = F.col("_stored")
    return (
        changes_df.join(
            current_df.select(*keys, F.col(version_col).alias("_stored")),
            list(keys),
            "left",
        )
        .filter(stored_version.isNull() | (F.col(version_col) > stored_version))
        .withColumn(
            "action", F.when(stored_version.isNull(), "inserted").otherwise("updated")
        )
        .select(*changes_df.columns, "action")
    )
