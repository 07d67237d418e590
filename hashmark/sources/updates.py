"""Incremental table updates that minimize the amount of data rewritten."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.operators.versions import keep_latest, filter_newer_changes
from hashmark.sources.datasets import Dataset, build_partition_filter
from hashmark.sources.tables import Table
from hashmark.storage import materialize


def upsert(table: Table, records: DataFrame) -> DataFrame:
    """Upsert decoded records into a table and return the keys and ``action`` of applied changes.

    The record with the latest ``fetched_at`` replaces the entire row. Ties with the target keep the
    existing row, so the upsert is idempotent. Ties between incoming records are broken by the
    highest ``response_id``, then the highest ``record_index``.
    """
    target = table.read()
    latest = keep_latest(
        records, table.keys, ["fetched_at", "response_id", "record_index"]
    )
    # Unlike an outer join, a semi join can broadcast a small batch instead of shuffling the table.
    matched = target.join(records.select(*table.keys), list(table.keys), "left_semi")
    changes = materialize(
        filter_newer_changes(latest.select(*target.columns), matched, table.keys)
    )
    if not changes.isEmpty():
        table.merge(changes.drop("action"))
    return changes.select(*table.keys, "action")


def refresh_partitions(dataset: Dataset, source: DataFrame, since: datetime) -> Column:
    """Overwrite the partitions that have a source row fetched at or after ``since``.

    Returns a predicate that matches rows in those partitions.
    """
    recent = source.filter(F.col("fetched_at") >= F.lit(since))
    partition_filter = build_partition_filter(recent, dataset.partition_by)
    dataset.replace_partitions(source.filter(partition_filter))
    return partition_filter
