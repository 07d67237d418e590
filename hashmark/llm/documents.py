"""Document keys and helpers for joining findings back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.operators.joins import lookup

DOCUMENT_KEYS = ("doc_id", "variant")
KEY_SCHEMA = "doc_id long, variant long"


def key() -> list[Column]:
    """Build the ``DOCUMENT_KEYS`` columns: the ID and a hash to distinguish texts sharing an ID."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text()).alias("variant"),
    ]


def text(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column_name), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and text of every row."""
    return docs.select(*key(), text().alias("text"))


def select_encoded_texts(docs: DataFrame) -> DataFrame:
    """Select the same columns as ``select_texts``, with the text encoded as UTF-8 bytes."""
    return docs.select(*key(), text().cast("binary").alias("text"))


def position(*offset_columns: str) -> Column:
    """Build a corpus-order sort key: document key (null IDs last), then ``offset_columns``."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEYS, *offset_columns
    )


def merge_join(
    df: DataFrame, lookup_table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run ``lookup`` as a sort-merge join, for lookup tables that grow with the corpus.

    The table is never broadcast, so a trial on a small corpus has the same query plan and shuffle
    volume per input byte as the full run.
    """
    return lookup(df, lookup_table.hint("merge"), on, how)


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join findings (one row per key) to documents, nesting the original columns in ``row``."""
    return merge_join(
        docs.select(*key(), F.struct("*").alias("row")), findings, DOCUMENT_KEYS, how
    )


def unpack_documents(joined: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the ``row`` struct from ``join_findings``, adding or replacing the given columns."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return joined.select(row.alias("row")).select("row.*")


def find_duplicate_spans(passages: DataFrame) -> DataFrame:
    """Return each document's sorted ``spans`` that are exact duplicates of an earlier passage.

    Args:
        passages: DataFrame with the document key, ``start``, ``stop`` and ``content``. Read twice.
    """
    passages = passages.withColumn("hash", F.xxhash64("content"))
    dedup_keys = ["hash", "content"]
    duplicate_groups = (
        passages.groupBy(*dedup_keys)
        .agg(F.min(position("start")).alias("first"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    duplicates = merge_join(passages, duplicate_groups, dedup_keys, "inner").filter(
        position("start") > F.col("first")
    )
    spans = F.array_sort(F.collect_set(F.struct("start", "stop")))
    return duplicates.groupBy(*DOCUMENT_KEYS).agg(spans.alias("spans"))
