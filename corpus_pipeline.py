"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the ``documents``
schema. Edge cases are handled by the operators in ``hashmark.llm``: null and blank texts are
filtered out first, duplicate rows are removed during near-deduplication, and extra columns pass
through unchanged until packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.llm import (
    decontamination,
    documents,
    line_chunks,
    packing,
    quality,
    simhash,
)
from hashmark.llm.inputs import get_default_tokenizer_path, read_table
from hashmark.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk, toxic and blank documents using the quality classifier."""
    return quality.drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars``, and drop documents emptied as a result."""
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    is_changed = F.col("n_removed_lines") > 0
    text = F.col("text")
    deduped_df = line_chunks.remove_repeated_chunks(nested_df).filter(
        ~is_changed | (text != "")
    )
    length = F.when(is_changed, F.length(text)).otherwise(F.col("row.n_chars"))
    return documents.unpack_documents(deduped_df, text=text, n_chars=length)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, using order-insensitive matching."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments packed into 2,048-token sequences."""
    return packing.pack_documents(docs, get_default_tokenizer_path())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
