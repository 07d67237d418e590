"""Jobs that apply each operator to a full table in a data directory and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark import storage
from hashmark.llm import (
    chat,
    decontamination,
    documents,
    embeddings,
    line_chunks,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    substrings,
)
from hashmark.llm.inputs import get_default_tokenizer_path, read_table


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that appear earlier in the corpus from each document's text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_chunks(docs)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and report each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        docs, tokenizer_file or get_default_tokenizer_path()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask over the assistant's content."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts and a digest for known secret types, plus all detected spans."""
    scanned_docs = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    known_kinds = [rule.kind for rule in secret_scan.SECRET_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return scanned_docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination status and best-matching benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's neighbor count and connected component at cosine similarity >= 0.9."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts.

    Changing the number of balanced shards requires a full reassignment, so ``grown_shard`` is null.
    """
    doc_sizes = read_table(spark, data_dir, "documents").select(
        *documents.key(),
        sharding.document_size().alias("size"),
        F.crc32(documents.text().cast("binary")).alias("text_crc32"),
    )
    doc_sizes = storage.materialize(doc_sizes)
    return sharding.assign_shards(
        doc_sizes, shards, F.col("size"), F.col("variant")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in duplicate 20-word windows and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(documents.text(), r"[\t-\r]\s*| \s+", " ")
    )
    deduplicated_docs = substrings.remove_repeated_windows(docs).withColumn(
        "text", normalized_text
    )
    n_spaces = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" ")))
    n_remaining_words = F.when(F.col("text") == "", 0).otherwise(n_spaces + 1)
    return deduplicated_docs.select(
        "doc_id",
        (F.col("n_removed") + n_remaining_words).alias("n_words"),
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's junk and toxicity probabilities from its text and source."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.score_documents(docs, labels).drop("variant")
