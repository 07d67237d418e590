"""Line-level deduplication using content-defined chunking.

A rolling hash over a document's line hashes assigns a hash to every line break. Chunk boundaries
are placed at local minima of that hash, so a block is chunked the same way regardless of its
position or of any text inserted before it.

With local minima alone, a block's boundaries would depend on the surrounding lines and most short
duplicates would be missed. A chunk therefore also ends at any break whose hash is unique in the
corpus, which no duplicate chunk could span. Local minima next to such a break are skipped, so every
chunk has at least two lines. A run of identical lines has no minimum and is split into pairs.

Only hashes are aggregated across the corpus. The remaining candidates are compared byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.arrays import between, let, remove_spans
from hashmark.llm import documents
from hashmark.llm.documents import DOCUMENT_KEYS, merge_join
from hashmark.storage import materialize

# Blank lines are attached to the preceding line so that they never make a chunk "multi-line".
_LINE_BREAK_PATTERN = r"\n(?=[ \t\r]*+\S)"


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Remove multi-line chunks that are exact duplicates of an earlier chunk in the corpus.

    The first occurrence is kept, even if its duplicates are in the same document. A later copy of
    an entire text becomes empty. Null, empty and single-line texts are unchanged, as are texts with
    no duplicate chunks. Duplicate input rows are not deduplicated against each other.

    Returns:
        All input rows and columns, with the deduplicated ``text`` and ``n_removed_lines``.
    """
    duplicate_spans = documents.find_duplicate_spans(
        materialize(extract_line_chunks(docs))
    )
    joined = documents.join_findings(docs, materialize(duplicate_spans))

    text, spans = F.col("row.text"), F.col("spans")
    deduped_text = F.array_join(
        remove_spans(F.split(text, _LINE_BREAK_PATTERN), spans), "\n"
    )
    num_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return documents.unpack_documents(
        joined,
        text=F.when(spans.isNull(), text).otherwise(deduped_text),
        n_removed_lines=F.coalesce(num_removed, F.lit(0)).cast("long"),
    )


def extract_line_chunks(docs: DataFrame) -> DataFrame:
    """Return each multi-line chunk's document key, ``start``/``stop`` lines and ``content``."""

    def slice_chunks(lines: Column) -> Column:
        def with_content(span: Column) -> Column:
            chunk_lines = F.slice(
                lines, span["start"] + 1, span["stop"] - span["start"]
            )
            return span.withField("content", F.array_join(chunk_lines, "\n"))

        return F.transform("spans", with_content)

    texts = documents.select_texts(docs)
    spans = _find_recurring_breaks(texts).select(
        *DOCUMENT_KEYS, _chunk_spans(F.col("breaks")).alias("spans")
    )
    chunked = merge_join(texts, materialize(spans), DOCUMENT_KEYS, "inner")
    return chunked.select(
        *DOCUMENT_KEYS,
        F.inline(let(F.split("text", _LINE_BREAK_PATTERN), slice_chunks)),
    )


def _find_recurring_breaks(texts: DataFrame) -> DataFrame:
    """Collect each document's ``breaks`` with a recurring ``hash``, sorted by preceding ``line``."""
    hashes = _rolling_hashes(F.split("text", _LINE_BREAK_PATTERN))
    breaks = materialize(
        texts.select(*DOCUMENT_KEYS, F.posexplode(hashes).alias("line", "hash"))
    )
    location_id = F.xxhash64(*DOCUMENT_KEYS, "line")
    hash_flags = breaks.groupBy("hash").agg(
        (F.min(location_id) != F.max(location_id)).alias("several")
    )
    recurring = materialize(hash_flags.filter("several").select("hash"))
    sorted_breaks = F.sort_array(F.collect_set(F.struct("line", "hash"))).alias(
        "breaks"
    )
    return (
        merge_join(breaks, recurring, ["hash"], "left_semi")
        .groupBy(*DOCUMENT_KEYS)
        .agg(sorted_breaks)
    )


def _rolling_hashes(lines: Column) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of each pair of adjacent lines."""

    def combine_hashes(left: Column, right: Column) -> Column:
        rotated = F.shiftleft(left, 1).bitwiseOR(F.shiftrightunsigned(left, 63))
        return rotated.bitwiseXOR(right)

    return between(F.transform(lines, lambda line: F.xxhash64(line)), combine_hashes)


def _chunk_spans(breaks: Column) -> Column:
    """Return the line spans connected by recurring breaks, split at local minima and ties."""

    def is_within_chunk(current: Column, index: Column) -> Column:
        before = F.get(breaks, index - 1)
        after = F.get(breaks, index + 1)
        is_interior = (after["line"] - before["line"]).eqNullSafe(2)
        is_local_min = current["hash"] < F.least(before["hash"], after["hash"])
        is_tied = (current["hash"] == before["hash"]) & (
            current["hash"] == after["hash"]
        )
        return ~(is_interior & (is_local_min | (is_tied & (current["line"] % 2 == 1))))

    def build_spans(lines_before: Column) -> Column:
        lines_after = F.transform(lines_before, lambda line: line + 1)
        return F.zip_with(
            F.array_except(lines_before, lines_after),
            F.array_except(lines_after, lines_before),
            lambda first, last: F.struct(
                first.alias("start"), (last + 1).alias("stop")
            ),
        )

    return let(F.filter(breaks, is_within_chunk)["line"], build_spans)
