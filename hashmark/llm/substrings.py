"""Exact substring deduplication using a compacted de Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1, so a document is a
walk in the graph. A node is a junction if its occurrences differ in the preceding or following
word. Junctions are connected by nonbranching paths, which a walk traverses in full or not at all.
A path's windows therefore repeat exactly where the path does, so one comparison covers them all.

1. Exclude exact duplicate documents from the graph, since all of their windows are repeats.
2. Group windows by minimizer, the shorter word n-gram with the lowest hash. Equal windows have
   equal minimizers, so only segments with a repeated minimizer enter the graph. This filter has no
   false negatives, and the full-corpus pass shuffles about one row per seven words.
3. Aggregate to find the junctions, then join them back to split the segments into paths.
4. Compare the source words of each path and remove all but the first occurrence.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.arrays import between, let, remove_spans
from hashmark.llm import documents
from hashmark.llm.documents import DOCUMENT_KEYS, KEY_SCHEMA, merge_join
from hashmark.llm.tasks import (
    HASH_BASE,
    Rows,
    hash_ngrams,
    map_partition_rows,
    hash_words,
)
from hashmark.operators.joins import lookup
from hashmark.storage import materialize

_SEGMENT_KEYS = (*DOCUMENT_KEYS, "origin")


def remove_repeated_windows(docs: DataFrame, window_size: int = 20) -> DataFrame:
    """Remove every word covered by a ``window_size``-word sequence that also starts earlier.

    Words are split on ASCII whitespace and compared exactly. The earlier occurrence may be in a
    previous document or in the same one. Windows are matched against the original input, before
    any removal. Retained words keep their trailing whitespace. Texts that are null, empty, shorter
    than the window or free of repeats are unchanged. Duplicate rows are not treated as repeats of
    each other.

    Returns:
        All input rows and columns, with deduplicated ``text`` and the word count ``n_removed``.
    """
    if window_size < 2:
        raise ValueError("a window has at least two words")
    unique_docs = materialize(_get_unique_documents(docs, window_size))
    segments = materialize(
        _extract_candidate_segments(
            docs, materialize(_find_candidate_windows(unique_docs)), window_size
        )
    )
    duplicate_spans = documents.find_duplicate_spans(
        materialize(_find_nonbranching_paths(segments, window_size))
    )

    doc_keys = documents.select_texts(docs).select(*DOCUMENT_KEYS).distinct()
    duplicate_docs = lookup(
        doc_keys, unique_docs.select(*DOCUMENT_KEYS), DOCUMENT_KEYS, "left_anti"
    )
    findings = duplicate_spans.unionByName(duplicate_docs, allowMissingColumns=True)
    joined = documents.join_findings(
        docs, materialize(findings).withColumn("affected", F.lit(True))
    )
    text, spans = F.col("row.text"), F.col("spans")

    def deduplicate_words(words: Column) -> Column:
        def build_result(retained_words: Column) -> Column:
            removed_count = F.size(words) - F.size(retained_words)
            return F.struct(
                F.array_join(retained_words, "").alias("text"),
                removed_count.alias("removed"),
            )

        retained_words = F.when(spans.isNull(), F.slice(words, 1, 0)).otherwise(
            remove_spans(words, spans)
        )
        return F.when(F.size(words) >= window_size, let(retained_words, build_result))

    words = F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0)
    # Use a generator so the struct is evaluated once, regardless of how many fields are selected.
    joined = joined.select(
        "row",
        F.inline(F.array(F.when(F.col("affected"), let(words, deduplicate_words)))),
    )
    return documents.unpack_documents(
        joined,
        text=F.coalesce("text", text),
        n_removed=F.coalesce("removed", F.lit(0)).cast("long"),
    )


def _get_unique_documents(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the first document per distinct text, with its minimizers and their window bounds."""
    ngram_size = max(1, window_size * 2 // 5)

    def compute_minimizers(rows: Rows) -> Rows:
        for *key, text, digest in rows:
            words = text.split()
            if len(words) < window_size:
                yield *key, digest, [], [0]
                continue
            ngram_hashes = hash_ngrams(hash_words(words), ngram_size)
            min_indices = sliding_window_view(
                ngram_hashes, window_size - ngram_size + 1
            ).argmin(axis=1)
            min_indices += np.arange(len(min_indices))
            is_boundary = np.ones(len(min_indices) + 1, bool)
            is_boundary[1:-1] = min_indices[1:] != min_indices[:-1]
            bounds = is_boundary.nonzero()[0].astype(np.int32)
            yield *key, digest, ngram_hashes[min_indices[bounds[:-1]]], bounds

    texts = documents.select_encoded_texts(docs).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    schema = f"{KEY_SCHEMA}, digest binary, minimisers array<long>, bounds array<int>"
    first_doc = F.min_by(
        F.struct(*DOCUMENT_KEYS, "minimisers", "bounds"), documents.position()
    ).alias("first")
    return (
        map_partition_rows(texts, compute_minimizers, schema)
        .groupBy("digest")
        .agg(first_doc)
        .select("first.*")
    )


def _find_candidate_windows(unique_docs: DataFrame) -> DataFrame:
    """Return per-document ``starts`` and ``stops`` of window ranges with a repeated minimizer."""
    occurrences = unique_docs.select(
        *DOCUMENT_KEYS, F.posexplode("minimisers").alias("number", "minimiser")
    )
    repeated = (
        occurrences.groupBy("minimiser")
        .count()
        .filter(F.col("count") > 1)
        .select("minimiser")
    )
    candidates = lookup(occurrences, materialize(repeated), ["minimiser"], "left_semi")
    indices = candidates.groupBy(*DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list("number")).alias("numbers")
    )
    bounds = F.col("bounds")
    return lookup(unique_docs, indices, DOCUMENT_KEYS, "inner").select(
        *DOCUMENT_KEYS,
        F.transform("numbers", lambda index: bounds[index]).alias("starts"),
        F.transform("numbers", lambda index: bounds[index + 1]).alias("stops"),
    )


def _extract_candidate_segments(
    docs: DataFrame, candidates: DataFrame, window_size: int
) -> DataFrame:
    """Extract the words and start offset (``origin``) of each contiguous run of candidate windows."""

    def extract_segments(rows: Rows) -> Rows:
        for *key, text, starts, stops in rows:
            words = text.split()
            for start, stop in zip(starts, stops):
                yield *key, start, b" ".join(words[start : stop + window_size - 1])

    merged_ranges = candidates.select(
        *DOCUMENT_KEYS,
        F.array_except("starts", "stops").alias("starts"),
        F.array_except("stops", "starts").alias("stops"),
    )
    candidate_docs = merge_join(
        documents.select_encoded_texts(docs), merged_ranges, DOCUMENT_KEYS, "inner"
    )
    return map_partition_rows(
        candidate_docs, extract_segments, f"{KEY_SCHEMA}, origin int, words binary"
    ).distinct()


def _find_nonbranching_paths(segments: DataFrame, window_size: int) -> DataFrame:
    """Return the ``start``, ``stop`` and ``content`` of each occurrence of a nonbranching path."""

    def hash_nodes(rows: Rows) -> Rows:
        for *segment_key, words in rows:
            # Pad with an empty word as a sentinel for the segment boundaries.
            hashes = hash_words([b"", *words.split(), b""])
            neighbor_hashes = hashes[:-window_size] * HASH_BASE + hashes[window_size:]
            yield *segment_key, hash_ngrams(
                hashes[1:-1], window_size - 1
            ), neighbor_hashes.view(np.int64)

    schema = f"{KEY_SCHEMA}, origin int, node array<long>, turn array<long>"
    node_visits = (
        map_partition_rows(segments, hash_nodes, schema)
        .select(
            *_SEGMENT_KEYS,
            F.posexplode(F.arrays_zip("node", "turn")).alias("step", "visit"),
        )
        .select(*_SEGMENT_KEYS, "step", "visit.*")
    )
    is_junction = (F.min("turn") != F.max("turn")).alias("branches")
    junctions = (
        node_visits.groupBy("node").agg(is_junction).filter("branches").select("node")
    )
    junction_visits = lookup(node_visits, materialize(junctions), ["node"], "left_semi")
    split_points = junction_visits.groupBy(*_SEGMENT_KEYS).agg(
        F.collect_list("step").alias("cuts")
    )

    def split_into_paths(words: Column) -> Column:
        def build_path(first_node: Column, last_node: Column) -> Column:
            length = last_node - first_node + window_size - 1
            return F.struct(
                (F.col("origin") + first_node).alias("start"),
                (F.col("origin") + first_node + length).alias("stop"),
                F.array_join(F.slice(words, first_node + 1, length), " ").alias(
                    "content"
                ),
            )

        endpoints = F.array(F.lit(0), F.size(words) - window_size + 1)
        return between(
            F.sort_array(F.array_union(endpoints, F.coalesce("cuts", endpoints))),
            build_path,
        )

    words = F.split(F.col("words").cast("string"), " ")
    return lookup(segments, split_points, _SEGMENT_KEYS).select(
        *DOCUMENT_KEYS, F.inline(let(words, split_into_paths))
    )
