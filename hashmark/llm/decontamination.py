"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

Tiling repeatedly marks the longest run of unmarked words shared by a benchmark item and a document.
Tile order does not matter, so an item is detected even if its sentences were reordered or some
words were changed.

Every tile contains a seed: an n-gram of the minimum tile length. Documents and items are joined on
seeds, and a pair is tiled only if its shared seeds could cover enough of the item, which introduces
no false negatives. A fixed-size bitmap filters out most corpus seeds before the shuffle; the
benchmark itself can be any size.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm import documents
from hashmark.llm.documents import DOCUMENT_KEYS, KEY_SCHEMA, merge_join
from hashmark.llm.tasks import Rows, hash_ngrams, map_partition_rows, hash_words
from hashmark.llm.words import tokenize_words
from hashmark.operators.joins import lookup
from hashmark.storage import materialize

# Bitmap size in 64-bit words (8 MB).
_BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for flagging a document as contaminated by a benchmark item.

    Attributes:
        min_tile: Minimum number of consecutive words that count as a match.
        min_coverage: Minimum fraction of the item's words that tiles must cover.
        min_words: Minimum number of words that tiles must cover, capped at the item's length.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    min_words: int = 8


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Check every row for contamination by an item in ``benchmark`` (``item_id``, ``text``).

    Case and punctuation are ignored. Null and empty documents never match, nor do items that are
    null or shorter than a tile. Items are deduplicated by text, keeping the smallest ID. Other
    columns are dropped.

    Returns:
        A DataFrame with ``doc_id``, ``contaminated``, the matched item count ``n_items``, and the
        ``item_id`` and ``coverage`` of the match with the highest coverage (smallest ID on ties;
        null and 0 if nothing matches).
    """
    joined = lookup(
        docs.select(*documents.key()),
        _find_contaminated_documents(docs, benchmark, rules),
        DOCUMENT_KEYS,
    )
    return joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "item_id",
        F.zeroifnull("coverage").alias("coverage"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags, preserving all columns."""
    clean_docs = documents.join_findings(
        docs, _find_contaminated_documents(docs, benchmark, rules), "left_anti"
    )
    return documents.unpack_documents(clean_docs)


def find_greedy_tiles(
    item_words: Sequence[bytes], doc_words: Sequence[bytes], min_tile: int
) -> list[tuple[int, int, int]]:
    """Return tiles as ``(item_start, doc_start, length)``, longest first and then leftmost."""
    hashes = hash_words(item_words), hash_words(doc_words)
    item_marked, doc_marked = marked = np.zeros(len(item_words), bool), np.zeros(
        len(doc_words), bool
    )

    def find_shared_runs(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the offsets and hashes of shared unmarked runs, for the item and the document."""
        (item_starts, item_hashes), (doc_starts, doc_hashes) = (
            _hash_unmarked_runs(*side, length) for side in zip(hashes, marked)
        )
        doc_mask = np.isin(doc_hashes, item_hashes)
        item_mask = np.isin(item_hashes, doc_hashes[doc_mask])
        return [
            (item_starts[item_mask], item_hashes[item_mask]),
            (doc_starts[doc_mask], doc_hashes[doc_mask]),
        ]

    tiles = []
    lengths = range(min_tile, min(len(item_words), len(doc_words)) + 1)
    while lengths := lengths[
        : bisect_left(lengths, True, key=lambda n: _has_no_runs(find_shared_runs(n)))
    ]:
        length, lengths = lengths[-1], lengths[:-1]
        item_runs, doc_runs = find_shared_runs(length)
        doc_starts_by_hash = defaultdict(deque)
        for start, run_hash in zip(*(column.tolist() for column in doc_runs)):
            doc_starts_by_hash[run_hash].append(start)
        for start, run_hash in zip(*(column.tolist() for column in item_runs)):
            item_span = slice(start, start + length)
            while doc_starts_by_hash[run_hash] and not item_marked[item_span].any():
                doc_span = slice(
                    doc_start := doc_starts_by_hash[run_hash].popleft(),
                    doc_start + length,
                )
                if (
                    not doc_marked[doc_span].any()
                    and item_words[item_span] == doc_words[doc_span]
                ):
                    item_marked[item_span] = doc_marked[doc_span] = True
                    tiles.append((start, doc_start, length))
        lengths = lengths[: max(0, np.count_nonzero(~item_marked) - min_tile + 1)]
    return tiles


def _has_no_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> bool:
    return len(runs[0][0]) == 0


def _hash_unmarked_runs(
    hashes: np.ndarray, marked: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    prefix_sums = np.concatenate([[0], marked.cumsum()])
    starts = np.flatnonzero(prefix_sums[length:] == prefix_sums[:-length])
    return starts, hash_ngrams(hashes, length)[starts]


def _find_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return one row per contaminated document."""
    if rules.min_tile < 1 or not 0 < rules.min_coverage <= 1:
        raise ValueError(
            "a tile has at least one word, and the coverage is above 0 and at most 1"
        )

    def verify_candidates(rows: Rows) -> Rows:
        for *key, text, candidate_items in rows:
            doc_words, matches = tokenize_words(text), []
            for item in candidate_items:
                item_words = tokenize_words(item["text"])
                n_covered = sum(
                    n
                    for *_, n in find_greedy_tiles(
                        item_words, doc_words, rules.min_tile
                    )
                )
                if n_covered >= item["needed"]:
                    matches.append((item["item_id"], n_covered / len(item_words)))
            if matches:
                yield *key, len(matches), *max(matches, key=lambda match: match[1])

    texts = documents.select_encoded_texts(docs)
    items = materialize(_prepare_benchmark_items(benchmark, rules))
    pairs = lookup(
        _find_candidate_pairs(texts, items, rules.min_tile), items, ["item"], "inner"
    )
    candidate_items = F.sort_array(
        F.collect_list(F.struct("item_id", "text", "needed"))
    ).alias("suspects")
    candidate_docs = merge_join(
        texts,
        materialize(pairs.groupBy(*DOCUMENT_KEYS).agg(candidate_items)),
        DOCUMENT_KEYS,
        "inner",
    )
    schema = f"{KEY_SCHEMA}, n_items long, item_id long, coverage double"
    return materialize(
        map_partition_rows(candidate_docs, verify_candidates, schema).distinct()
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Deduplicate items by text; add the ``item`` key, ``seeds`` and word threshold ``needed``."""

    def extract_seeds(rows: Rows) -> Rows:
        for text, item_id in rows:
            words = tokenize_words(text)
            yield item_id, text, len(words), hash_ngrams(
                hash_words(words), rules.min_tile
            )

    grouped_by_text = benchmark.groupBy(documents.text().cast("binary").alias("text"))
    distinct_items = grouped_by_text.agg(
        F.min(F.col("item_id").cast("long")).alias("item_id")
    )
    items = map_partition_rows(
        distinct_items,
        extract_seeds,
        "item_id long, text binary, words long, seeds array<long>",
    )
    min_coverage_words = F.ceil(F.round(F.col("words") * rules.min_coverage, 6))
    required_words = F.greatest(
        min_coverage_words, F.least("words", F.lit(rules.min_words))
    )
    return items.withColumns(
        {"item": F.monotonically_increasing_id(), "needed": required_words}
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, min_tile: int
) -> DataFrame:
    """Find document-item pairs whose shared seeds could cover the required number of words.

    A phrase common to many items, such as an instruction, would fan out the join to every document
    containing it. When common seeds cannot reach the threshold on their own, they are assumed to
    match and excluded from the join: a contaminated document must then also share one of the item's
    other seeds.
    """

    def count_covered_words(starts: Column) -> Column:
        word_positions = F.transform(
            starts, lambda start: F.sequence(start, start + min_tile - 1)
        )
        return F.size(F.array_distinct(F.flatten(word_positions)))

    seeds = items.select("item", "needed", F.posexplode("seeds").alias("start", "seed"))
    seed_flags = seeds.groupBy("seed").agg(
        (F.min("item") != F.max("item")).alias("common")
    )
    is_common = F.col("common")
    seeds_by_item = (
        lookup(seeds, seed_flags, ["seed"])
        .groupBy("item", "needed")
        .agg(
            F.collect_list(F.struct("seed", "start", "common")).alias("seeds"),
            F.collect_list(F.when(is_common, F.col("start"))).alias("assumed"),
        )
        .withColumn("skips", count_covered_words(F.col("assumed")) < F.col("needed"))
    )
    seeds_by_item = materialize(seeds_by_item)
    seed_index = seeds_by_item.select("item", "skips", F.inline("seeds")).filter(
        ~(F.col("skips") & is_common)
    )

    shared_seeds = _prefilter_seeds(texts, seed_index, min_tile).join(
        seed_index, "seed"
    )
    matched_starts = shared_seeds.groupBy(*DOCUMENT_KEYS, "item").agg(
        F.collect_set("start").alias("starts")
    )
    possible_starts = F.when(F.col("skips"), F.concat("starts", "assumed")).otherwise(
        F.col("starts")
    )
    pairs = lookup(matched_starts, seeds_by_item.drop("seeds"), ["item"], "inner")
    return pairs.filter(count_covered_words(possible_starts) >= F.col("needed")).select(
        *DOCUMENT_KEYS, "item"
    )


def _prefilter_seeds(
    texts: DataFrame, seed_index: DataFrame, min_tile: int
) -> DataFrame:
    """Return each document's distinct seeds that are in the index, plus some false positives."""
    word_index = F.shiftright("seed", 6).bitwiseAND(_BITMAP_WORDS - 1)
    sparse_bitmap = (
        seed_index.groupBy(word_index)
        .agg(F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")))
        .toArrow()
    )
    word_indices, bitmasks = (column.to_numpy() for column in sparse_bitmap.columns)

    def probe_bitmap(rows: Rows) -> Rows:
        bitmap = np.zeros(_BITMAP_WORDS, np.int64)
        bitmap[word_indices] = bitmasks
        for *key, text in rows:
            seeds = hash_ngrams(hash_words(tokenize_words(text)), min_tile)
            hits = seeds[
                bitmap[seeds >> 6 & _BITMAP_WORDS - 1] >> (seeds & 63) & 1 == 1
            ]
            for seed in set(hits.tolist()):
                yield *key, seed

    return map_partition_rows(texts, probe_bitmap, f"{KEY_SCHEMA}, seed long")
