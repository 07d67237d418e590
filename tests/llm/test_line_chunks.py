"""Tests for content-defined line chunking and chunk deduplication."""

import re
from collections import Counter
from itertools import pairwise

import xxhash

from hashmark.llm import jobs
from hashmark.llm.line_chunks import extract_line_chunks, remove_repeated_chunks
from tests.compare import collect_dicts
from tests.llm.corpora import (
    corpus,
    preserves_extra_columns,
    sort_null_safe,
    random_text,
    to_sorted_tuples,
)


def split_lines(text):
    return re.split(r"\n(?=[ \t\r]*\S)", text, flags=re.ASCII)


def split_into_chunks(lines, pair_counts):
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = [
        ((a << 1 | a >> 63) % 2**64 ^ b) ^ 2**63 for a, b in pairwise(hashes)
    ]
    is_repeated = [pair_counts[pair] > 1 for pair in pairwise(lines)]

    def is_boundary(n):
        if 0 < n < len(rolling_hashes) - 1 and all(is_repeated[n - 1 : n + 2]):
            left, current, right = rolling_hashes[n - 1 : n + 2]
            return left > current < right or (left == current == right and n % 2 == 1)
        return not is_repeated[n]

    boundaries = [n + 1 for n in range(len(rolling_hashes)) if is_boundary(n)]
    return [lines[start:stop] for start, stop in pairwise([0, *boundaries, len(lines)])]


def brute_force_chunk_dedup(texts):
    pair_counts = Counter(
        pair for text in texts.values() for pair in pairwise(split_lines(text))
    )
    seen, expected = set(), []
    for doc_id, text in sorted(texts.items()):
        retained_lines, num_removed = [], 0
        for chunk in map(tuple, split_into_chunks(split_lines(text), pair_counts)):
            if len(chunk) > 1 and chunk in seen:
                num_removed += len(chunk)
            else:
                retained_lines += chunk
            seen.add(chunk)
        expected.append((doc_id, "\n".join(retained_lines), num_removed))
    return sort_null_safe(expected)


def test_sample_deduplication_matches_brute_force(spark, medium_data, medium_texts):
    result = collect_dicts(jobs.deduplicated_lines(spark, medium_data))
    assert to_sorted_tuples(
        result, "doc_id", "text", "n_removed_lines"
    ) == brute_force_chunk_dedup(medium_texts)
    assert 0 < sum(row["n_removed_lines"] > 0 for row in result) < len(result) / 4


def test_detects_duplicate_block_at_any_line_offset(spark):
    block = random_text(0, 200, 5)
    texts = {
        n: f"{random_text(n, 3 * n, 3)}\n{block}\n{random_text(-n * 1.5, 6, 3)}"
        for n in range(1, 30)
    }
    texts[30] = "\n".join([random_text(99, 150, 5)] * 3)
    texts[31] = random_text(100, 120_000, 4)
    texts[32] = f"One new line.\n{texts[31]}"
    result = collect_dicts(remove_repeated_chunks(corpus(spark, texts.items())))
    assert to_sorted_tuples(
        result, "doc_id", "text", "n_removed_lines"
    ) == brute_force_chunk_dedup(texts)
    removed_counts = dict(to_sorted_tuples(result, "doc_id", "n_removed_lines"))
    assert removed_counts[1] == removed_counts[31] == 0
    assert all(removed_counts[n] == 40 for n in range(2, 30))
    assert removed_counts[30] >= 30 and removed_counts[32] == 30_000


def test_removes_entire_short_blocks_and_preserves_surrounding_lines(spark):
    texts, expected = {}, []
    for size in range(2, 7):
        block = random_text(f"block {size}", 4 * size, 4).split("\n")
        for offset in range(5):
            doc_id = 10 * size + offset
            unique_lines = random_text(doc_id, 16, 4).split("\n")
            texts[doc_id] = "\n".join(
                [*unique_lines[:offset], *block, *unique_lines[offset:]]
            )
            expected.append(
                (doc_id, "\n".join(unique_lines), size)
                if offset
                else (doc_id, texts[doc_id], 0)
            )
    for num_copies in (1, 2):
        result = collect_dicts(
            remove_repeated_chunks(corpus(spark, [*texts.items()] * num_copies))
        )
        assert to_sorted_tuples(
            result, "doc_id", "text", "n_removed_lines"
        ) == sort_null_safe(expected * num_copies)


def test_collapses_run_of_identical_lines_to_first_pair(spark):
    result = remove_repeated_chunks(
        corpus(spark, [(1, "Buy now.\n" * 10_000 + "The end.")])
    ).first()
    assert (result.text, result.n_removed_lines) == (
        "Buy now.\nBuy now.\nThe end.",
        9_998,
    )


def test_chunks_cover_repeated_text_and_have_at_least_two_lines(spark):
    text = random_text(1, 300, 3).replace("a.\n", "a.\n\n \n")
    all_chunks = extract_line_chunks(corpus(spark, [(1, text), (2, text)]))
    chunks = all_chunks.filter("doc_id = 1").orderBy("start").collect()
    assert "\n".join(chunk.content for chunk in chunks) == text
    assert len(chunks) > 20 and all(
        len(chunk.content.split(".\n")) > 1 for chunk in chunks
    )


def test_handles_edge_case_rows(spark):
    block = "first line\nsecond line"
    other_block = "third line\nfourth line"
    unchanged = [
        (1, None),
        (2, ""),
        (3, ""),
        (4, "\n\n"),
        (5, "\n\n"),
        (6, "same"),
        (7, "same"),
    ]
    unchanged += [
        (8, block),
        (8, block),
        (8, other_block),
        (10, "first line\nsecond Line"),
    ]
    rows = [*unchanged, (None, block), (9, other_block), (9, other_block)]
    result = collect_dicts(remove_repeated_chunks(corpus(spark, rows)))
    expected = [
        *((*row, 0) for row in unchanged),
        (None, "", 2),
        (9, "", 2),
        (9, "", 2),
    ]
    assert to_sorted_tuples(
        result, "doc_id", "text", "n_removed_lines"
    ) == sort_null_safe(expected)
    assert preserves_extra_columns(result)
    assert remove_repeated_chunks(corpus(spark, [])).isEmpty()
