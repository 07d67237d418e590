"""Tests for greedy string tiling and contamination detection. Items built here are synthetic."""

import random
import re

import pyarrow.parquet as pq

from hashmark.llm import jobs
from hashmark.llm.decontamination import (
    drop_contaminated,
    detect_contamination,
    find_greedy_tiles,
)
from tests.builders import make_df
from tests.compare import collect_dicts
from tests.llm.corpora import (
    corpus,
    preserves_extra_columns,
    sort_null_safe,
    random_text,
    to_sorted_tuples,
)


def brute_force_tiles(item, text, min_tile):
    """Repeatedly mark the longest common run (leftmost on ties) by trying all start positions."""
    item = [*item, None]
    text = [*text, False]
    tiles = []
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                length = 0
                while item[a + length] == text[b + length]:
                    length += 1
                best = (a, b, length) if length > best[2] else best
        a, b, length = best
        if length < min_tile:
            return tiles
        tiles.append(best)
        item[a : a + length], text[b : b + length] = [None] * length, [False] * length


def benchmark(spark, rows):
    items = make_df(spark, "item_id long, text string", rows)
    return items.selectExpr("*", "1 AS item", "2 AS seeds")


def test_greedy_tiles_match_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        item, text = (
            rng.choices([b"a", b"b", b"c"], k=rng.randrange(n)) for n in (25, 50)
        )
        min_tile = rng.randint(1, 4)
        assert find_greedy_tiles(item, text, min_tile) == brute_force_tiles(
            item, text, min_tile
        )


def test_sample_contamination_matches_brute_force(spark, medium_data, medium_texts):
    def extract_words_and_ngrams(text):
        words = re.findall(r"[^\W_]+", text.casefold())
        return words, set(zip(words, words[1:], words[2:], words[3:]))

    table = pq.read_table(f"{medium_data}/benchmark.parquet")
    items = {
        row["item_id"]: extract_words_and_ngrams(row["text"])
        for row in table.to_pylist()
    }
    expected = []
    for doc_id, text in sorted(medium_texts.items()):
        words, ngrams = extract_words_and_ngrams(text)
        coverages = [
            (
                sum(tile[2] for tile in brute_force_tiles(item, words, 4)) / len(item),
                -item_id,
            )
            for item_id, (item, item_ngrams) in items.items()
            if ngrams & item_ngrams
        ]
        matches = [pair for pair in coverages if pair[0] >= 0.5]
        best = (-max(matches)[1], max(matches)[0]) if matches else (None, 0.0)
        expected.append((doc_id, bool(matches), len(matches), *best))
    assert sorted(jobs.benchmark_leaks(spark, medium_data).collect()) == expected
    assert 0 < sum(row[1] for row in expected) < len(expected) / 10


def test_detects_reordered_and_edited_items_but_not_fragments(spark):
    lines = random_text(1, 40, 5).split("\n")
    instruction = "answer the question below in one word"
    items = [
        (1, " ".join(lines)),
        *((n, f"{instruction} {random_text(n, 13)}") for n in range(2, 40)),
    ]
    cases = {
        " Filler. ".join(reversed(lines)): (1, 1.0),
        " — ".join(lines).upper().replace(".", "!”"): (1, 1.0),
        " x ".join(lines[::2]): (1, 0.5),
        " x ".join(lines[:3] * 5): (None, 0.0),
        " ".join(reversed(" ".join(lines).split())): (None, 0.0),
        f"{instruction} {random_text(99, 13)}": (None, 0.0),
        f"{random_text(7, 4)} And then: {instruction}": (7, 0.55),
    }
    result = detect_contamination(
        corpus(spark, enumerate(cases)), benchmark(spark, items)
    ).orderBy("doc_id")
    assert [(row.item_id, row.coverage) for row in result.collect()] == list(
        cases.values()
    )


def test_handles_edge_case_rows(spark):
    first = random_text(1, 20)
    second = random_text(2, 20)
    repetitive = "echo " * 30
    items = [
        (5, first),
        (4, first),
        (3, second),
        (None, repetitive),
        (6, None),
        (7, ""),
        (8, "so short"),
    ]
    clean = [
        (1, None),
        (2, ""),
        *[(3, "so short")] * 2,
        (None, "Clean."),
        (4, "Clean."),
    ]
    contaminated = [
        (4, first, 1, 4),
        (4, first, 1, 4),
        (None, f"{first} {second}", 2, 3),
    ]
    contaminated += [
        (5, f"{random_text(3, 100_000)} {second}", 1, 3),
        (6, repetitive * 3000, 1, None),
    ]
    docs = corpus(spark, [*clean, *(row[:2] for row in contaminated)])
    items = benchmark(spark, items)
    assert to_sorted_tuples(
        collect_dicts(detect_contamination(docs, items)), "doc_id", "n_items", "item_id"
    ) == sort_null_safe(
        [
            *((n, 0, None) for n, _ in clean),
            *((n, *expected) for n, _, *expected in contaminated),
        ]
    )
    remaining = collect_dicts(drop_contaminated(docs, items))
    assert to_sorted_tuples(remaining, "doc_id", "text") == sort_null_safe(
        clean
    ) and preserves_extra_columns(remaining)
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(clean) + len(
        contaminated
    )
    assert detect_contamination(corpus(spark, []), items).isEmpty()
