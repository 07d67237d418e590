"""Tests for substring deduplication against a brute-force reference that stores every window."""

import hashlib
import random

import pytest

from hashmark.llm import jobs
from hashmark.llm.substrings import remove_repeated_windows
from tests.compare import collect_dicts
from tests.llm.corpora import (
    corpus,
    preserves_extra_columns,
    sort_null_safe,
    random_text,
    to_sorted_tuples,
)


def brute_force_substring_dedup(texts, window):
    """Return each document's original word count and the words retained after deduplication."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_indices = text.encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        result[doc_id] = len(words), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return result


def test_deduplication_keeps_first_occurrence_of_each_window(
    spark, medium_data, medium_texts
):
    expected = [
        (
            doc_id,
            word_count,
            word_count - len(retained_words),
            hashlib.sha256(b" ".join(retained_words)).hexdigest(),
        )
        for doc_id, (word_count, retained_words) in brute_force_substring_dedup(
            medium_texts, 20
        ).items()
    ]
    assert sorted(jobs.deduplicated_passages(spark, medium_data).collect()) == expected


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 30), (7, 3), (20, 2)])
def test_matches_reference_on_graph_with_branches_and_cycles(spark, window, vocabulary):
    rng = random.Random(window)
    word_pool = [f"w{rng.randrange(vocabulary)}" for _ in range(400)]

    def make_fragment():
        start = rng.randrange(len(word_pool))
        excerpt = word_pool[start : start + rng.randrange(3 * window)]
        return rng.choice([excerpt, excerpt[:3] * window, [f"x{rng.random()}"]])

    texts = {
        n: rng.choice([" ", "\t\n"]).join(
            w for _ in range(n % 7) for w in make_fragment()
        )
        for n in range(150)
    }
    actual = collect_dicts(
        remove_repeated_windows(corpus(spark, texts.items()), window)
    )
    retained_words = {row["doc_id"]: row["text"].encode().split() for row in actual}
    word_counts = {
        row["doc_id"]: row["n_removed"] + len(retained_words[row["doc_id"]])
        for row in actual
    }
    assert {
        n: (word_counts[n], retained_words[n]) for n in retained_words
    } == brute_force_substring_dedup(texts, window)


def test_handles_edge_case_rows(spark):
    passage = random_text(1, 20)
    other_passage = random_text(2, 25)
    long_text = random_text(3, 200_000)
    unchanged = [
        (1, None),
        (2, ""),
        (3, " short  copy "),
        (4, " short  copy "),
        (5, None),
    ]
    unchanged += [
        (6, passage),
        (6, passage),
        (6, other_passage),
        (7, long_text),
        (8, passage.upper()),
    ]
    unchanged += [(9, passage.replace(" ", "\u00a0", 1))]
    changed = {
        (None, passage): ("", 20),
        (10, f"Before\n\n{other_passage}\tand  after."): ("Before\n\nand  after.", 25),
        (11, f"{long_text} More."): ("More.", 200_000),
        (12, "echo " * 50_000): ("echo ", 49_999),
    }
    actual = collect_dicts(
        remove_repeated_windows(corpus(spark, [*unchanged, *changed, *changed]))
    )
    expected = [(*row, 0) for row in unchanged]
    expected += [(doc_id, *result) for (doc_id, _), result in changed.items()] * 2
    assert to_sorted_tuples(actual, "doc_id", "text", "n_removed") == sort_null_safe(
        expected
    )
    assert preserves_extra_columns(actual)
    assert remove_repeated_windows(corpus(spark, [])).isEmpty()
