"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hashmark.llm import jobs
from hashmark.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.builders import make_df
from tests.compare import collect_dicts
from tests.llm.corpora import (
    corpus,
    preserves_extra_columns,
    sort_null_safe,
    random_text,
    reference_components,
    to_sorted_tuples,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints.items(), 2)
    return [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]


def test_simhash_groups_match_all_pairs_reference(spark, medium_data, medium_texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in medium_texts.items()}
    groups = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    expected = [
        (n, f"{fingerprints[n]:016x}", groups[n], n == groups[n])
        for n in sorted(fingerprints)
    ]
    assert sorted(jobs.simhash_groups(spark, medium_data).collect()) == expected


@pytest.mark.parametrize(
    ("distance", "slice_rows"), [(0, 512), (1, 512), (2, 512), (2, 16), (3, 64)]
)
def test_index_preserves_components_for_any_bucket_slice_size(
    spark, distance, slice_rows
):
    rng, fingerprints = random.Random(distance), {0, 2**63, 2**64 - 1}
    for base_hash in (rng.getrandbits(64) for _ in range(150)):
        for _ in range(4):
            base_hash ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add(base_hash)
    fingerprints |= {base_hash ^ rng.getrandbits(16) << 20 for _ in range(300)}
    signed_rows = [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints]
    edges = build_fingerprint_edges(
        make_df(spark, "node long", signed_rows), distance, slice_rows
    ).collect()
    expected = find_near_duplicate_pairs(
        dict(zip(fingerprints, fingerprints)), distance
    )
    actual = [(a % 2**64, b % 2**64) for a, b in edges]
    assert reference_components(fingerprints, actual) == reference_components(
        fingerprints, expected
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 100_000)
    expected = [
        (1, None, 1, True),
        (2, " \n", 1, False),
        (3, "Two Words", 3, True),
        (3, "Two Words", 3, True),
        (4, "two\twords", 3, False),
        (None, "TWO WORDS", 3, False),
        (5, "Émile", 5, True),
        (6, "émile", 6, True),
        (7, long_text, 7, True),
        (8, f"{long_text} more", 7, False),
        (8, "another text under the same id", 8, True),
        (None, "no id and no copy", None, True),
    ]
    docs = corpus(spark, [row[:2] for row in expected])
    actual = collect_dicts(find_near_duplicate_groups(docs))
    actual = [row | {"fingerprint": row["fingerprint"] % 2**64} for row in actual]
    assert to_sorted_tuples(
        actual, "doc_id", "fingerprint", "component_id", "kept"
    ) == sort_null_safe(
        (doc_id, fingerprint(text), *result) for doc_id, text, *result in expected
    )
    deduplicated = collect_dicts(drop_near_duplicates(docs))
    assert to_sorted_tuples(deduplicated, "doc_id", "text") == sort_null_safe(
        {row[:2] for row in expected if row[3]}
    )
    assert preserves_extra_columns(deduplicated)
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="0 to 3 bits"):
        build_fingerprint_edges(make_df(spark, "node long", []), 4)
