"""Tests for tokenization and sequence packing: exact round trips and optimal cut points."""

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from hashmark.llm import jobs
from hashmark.llm.inputs import TOKENIZER_NAME, get_default_tokenizer_path
from hashmark.llm.packing import (
    TruncationPenalties,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from hashmark.llm.tokens import Encoder
from tests.compare import assert_same_rows, collect_dicts
from tests.llm.corpora import corpus, sort_null_safe, random_text


def tokenize_texts(texts, path=None):
    tokenizer = Tokenizer.from_file(path or get_default_tokenizer_path())
    return [
        e.ids for e in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


def validate_and_order_pieces(pieces, capacity):
    """Assert that no sequence has gaps or overflows; return sorted pieces and the sequence count."""
    pieces = collect_dicts(pieces.orderBy("sequence_id", "offset"))
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return pieces, len(sequence_lengths)


def unpack_documents(pieces):
    docs = []
    for piece in pieces:
        if piece["start"] == 0:
            docs.append((piece["doc_id"], []))
        assert (piece["doc_id"], piece["start"]) == (docs[-1][0], len(docs[-1][1]))
        docs[-1][1].extend(np.frombuffer(piece["ids"], "<u4").tolist())
    return docs


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_batch_encoding_matches_reference_tokenizer(name):
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [*"    \n\n\t\r'sé.!1<\u00a0\u0085\u2003\u3000\x1c\x00語😀"]
    fragments += ["the", "'ll", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts += ["a " + "ab" * 20_000 + " b", " " * 50_000 + "x", "", ""]
    encoder = Encoder(path)
    for batch in (texts, [""], ["", " a"], ["a ", "b"]):
        ids, offsets = encoder.encode([text.encode() for text in batch])
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == tokenize_texts(
            batch, path
        )


def test_optimal_cuts_match_brute_force_minimum_cost():
    rng = random.Random(2)
    for _ in range(200):
        positions = np.cumsum(
            [0, *rng.choices(range(1, 11), k=rng.randrange(1, 9))]
        ).tolist()
        costs = dict(zip(positions, rng.choices([0, 3, 12], k=len(positions))))

        def total_cost(cuts):
            paddings = [10 - (b - a) for a, b in pairwise(cuts)]
            return (
                sum(paddings) + sum(map(costs.get, cuts[1:]))
                if min(paddings) >= 0
                else np.inf
            )

        subsets = (
            c for n in range(len(positions)) for c in combinations(positions[1:-1], n)
        )
        candidates = ([0, *subset, positions[-1]] for subset in subsets)
        result = find_optimal_cuts(positions, list(costs.values()), 10)
        assert (result[0], result[-1], total_cost(result)) == (
            0,
            positions[-1],
            min(map(total_cost, candidates)),
        )


def test_packs_sample_documents_in_order_with_little_padding(
    spark, medium_data, medium_texts
):
    pieces, num_sequences = validate_and_order_pieces(
        jobs.packed_pieces(spark, medium_data), 2048
    )
    pieces = iter(pieces)
    doc_ids, texts = zip(*sorted(medium_texts.items()))
    token_arrays = [np.array([*ids, 1], "<u4") for ids in tokenize_texts(texts)]
    for doc_id, ids in zip(doc_ids, token_arrays):
        start = 0
        while start < len(ids):
            piece = next(pieces)
            assert (piece["doc_id"], piece["start"], piece["doc_tokens"]) == (
                doc_id,
                start,
                len(ids),
            )
            assert piece["ids_crc32"] == zlib.crc32(
                ids[start : start + piece["length"]]
            )
            start += piece["length"]
        assert start == len(ids)
    assert (
        next(pieces, None) is None
        and sum(map(len, token_arrays)) > 0.98 * 2048 * num_sequences
    )


def test_cuts_at_sentence_boundaries_regardless_of_partitioning(spark):
    rows = [
        (n**5, random_text(n, 8 * (n % 9), 4).replace("\n", " "))
        for n in range(-150, 150)
    ]

    def pack(docs):
        tokenizer_path = get_default_tokenizer_path()
        return pack_documents(
            docs, tokenizer_path, 128, lane_documents=40, run_bytes=5000
        )

    pieces, _ = validate_and_order_pieces(pack(corpus(spark, rows)), 128)
    expected = tokenize_texts(text for _, text in rows)
    assert unpack_documents(pieces) == [
        (n, [*ids, 1]) for (n, _), ids in zip(rows, expected)
    ]
    assert {np.frombuffer(p["ids"], "<u4")[-1] for p in pieces} == {
        1,
        *tokenize_texts(".")[0],
    }
    assert len({piece["sequence_id"] >> 32 for piece in pieces}) > 3
    assert_same_rows(
        pack(corpus(spark, rows[::-1]).coalesce(1)), pack(corpus(spark, rows))
    )


def test_high_truncation_penalty_prevents_document_splits(spark):
    docs = corpus(spark, [(n, "One. Two. Three.") for n in range(10)])

    def count_pieces_and_sequences(penalty):
        packed = pack_documents(
            docs,
            get_default_tokenizer_path(),
            12,
            penalties=TruncationPenalties(penalty),
        )
        pieces, num_sequences = validate_and_order_pieces(packed, 12)
        return len(pieces), num_sequences

    # Ten 7-token documents fit in six sequences if cut after tokens 11, 23, 35, 46 and 58.
    assert (count_pieces_and_sequences(100), count_pieces_and_sequences(1)) == (
        (10, 10),
        (14, 6),
    )


def test_pieces_are_assembled_into_padded_sequences(spark):
    pieces = pack_documents(
        corpus(spark, enumerate(["a", "b", ""])), get_default_tokenizer_path(), 8
    )
    [sequence] = assemble_sequences(pieces, 8, pad_id=50256).collect()
    [a], [b] = tokenize_texts("ab")
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        a,
        1,
        b,
        1,
        1,
        50256,
        50256,
        50256,
    ]
    assert sequence.lengths == [2, 2, 1]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "Twice."),
        (3, "Twice."),
        (3, "Other."),
        (None, "No id."),
    ]
    rows += [(4, random_text(1, 100_000)), (5, "\n" * 5000)]
    pieces, _ = validate_and_order_pieces(
        pack_documents(corpus(spark, rows), get_default_tokenizer_path()), 2048
    )
    expected = tokenize_texts(text or "" for _, text in rows)
    assert sort_null_safe(unpack_documents(pieces)) == sort_null_safe(
        (n, [*ids, 1]) for (n, _), ids in zip(rows, expected)
    )
    assert pack_documents(corpus(spark, []), get_default_tokenizer_path()).isEmpty()
