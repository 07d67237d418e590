"""Batch encoding of texts to token ids using a ``tokenizers`` file.

Tokenization dominates the cost of packing. Plain byte-level BPE never merges across a space that
precedes a word, so each distinct word in a batch is encoded only once, using ``tiktoken`` with the
file's vocabulary. The ids match those from ``tokenizers``, which is the fallback for very long
words and for all other tokenizer types.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern for byte-level BPE.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# ``tiktoken`` runtime is quadratic in word length.
_LONG_WORD_THRESHOLD = 2048
_SENTENCE_END_PATTERN = re.compile(r"""[.!?…。！？]["')\]”’]*\s*$""")


class Encoder:
    """A tokenizer that is serialized with the job, so executors do not need the tokenizer file."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._general = self._quick = None
        config = json.loads(self._definition)
        if _is_plain_byte_level(config):
            self._special = {
                token["content"]: token["id"] for token in config["added_tokens"]
            }
            self._ranks = _decode_byte_ranks(config["model"]["vocab"], self._special)
            id_to_token = {token_id: token for token, token_id in self._ranks.items()}
            id_to_token |= {
                token_id: token.encode() for token, token_id in self._special.items()
            }
        else:
            self._special = self._ranks = {}
            tokenizer = Tokenizer.from_str(self._definition)
            id_to_token = {
                i: tokenizer.decode([i]).encode()
                for i in tokenizer.get_vocab().values()
            }

        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        self._lengths = np.array([len(token) for token in tokens])
        self._ends_line = np.array([b"\n" in token for token in tokens])
        self._ends_sentence = np.array(
            [
                bool(_SENTENCE_END_PATTERN.search(token.decode(errors="ignore")))
                for token in tokens
            ]
        )
        self._opens_word = np.array(
            [token[:1].isspace() or not self._ranks for token in tokens]
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into a flat array of token ids and per-text offsets starting at 0."""
        if not self._ranks:
            ids = [self._encode_generally(text) for text in texts]
            return np.concatenate(ids), _lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )

        data = b"".join(texts)
        text_offsets = _lengths_to_offsets([len(text) for text in texts])
        is_boundary = self._word_starts(np.frombuffer(data, np.uint8), text_offsets)
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)

        # Words with a leading space can be encoded as one string; the rest are encoded individually.
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        is_unbatched = np.diff(word_offsets) > _LONG_WORD_THRESHOLD
        is_unbatched[first_word_indices[first_word_indices < len(words)]] = True
        batched = words.filter(~is_unbatched).dictionary_encode()
        unbatched = words.filter(is_unbatched)
        parts = [
            b"".join(batched.dictionary.to_numpy(zero_copy_only=False)),
            *unbatched.to_pylist(),
        ]
        ids = np.concatenate(
            [self._encode_quickly(parts[0]), *map(self._encode_word, parts[1:])]
        )
        word_lengths = np.concatenate(
            [pc.binary_length(batched.dictionary), pc.binary_length(unbatched)]
        )
        id_offsets = np.searchsorted(
            _lengths_to_offsets(self._lengths[ids]), _lengths_to_offsets(word_lengths)
        )

        entry_indices = np.empty(len(words), np.int64)
        entry_indices[~is_unbatched] = batched.indices.to_numpy()
        entry_indices[is_unbatched] = len(batched.dictionary) + np.arange(
            len(unbatched)
        )
        encoded = pa.LargeListArray.from_arrays(id_offsets, ids).take(entry_indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[first_word_indices]

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the exclusive end offsets of sentences and lines within ``ids``."""
        candidates = np.flatnonzero((self._ends_line | self._ends_sentence)[ids[:-1]])
        return (
            candidates[
                self._ends_line[ids[candidates]] | self._opens_word[ids[candidates + 1]]
            ]
            + 1
        )

    def _word_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of text boundaries and spaces that are guaranteed to start a word."""
        is_word_lead_byte = np.arange(256) > 0x20
        is_word_lead_byte[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in self._special),
            ]
        ] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[space_offsets] = is_word_lead_byte[data[space_offsets + 1]]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return is_boundary

    def _encode_word(self, word: bytes) -> np.ndarray:
        is_long = len(word) > _LONG_WORD_THRESHOLD
        return self._encode_generally(word) if is_long else self._encode_quickly(word)

    def _encode_quickly(self, text: bytes) -> np.ndarray:
        if self._quick is None:
            self._quick = tiktoken.Encoding(
                "corpus",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens=self._special,
            )
        return self._quick.encode_to_numpy(text.decode(), allowed_special="all")

    def _encode_generally(self, text: bytes) -> np.ndarray:
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        encoding = self._general.encode(text.decode(), add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if pre_tokenizer.get("type") != "ByteLevel" or model.get("type") != "BPE":
        return False
    unsupported = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    for token in config["added_tokens"]:
        unsupported += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            " " in token["content"],
        ]
    # ``tiktoken`` applies merges in token id order.
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    return not any(unsupported) and merge_ids == sorted(merge_ids)


def _decode_byte_ranks(
    vocabulary: dict[str, int], special_tokens: dict[str, int]
) -> dict[bytes, int]:
    """Decode a byte-level vocabulary, which maps unprintable bytes to code points above 255."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable, 256))
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
        if token not in special_tokens
    }


def _lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets
