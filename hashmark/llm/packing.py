"""Order-preserving sequence packing using dynamic programming.

Cutting the token stream is free at document boundaries and penalised at sentence boundaries. The
optimal predecessor of a cut is the lowest-cost cut at most one sequence length earlier, which is
tracked with a monotonic queue. This minimises padding plus penalties in linear time.

The corpus is range-partitioned by id into lanes. A task processes its lane in batches of a few
megabytes and packs each batch optimally. Only the last sequence of a batch can be significantly
underfilled. Texts are shuffled once; token ids are never shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm import documents
from hashmark.llm.tasks import Rows, map_partition_rows
from hashmark.llm.tokens import Encoder
from hashmark.operators.ranges import range_bucket_id

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


@dataclass(frozen=True)
class TruncationPenalties:
    """Penalties for truncating a document, measured in padding tokens.

    Attributes:
        between_sentences: Penalty for a cut at the end of a sentence or line.
        within_sentence: Penalty for any other cut. Such cuts are considered every ``stride``
            tokens, and only in sentences longer than this value or the sequence length.
    """

    between_sentences: int = 16
    within_sentence: int = 128
    stride: int = 16


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 2048,
    eos_id: int = 1,
    penalties: TruncationPenalties = TruncationPenalties(),
    lane_documents: int = 1024,
    run_bytes: int = 6 << 20,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into sequences in doc_id order.

    All rows are packed, including duplicates. A null or empty text yields only ``eos_id``. Long
    documents span multiple sequences. Rows with a null id are ordered by their text hash. Cost ties
    are broken in favour of later cuts. Other input columns are dropped.

    Returns:
        One row per piece of a document in a sequence: ``doc_id``, the piece's ``start`` within the
        document's ``doc_tokens`` tokens, its ``length``, ``sequence_id`` (ascending, with gaps),
        its ``offset`` in the sequence, and its ``ids`` as little-endian unsigned 32-bit integers.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    encoder = Encoder(tokenizer_file)

    def pack_partition(rows: Rows) -> Rows:
        for lane, lane_rows in groupby(rows, itemgetter(0)):
            next_sequence_id = lane << 32
            for doc_ids, texts in _runs(lane_rows, run_bytes):
                token_ids, doc_bounds = encoder.encode(texts)
                sentence_ends = np.setdiff1d(
                    encoder.sentence_ends(token_ids), doc_bounds
                )
                sentence_ends += np.searchsorted(doc_bounds[1:], sentence_ends)
                stream = (
                    np.insert(token_ids, doc_bounds[1:], eos_id)
                    .astype("<u4", copy=False)
                    .tobytes()
                )
                doc_bounds = doc_bounds + np.arange(len(doc_bounds))
                positions, costs = _find_candidate_cuts(
                    doc_bounds, sentence_ends, sequence_length, penalties
                )
                cuts = np.array(
                    find_optimal_cuts(
                        positions.tolist(), costs.tolist(), sequence_length
                    )
                )
                yield from _split_into_pieces(
                    doc_ids, stream, doc_bounds, cuts, next_sequence_id
                )
                next_sequence_id += len(cuts) - 1

    texts = documents.select_texts(docs).withColumn(
        "place", F.coalesce("doc_id", "variant")
    )
    ordered = (
        texts.withColumn("lane", range_bucket_id(texts, F.col("place"), lane_documents))
        .repartition("lane")
        .sortWithinPartitions("lane", "place", "variant")
        .select(
            "lane", "doc_id", F.make_valid_utf8("text").cast("binary").alias("text")
        )
    )
    return map_partition_rows(ordered, pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and piece ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, F.lit(4 * sequence_length), F.lit(pad_id.to_bytes(4, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
        )
    )


def find_optimal_cuts(
    positions: Sequence[int], costs: Sequence[int], capacity: int
) -> list[int]:
    """Return the cut positions that minimise padding plus cut costs, including both endpoints.

    Args:
        positions: Candidate token positions in ascending order, with gaps of at most ``capacity``.
        costs: Cost of cutting at each position.
    """
    # Total padding is total capacity minus the token count, which is fixed. Each sequence can thus
    # be charged its full capacity, and the best predecessor is the lowest-cost cut in the window.
    node = (0, positions[0], None)
    queue = deque([node])
    for position, cost in zip(positions[1:], costs[1:]):
        while queue[0][1] < position - capacity:
            queue.popleft()
        total_cost = queue[0][0] + capacity + cost
        node = (total_cost, position, queue[0])
        while queue[-1][0] >= total_cost:
            queue.pop()
        queue.append(node)

    cuts = []
    while node:
        _, position, node = node
        cuts.append(position)
    return cuts[::-1]


def _runs(rows: Rows, run_bytes: int) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield batches of consecutive document ids and texts, flushing on reaching ``run_bytes``."""
    doc_ids, texts, batch_bytes = [], [], 0
    for _, doc_id, text in rows:
        doc_ids.append(doc_id)
        texts.append(text)
        batch_bytes += len(text) + 64
        if batch_bytes >= run_bytes:
            yield doc_ids, texts
            doc_ids, texts, batch_bytes = [], [], 0
    if texts:
        yield doc_ids, texts


def _find_candidate_cuts(
    doc_bounds: np.ndarray,
    sentence_ends: np.ndarray,
    capacity: int,
    penalties: TruncationPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate cut positions in ascending order, along with their costs."""
    boundaries = np.sort(np.concatenate([doc_bounds, sentence_ends]))
    stride = min(penalties.stride, capacity)
    long_sentences = np.flatnonzero(
        np.diff(boundaries) > min(penalties.within_sentence, capacity)
    )
    fallback_cuts = [
        np.arange(boundaries[i] + stride, boundaries[i + 1], stride)
        for i in long_sentences
    ]
    positions = np.concatenate([doc_bounds, sentence_ends, *fallback_cuts])
    costs = np.repeat(
        [0, penalties.between_sentences, penalties.within_sentence],
        [len(doc_bounds), len(sentence_ends), len(positions) - len(boundaries)],
    )
    order = np.argsort(positions, kind="stable")
    return positions[order], costs[order]


def _split_into_pieces(
    doc_ids: Sequence[int],
    stream: bytes,
    doc_bounds: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> Rows:
    """Split the token stream at every document boundary and cut, returning one row per piece."""
    boundaries = np.union1d(doc_bounds, cuts)
    starts, ends = boundaries[:-1], boundaries[1:]
    doc_indices = np.searchsorted(doc_bounds, starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
    metadata_columns = (
        starts - doc_bounds[doc_indices],
        ends - starts,
        np.diff(doc_bounds)[doc_indices],
        first_sequence_id + sequence_indices,
        starts - cuts[sequence_indices],
    )
    return zip(
        (doc_ids[i] for i in doc_indices),
        *(column.tolist() for column in metadata_columns),
        (
            stream[4 * start : 4 * end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ),
    )
