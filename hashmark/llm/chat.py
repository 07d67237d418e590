"""Format conversations as training text that is verified to round-trip to its source.

The grammar is::

    text    = turn*
    turn    = "<|im_start|>" role "\\n" content "<|im_end|>\\n"
    role    = letters, digits and "_.~-", with "%XX" for any other byte
    content = any characters except a control string; in a run of backslashes between "<" and "|",
              one backslash is an escape character

Turns are first rendered without escaping. The text is then parsed, and the first turn that fails to
round-trip is escaped, repeating until every turn matches. Ordinary content is therefore never
altered, and content can neither terminate its own turn nor inject another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import count, groupby, islice
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm import documents
from hashmark.llm.tasks import Rows, map_partition_rows

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CONTROL_STRINGS = (TURN_START, TURN_END, "<|endoftext|>")

_TURN_HEADER_PATTERN = re.compile(rf"{re.escape(TURN_START)}([\w.~%-]*)\n")
_TURN_FOOTER = f"{TURN_END}\n"
_CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_ESCAPE_POSITION_PATTERN = re.compile(r"<(?=\\*+\|)")
_UNESCAPE_PATTERN = re.compile(r"<\\(?=\\*+\|)")


class Turn(NamedTuple):
    """A parsed turn, with the offsets of its escaped content in the rendered text."""

    role: str
    content: str
    start: int
    end: int


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = 256,
) -> DataFrame:
    """Render conversations, with a loss mask over the content of the trained roles.

    A conversation with turn numbers between 0 and ``part_turns`` produces one row. Longer ones are
    split into parts of at most that many turns, rendered by separate tasks. Concatenate the parts
    in ``part`` order to get the full text.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows produce duplicate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are dropped.

    Args:
        turns: DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Returns:
        A DataFrame with ``conv_id``, ``part``, ``text`` and ``loss_spans``. Each span has a
        ``start`` and an exclusive ``end``, measured in code points.
    """

    def render_parts(rows: Rows) -> Rows:
        for (conv_id, block), block_rows in groupby(rows, itemgetter(0, 1)):
            for part_number in count():
                source_turns = [
                    (role, text) for *_, role, text in islice(block_rows, part_turns)
                ]
                if not source_turns:
                    break
                text = render_turns(source_turns)
                spans = [
                    (t.start, t.end)
                    for t in parse_turns(text)
                    if t.role in trained_roles
                ]
                yield conv_id, (block, part_number), text, spans

    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    sorted_turns = turns.select(
        F.col("conv_id").cast("long"),
        F.call_function("div", turn_number, F.lit(part_turns)).alias("block"),
        turn_number.alias("turn"),
        documents.text("role").alias("role"),
        documents.text().alias("text"),
    )
    schema = (
        "conv_id long, part struct<block:long,number:long>, text string,"
        " loss_spans array<struct<start:long,end:long>>"
    )
    sorted_turns = sorted_turns.repartition("conv_id", "block").sortWithinPartitions(
        *sorted_turns.columns
    )
    return map_partition_rows(sorted_turns, render_parts, schema)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Compute audit digests for each conversation using only its formatted text and loss mask.

    Partial digests cannot be merged, so all parts of a conversation stream through a single task,
    which holds one part in memory at a time.

    Returns:
        A DataFrame with ``conv_id``; ``n_turns``; ``turns_sha256`` over each turn's role and
        content, each followed by a newline; ``loss_chars`` and ``loss_sha256`` over the unescaped
        text in the loss spans; and ``formatted_chars``.
    """

    def compute_digests(rows: Rows) -> Rows:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in parts:
                for turn in parse_turns(text):
                    turns_hash.update(f"{turn.role}\n{turn.content}\n".encode())
                    n_turns += 1
                for span in spans:
                    content = _unescape(text[span["start"] : span["end"]])
                    loss_hash.update(content.encode())
                    loss_chars += len(content)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long"
    )
    return map_partition_rows(
        sorted_parts.select("conv_id", "text", "loss_spans"), compute_digests, schema
    )


def render_turns(turns: Sequence[tuple[str, str]]) -> str:
    """Render turns as text that parses back to exactly the same roles and contents."""
    rendered = [_write(role, content) for role, content in turns]
    n_verified = _count_round_trip_turns("".join(rendered), turns)
    while n_verified < len(turns):
        role, content = turns[n_verified]
        rendered[n_verified] = _write(
            quote(role, safe=""), _ESCAPE_POSITION_PATTERN.sub(r"<\\", content)
        )
        n_matched = _count_round_trip_turns(
            "".join(rendered[n_verified:]), turns[n_verified:]
        )
        if not n_matched:
            raise ValueError(f"turn {n_verified} does not read back even when escaped")
        n_verified += n_matched
    return "".join(rendered)


def parse_turns(text: str) -> Iterator[Turn]:
    """Parse turns in a single left-to-right pass, raising ``ValueError`` on malformed input."""
    offset = 0
    while offset < len(text):
        header = _TURN_HEADER_PATTERN.match(text, offset)
        control_match = header and _CONTROL_PATTERN.search(text, header.end())
        if not control_match or not text.startswith(
            _TURN_FOOTER, control_match.start()
        ):
            raise ValueError(f"no well-formed turn starts at character {offset}")
        start, end = header.end(), control_match.start()
        yield Turn(unquote(header[1]), _unescape(text[start:end]), start, end)
        offset = end + len(_TURN_FOOTER)


def _count_round_trip_turns(text: str, turns: Sequence[tuple[str, str]]) -> int:
    """Count the leading turns that parse back from ``text`` unchanged."""
    n_matched = 0
    try:
        for parsed, expected in zip(parse_turns(text), turns):
            if (parsed.role, parsed.content) != expected:
                break
            n_matched += 1
    except ValueError:
        return n_matched
    return n_matched


def _write(role: str, content: str) -> str:
    return f"{TURN_START}{role}\n{content}{_TURN_FOOTER}"


def _unescape(content: str) -> str:
    return _UNESCAPE_PATTERN.sub("<", content)
