"""Secret detection in text, using only built-in Spark functions and no shuffle.

Regex rules detect secrets with a known format. Other long strings from a single character class are
scored by Shannon entropy over a sliding window, updated incrementally as one character enters and
another leaves. An allowlist suppresses false positives.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.arrays import let, cumulative_sums
from hashmark.llm import documents


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags leftmost non-overlapping matches whose ``group`` meets ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet, its sliding ``window`` size and per-character entropy threshold ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.75
    ),
)
# Candidates containing a match for any of these patterns are not reported.
ALLOWLIST_PATTERNS = (
    # Plain words, and identifiers or paths made of words.
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-])++$",
    r"^[A-Z/_-]+$",
    r"^[A-Z]?[a-z/_-]+$",
    # UUIDs and subresource integrity hashes.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i:example|placeholder|changeme|abcdefgh|01234567)",
)

_MATCHES_SCHEMA = "array<struct<start:int,value:string>>"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Add a ``secrets`` column of spans with ``kind``, ``start`` and an exclusive ``end``.

    Positions are zero-based code point offsets. Spans are sorted by start, then by kind in the
    order given, and spans of different kinds may overlap. An entropy span covers the first through
    last high-entropy window of its string. The allowlist applies to entropy spans only, not rules.

    Rows are scanned independently, regardless of id. Null and empty texts produce no spans.
    """
    text = documents.text()
    findings = [_find_rule_spans(text, rule) for rule in rules]
    findings += [
        _find_entropy_spans(text, char_class, allowed) for char_class in char_classes
    ]
    kinds = F.lit([detector.kind for detector in (*rules, *char_classes)])

    def to_sort_keys(spans: Column, kind_index: Column) -> Column:
        return F.transform(
            spans, lambda span: F.array(span["start"], kind_index, span["end"])
        )

    def label_span(span: Column) -> Column:
        return F.struct(
            kinds[span[1]].alias("kind"), span[0].alias("start"), span[2].alias("end")
        )

    sorted_spans = F.sort_array(
        F.flatten(F.transform(F.array(*findings), to_sort_keys))
    )
    return docs.withColumn("secrets", F.transform(sorted_spans, label_span))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``start`` and ``value``, deriving offsets from match and gap lengths."""

    def build_match(end: Column, value: Column) -> Column:
        return F.struct((end - F.length(value)).alias("start"), value.alias("value"))

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = cumulative_sums(
            F.zip_with(gaps, values, lambda a, b: F.length(a) + F.length(b))
        )
        matches = F.zip_with(ends, values, build_match)
        return F.when(F.size(values) > 0, matches).otherwise(
            F.array().cast(_MATCHES_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _span_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _find_rule_spans(text: Column, rule: SecretRule) -> Column:
    def meets_min_length(match: Column) -> Column:
        value = match["value"]
        captured = (
            F.regexp_extract(value, rule.pattern, rule.group) if rule.group else value
        )
        return F.length(captured) >= rule.min_length

    matches = F.filter(_find_matches(text, rule.pattern), meets_min_length)
    return F.transform(
        matches, lambda m: _span_struct(m["start"], m["start"] + F.length(m["value"]))
    )


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, allowed: Sequence[str]
) -> Column:
    def to_entropy_span(match: Column) -> Column:
        return let(
            _find_high_entropy_windows(match["value"], char_class),
            lambda ends: _span_struct(
                match["start"] + ends["first"] - char_class.window,
                match["start"] + ends["last"],
            ),
        )

    char_pattern = f"[{re.escape(char_class.alphabet)}]"
    candidates = _find_matches(
        text, f"(?<!{char_pattern}){char_pattern}{{{char_class.window},}}"
    )
    if allowed:
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike("|".join(allowed))
        )
    return F.filter(
        F.transform(candidates, to_entropy_span), lambda span: span["start"].isNotNull()
    )


def _find_high_entropy_windows(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the end offsets of the ``first`` and ``last`` high-entropy windows (null if none).

    A window of w characters with character counts c has entropy log2(w) - sum(c * log2(c)) / w.
    """
    max_weight = (
        math.log2(char_class.window) - char_class.min_bits
    ) * char_class.window + 1e-9

    def compute_weight(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        count = state["counts"][symbol]
        counts = F.transform(
            state["counts"],
            lambda n, index: F.when(index == symbol, n + delta).otherwise(n),
        )
        total_weight = (
            state["weight"] + compute_weight(count + delta) - compute_weight(count)
        )
        return _entropy_state_struct(
            counts, total_weight, state["first"], state["last"]
        )

    def scan_windows(symbols: Column) -> Column:
        def advance_window(state: Column, end: Column) -> Column:
            def evaluate_window(current: Column) -> Column:
                match_end = F.when(current["weight"] <= max_weight, end)
                first = F.coalesce(current["first"], match_end)
                last = F.coalesce(match_end, current["last"])
                updated = _entropy_state_struct(
                    current["counts"], current["weight"], first, last
                )
                next_state = update_count(updated, symbols[end - char_class.window], -1)
                return F.when(end >= char_class.window, next_state).otherwise(current)

            return let(update_count(state, symbols[end - 1], 1), evaluate_window)

        null_int = F.lit(None).cast("int")
        initial = _entropy_state_struct(
            F.array_repeat(F.lit(0), len(char_class.alphabet)),
            F.lit(0.0),
            null_int,
            null_int,
        )
        return F.aggregate(
            F.sequence(F.lit(1), F.size(symbols)), initial, advance_window
        )

    symbols = F.transform(
        F.split(candidate, ""), lambda c: F.instr(F.lit(char_class.alphabet), c) - 1
    )
    return let(symbols, scan_windows)


def _entropy_state_struct(
    counts: Column, weight: Column, first: Column, last: Column
) -> Column:
    return F.struct(
        counts.alias("counts"),
        weight.alias("weight"),
        first.alias("first"),
        last.alias("last"),
    )
