"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

from hashmark.llm import jobs
from hashmark.llm.secret_scan import ALLOWLIST_PATTERNS, CHARACTER_CLASSES, find_secrets
from tests.compare import collect_dicts, final_plan
from tests.llm.corpora import (
    corpus,
    preserves_extra_columns,
    sort_null_safe,
    random_text,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}
RANDOM_KEY = "q7Zp2XvK9mBw4TnR8sLc3HyD"


def find_pattern_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]


def find_entropy_spans(text):
    """Yield high-entropy spans, recomputing the entropy of each window from scratch."""
    allowlist = re.compile(
        "|".join(ALLOWLIST_PATTERNS).replace(r"\p{XDigit}", "[0-9a-fA-F]")
    )
    for char_class in CHARACTER_CLASSES:
        for match in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text
        ):
            high_entropy_starts = [
                start
                for start in range(match.start(), match.end() - char_class.window + 1)
                if entropy(text[start : start + char_class.window])
                >= char_class.min_bits
            ]
            if high_entropy_starts and not allowlist.search(match[0]):
                yield char_class.kind, high_entropy_starts[0], high_entropy_starts[
                    -1
                ] + char_class.window


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def sort_by_start(spans):
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, *texts, **options):
    rows = collect_dicts(
        find_secrets(corpus(spark, enumerate(texts)), **options).orderBy("doc_id")
    )
    return [[tuple(span.values()) for span in row["secrets"]] for row in rows]


def test_secret_report_matches_reference_without_python_udfs_or_shuffle(
    spark, medium_data, medium_texts
):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in sort_by_start(spans))

    expected = []
    for doc_id, text in sorted(medium_texts.items()):
        pattern_spans = find_pattern_spans(text)
        counts = (
            sum(span[0] == kind for span in pattern_spans) for kind in SECRET_PATTERNS
        )
        digest = hashlib.sha256(format_spans(pattern_spans).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                format_spans([*pattern_spans, *find_entropy_spans(text)]),
            )
        )
    report = jobs.secret_report(spark, medium_data)
    assert sorted(report.collect()) == expected
    assert not re.search("Python|Arrow|Exchange", final_plan(report))


def test_spans_match_reference_on_fuzzed_text(spark):
    rng = random.Random(1)
    literals = [
        "token",
        "API_key",
        "PassWd",
        "ſecret",
        "AKIA",
        " ",
        "=",
        ": '",
        *'"😀é\n',
    ]
    alphabets = [
        "0123456789abcdef",
        "ab1",
        *(char_class.alphabet for char_class in CHARACTER_CLASSES),
    ]

    def make_fragment():
        noise = "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(45)))
        return rng.choice([noise, *rng.choices(literals, k=2), "secret="])

    texts = ["".join(make_fragment() for _ in range(25)) for _ in range(200)]
    texts += ["token=secret: abcdefghijklmnop", "AKIA" + "Z" * 13, "AKIA" + "Z" * 14]
    assert collect_secret_spans(spark, *texts) == [
        sort_by_start([*find_pattern_spans(t), *find_entropy_spans(t)]) for t in texts
    ]


def test_sliding_window_detects_key_in_low_entropy_string(spark):
    [[(kind, start, end)]] = collect_secret_spans(
        spark, "x" * 300 + RANDOM_KEY + "x" * 300
    )
    assert kind == "entropy_base64" and 290 < start <= 300 and 324 <= end < 334


def test_allowlist_suppresses_entropy_matches_but_not_pattern_matches(spark):
    non_secrets = [
        "8f14e45f-ceea-467f-a0e6-b9c3d2715b08",
        "QuickBrownFoxJumpsOverLazyDogs",
    ]
    non_secrets += [string.ascii_letters, f"sha256-{RANDOM_KEY}"]
    assert collect_secret_spans(spark, *non_secrets) == [[]] * 4
    text = f"token={RANDOM_KEY}"
    assert collect_secret_spans(spark, text) == [
        [("assign", 0, 30), ("entropy_base64", 6, 30)]
    ]
    assert collect_secret_spans(spark, text, allowed=[RANDOM_KEY]) == [
        [("assign", 0, 30)]
    ]


def test_handles_edge_case_rows(spark):
    many_secrets = "😀 ffffffffffffffff " * 30_000
    long_secret = RANDOM_KEY * 4000
    expected = [
        (1, None, 0),
        (None, "", 0),
        (2, long_secret, 1),
        (2, long_secret, 1),
        (2, many_secrets, 30_000),
    ]
    expected += [(3, random_text(1, 100_000), 0)]
    actual = collect_dicts(find_secrets(corpus(spark, [row[:2] for row in expected])))
    assert sort_null_safe(
        (r["doc_id"], r["text"], len(r["secrets"])) for r in actual
    ) == sort_null_safe(expected)
    [spans] = (row["secrets"] for row in actual if row["text"] == many_secrets)
    assert [tuple(span.values()) for span in spans] == find_pattern_spans(many_secrets)
    assert preserves_extra_columns(actual)
    assert find_secrets(corpus(spark, [])).isEmpty()
