"""Helpers for building small test corpora. All texts are synthetic."""

import random

from tests.builders import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "variant row spans hash node bucket start stop content first count item size group kept lane"
    " host path order one affected removed"
).split()


def random_text(seed, num_words, words_per_line=None):
    """Generate random text with no long repeats, in lines of ``words_per_line`` words if given."""
    rng = random.Random(seed)
    letters = "aeiouklmnrstéß"
    words = [
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    ]
    step = words_per_line or max(num_words, 1)
    return "\n".join(
        " ".join(words[i : i + step]) + "." for i in range(0, num_words, step)
    )


def corpus(spark, rows):
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to test name conflicts."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def preserves_extra_columns(rows):
    """Return whether the extra columns added by ``corpus`` are unchanged in every row."""
    return all(
        row[name] == name for row in rows for name in [*CONFLICTING_COLUMNS, "a.b"]
    )


def to_sorted_tuples(rows, *columns):
    """Select ``columns`` from dict rows and return them as tuples in null-safe sort order."""
    return sort_null_safe(tuple(row[name] for name in columns) for row in rows)


def sort_null_safe(rows):
    """Sort tuples by ``repr``, so that they can contain nulls."""
    return sorted(rows, key=repr)


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
