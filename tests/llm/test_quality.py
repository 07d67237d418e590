"""Tests for quality classifier accuracy on held-out labels and per-site priors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from hashmark.llm import evidence, jobs
from hashmark.llm.inputs import read_table
from hashmark.llm.quality import (
    QualityRules,
    drop_rejected,
    score_documents,
    with_posteriors,
)
from tests.builders import make_df
from tests.compare import collect_dicts, collect_by_key
from tests.llm.corpora import (
    corpus,
    preserves_extra_columns,
    sort_null_safe,
    random_text,
    to_sorted_tuples,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
SCORED_SCHEMA = "name string, host string, path string, log_odds array<double>"


def test_predictions_match_held_out_labels(spark, large_data):
    docs, labels = (
        read_table(spark, large_data, name) for name in ("documents", "labels")
    )
    # Split by text hash so duplicate documents cannot leak between the train and test sets.
    labelled = labels.join(docs, "doc_id").withColumn(
        "held_out", F.hash("text") % 2 == 0
    )
    scored = score_documents(
        docs, labelled.where("NOT held_out"), QualityRules(max_examples=1500)
    )
    held_out = (
        scored.drop("quality").join(labelled.where("held_out"), "doc_id").toPandas()
    )
    assert ((held_out.junk_chance > 0.5) == (held_out.quality == 0)).mean() > 0.99
    # Junk documents inherit the toxic label of their source text, even if the toxic words are gone.
    readable = held_out[held_out.quality == 1]
    assert ((readable.toxic_chance > 0.5) == (readable.toxic == 1)).mean() > 0.99
    is_clean = (held_out.quality == 1) & (held_out.toxic == 0)
    assert (
        held_out.keep[is_clean].mean() > 0.99 and held_out.keep[~is_clean].mean() < 0.05
    )


def test_keeps_clean_documents_with_small_training_set(spark, small_data):
    predictions = jobs.quality_verdicts(spark, small_data).select("doc_id", "keep")
    labelled = predictions.join(
        read_table(spark, small_data, "labels"), "doc_id"
    ).toPandas()
    assert (
        labelled.keep == ((labelled.quality == 1) & (labelled.toxic == 0))
    ).mean() > 0.95


def test_matches_unseen_word_forms_by_stem(spark):
    # The toxic words are synthetic, and each word form appears in only one document.
    def make_text(n):
        return random_text(n, 80) + "".join(
            f" grüblix{n}x{form}" for form in range(3) if n % 5 == 0
        )

    docs = corpus(spark, [(n, make_text(n)) for n in range(200)])
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, 1, int(n % 5 == 0)) for n in range(100)]
    )
    model = evidence.train_classifiers(
        docs, labels, {"toxic": F.col("toxic") == 1}, max_examples=100
    )
    assert model.cues[0].hits({"grüblixen".encode(): 2, b"grab": 1, b"gr": 1}) == 2
    flagged = [
        n for n in range(100, 200) if model.log_odds(make_text(n).encode())[0] > 0
    ]
    assert flagged == list(range(100, 200, 5))


def test_site_priors_resolve_borderline_scores_and_shrink_for_sparse_sites(spark):
    rng = random.Random(1)
    rates = {
        (f"h{n}", f"p{m}"): 0.1 + 0.02 * n + 0.05 * m
        for n in range(20)
        for m in range(3)
    }
    rates |= {("spam", "ads"): 0.95, ("spam", "news"): 0.6, ("sound", "news"): 0.02}
    rows = [
        (None, *site, [8.0 if rng.random() < rate else -8.0])
        for site, rate in rates.items()
        for _ in range(200)
    ]
    rows += [(None, "sparse", "ads", [8.0])] * 2 + [("clear", "spam", "ads", [-9.0])]
    sites = [
        "spam/ads",
        "spam/news",
        "spam/new",
        "sound/news",
        "sparse/ads",
        "unknown/ads",
    ]
    rows += [(site, *site.split("/"), [-0.5]) for site in sites]
    actual = collect_by_key(
        with_posteriors(make_df(spark, SCORED_SCHEMA, rows), 1).dropna(), "name"
    )
    prior = {name: row["prior"][0] for name, row in actual.items()}
    posterior = {name: row["chance"][0] for name, row in actual.items()}

    global_rate = sum(1 / (1 + math.exp(-row[3][0])) for row in rows) / len(rows)
    assert prior["unknown/ads"] == pytest.approx(global_rate)
    assert global_rate < prior["sparse/ads"] < global_rate + 0.2 < prior["spam/news"]
    assert prior["spam/news"] < prior["spam/new"] < prior["spam/ads"]
    assert posterior["unknown/ads"] == pytest.approx(1 / (1 + math.exp(0.5)))
    assert posterior["sound/news"] < 0.2 and posterior["spam/ads"] > 0.8
    assert posterior["clear"] < 0.1


def test_handles_edge_case_rows(spark):
    # Synthetic texts, deliberately corrupted.
    junk = [(n, random_text(n, 60).upper().replace(" ", "$$$ ")) for n in range(30)]
    clean = [(n, random_text(n, 3 * n)) for n in range(30, 90)]
    labels = [(n, int(n >= 30), None) for n in range(90)]
    labels += [(0, 1, None), (None, 0, 0), (777, 0, 1)]
    clean += [
        (None, random_text(1, 80)),
        *[(100, random_text(2, 80))] * 2,
        (101, random_text(3, 50_000)),
    ]
    rejected = [*junk, (100, junk[1][1]), (None, junk[2][1]), (102, None), (103, " \n")]
    rules = QualityRules(host="nullif(doc_id % 3, 0)", path="NULL")
    docs = corpus(spark, [*clean, *rejected])

    retained = collect_dicts(
        drop_rejected(docs, make_df(spark, LABELS_SCHEMA, labels), rules)
    )
    assert to_sorted_tuples(retained, "doc_id", "text") == sort_null_safe(
        clean
    ) and preserves_extra_columns(retained)
    assert (
        drop_rejected(docs, make_df(spark, LABELS_SCHEMA, []), rules).count()
        == docs.count() - 2
    )
    assert score_documents(
        corpus(spark, []), make_df(spark, LABELS_SCHEMA, labels), rules
    ).isEmpty()
