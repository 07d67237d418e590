"""Document quality scoring from text and site-level priors, using hierarchical empirical Bayes.

A classifier predicts the probability of each flaw for each document. These probabilities are summed
per path and per host across the corpus. Host rates are shrunk toward the global rate and path rates
toward their host's rate, with more shrinkage for smaller groups. The prior strengths are estimated
from the variance between hosts and between paths. The path's rate then serves as the prior, which
is updated with the document's own classifier score.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm import documents, evidence
from hashmark.llm.documents import DOCUMENT_KEYS, KEY_SCHEMA
from hashmark.llm.tasks import Rows, map_partition_rows
from hashmark.operators.joins import lookup
from hashmark.storage import materialize

# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_RANGE = (1.0, 1e12)
_MIN_RATE = 1e-9


@dataclass(frozen=True)
class QualityRules:
    """Configuration for classifier training and quality filtering.

    Attributes:
        flaws: Mapping from flaw name to the SQL condition on ``labels`` that identifies it.
        host: SQL expression for a document's site, such as ``try_parse_url(url, 'HOST')``.
        path: SQL expression for the document's section within the site.
        max_chance: Documents are rejected if the probability of any flaw exceeds this threshold.
        max_examples: Maximum number of labelled documents used to train the classifiers. Site
            rates are always computed from all documents.
    """

    flaws: Mapping[str, str] = field(
        default_factory=lambda: {"junk": "quality = 0", "toxic": "toxic = 1"}
    )
    host: str = "source"
    path: str = "lang"
    max_chance: float = 0.5
    max_examples: int = 10_000


def score_documents(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Predict flaw probabilities for every row, training on ``labels`` keyed by ``doc_id``.

    A null host or path is treated as a regular group. Null labels are ignored, and with no labels
    no flaws are flagged. Null or blank texts are rejected with null probabilities and excluded from
    site rates. A document is excluded from its own site's rate (leave-one-out), and duplicate rows
    each count toward that rate. Other input columns are dropped.

    Returns:
        The document key, ``keep``, ``quality`` (the probability of no flaws) and, for each flaw,
        the site's ``<flaw>_prior`` and the document's posterior ``<flaw>_chance``.
    """
    conditions = {name: F.expr(condition) for name, condition in rules.flaws.items()}
    classifiers = evidence.train_classifiers(
        docs, labels, conditions, rules.max_examples
    )

    def classify(rows: Rows) -> Rows:
        for *keys, text in rows:
            yield *keys, classifiers.log_odds(text) if text.strip() else None

    inputs = docs.select(
        *documents.key(),
        F.expr(rules.host).cast("string").alias("host"),
        F.expr(rules.path).cast("string").alias("path"),
        documents.text().cast("binary").alias("text"),
    )
    schema = f"{KEY_SCHEMA}, host string, path string, log_odds array<double>"
    scored = with_posteriors(
        materialize(map_partition_rows(inputs, classify, schema)), len(conditions)
    )
    return scored.select(
        *DOCUMENT_KEYS,
        F.coalesce(F.array_max("chance") <= rules.max_chance, F.lit(False)).alias(
            "keep"
        ),
        F.aggregate("chance", F.lit(1.0), lambda acc, prob: acc * (1 - prob)).alias(
            "quality"
        ),
        *(
            F.col(metric)[i].alias(f"{flaw}_{metric}")
            for i, flaw in enumerate(conditions)
            for metric in ("prior", "chance")
        ),
    )


def drop_rejected(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop every document that has at least one rejected row, preserving all columns."""
    rejected = (
        score_documents(docs, labels, rules)
        .filter(~F.col("keep"))
        .select(*DOCUMENT_KEYS)
        .distinct()
    )
    return documents.unpack_documents(
        documents.join_findings(docs, materialize(rejected), "left_anti")
    )


def with_posteriors(scored: DataFrame, num_flaws: int) -> DataFrame:
    """Add the arrays ``prior`` and ``chance`` to rows with ``host``, ``path`` and ``log_odds``."""
    flaw_indices = range(num_flaws)
    doc_probs = [_sigmoid(F.col("log_odds")[i]) for i in flaw_indices]

    def sum_columns(columns: list[Column]) -> Column:
        return F.array(*map(F.sum, columns))

    def unpack_array(column_name: str) -> list[Column]:
        return [F.col(column_name)[i] for i in flaw_indices]

    path_stats = materialize(
        scored.filter(F.col("log_odds").isNotNull())
        .groupBy("host", "path")
        .agg(
            F.count("*").cast("double").alias("path_size"),
            sum_columns(doc_probs).alias("path_sum"),
            sum_columns([prob**2 for prob in doc_probs]).alias("squares"),
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        F.count("*").alias("paths"),
        F.sum("path_size").alias("host_size"),
        F.sum(F.col("path_size") ** 2).alias("size_squares"),
        sum_columns(unpack_array("path_sum")).alias("host_sum"),
        sum_columns(
            [total**2 / F.col("path_size") for total in unpack_array("path_sum")]
        ).alias("path_squares"),
        sum_columns(unpack_array("squares")).alias("squares"),
    )
    host_stats = materialize(host_stats)

    priors, posteriors = [], []
    for i in flaw_indices:
        global_rate, *strengths = _estimate_hierarchical_priors(host_stats, i)
        prior = F.lit(global_rate)
        for level, strength in zip(("host", "path"), strengths):
            leave_one_out_sum = F.col(f"{level}_sum")[i] - doc_probs[i]
            prior = (leave_one_out_sum + strength * prior) / (
                F.col(f"{level}_size") - 1 + strength
            )
        priors.append(prior)
        posteriors.append(
            _sigmoid(F.col("log_odds")[i] + _logit(prior) - _logit(F.lit(global_rate)))
        )

    site_stats = lookup(
        path_stats.drop("squares"),
        host_stats.select("host", "host_size", "host_sum"),
        ["host"],
    )
    return lookup(scored, site_stats, ["host", "path"]).select(
        *scored.columns,
        F.array(*priors).alias("prior"),
        F.array(*posteriors).alias("chance"),
    )


def _estimate_hierarchical_priors(
    host_stats: DataFrame, flaw_index: int
) -> tuple[float, float, float]:
    """Estimate the global rate and the host-level and path-level prior strengths.

    Uses the method of moments for a nested ANOVA. A level's strength is the variance among
    documents divided by the variance among the true rates of its groups.
    """
    size = F.col("host_size")
    total = F.col("host_sum")[flaw_index]
    sums = host_stats.agg(
        F.sum(size).alias("size"),
        F.sum(total).alias("total"),
        F.count("*").alias("hosts"),
        F.sum("paths").alias("paths"),
        F.sum(F.col("squares")[flaw_index]).alias("by_document"),
        F.sum(F.col("path_squares")[flaw_index]).alias("by_path"),
        F.sum(total**2 / size).alias("by_host"),
        F.sum(size**2).alias("host_weight"),
        F.sum(F.col("size_squares") / size).alias("path_weight"),
    ).first()
    if not sums.size:
        return 0.0, *_PRIOR_STRENGTH_RANGE
    global_rate = sums.total / sums.size
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE

    def estimate_strength(
        group_ss: float,
        num_groups: int,
        parent_ss: float,
        num_parents: int,
        weight: float,
    ):
        within_variance = (sums.by_document - group_ss) / max(sums.size - num_groups, 1)
        excess_ss = group_ss - parent_ss - (num_groups - num_parents) * within_variance
        if num_groups in (num_parents, sums.size) or excess_ss <= _MIN_RATE:
            return max_strength
        return min(
            max(within_variance * (sums.size - weight) / excess_ss, min_strength),
            max_strength,
        )

    return (
        global_rate,
        estimate_strength(
            sums.by_host,
            sums.hosts,
            sums.total * global_rate,
            1,
            sums.host_weight / sums.size,
        ),
        estimate_strength(
            sums.by_path, sums.paths, sums.by_host, sums.hosts, sums.path_weight
        ),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(rate: Column) -> Column:
    return F.log((F.abs(rate) + _MIN_RATE) / (F.abs(1 - rate) + _MIN_RATE))
