"""Logistic regression document classifiers based on text statistics and learned word stems."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm import documents
from hashmark.llm.tasks import Rows, map_partition_rows
from hashmark.llm.words import tokenize_words
from hashmark.storage import materialize

# Maximum number of cues (the stems most predictive of a label) kept per classifier.
CUE_STEMS = 1024

# Prefix lengths, in bytes, used to generate stems, and the end-of-word marker.
_STEM_LENGTHS = range(4, 9)
_WORD_END = b"$"
_MIN_CUE_PRECISION = 0.7
_MIN_CUE_LOG_LIKELIHOOD = 6.0
_NEWTON_ITERATIONS = 30
_PLAIN_PUNCTUATION = ".,;:'\"()-?"
# Uppercase letters, digits, whitespace, common punctuation, and other symbols.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    _PLAIN_PUNCTUATION,
    set(string.punctuation) - set(_PLAIN_PUNCTUATION),
)
_CHARACTER_CLASS_MASKS = np.array(
    [[chr(n) in char_class for n in range(256)] for char_class in _CHARACTER_CLASSES],
    int,
)


def stems(word: bytes) -> list[bytes]:
    """Return a word and its prefixes, so that rare forms of the same root share statistics."""
    terminated_word = word + _WORD_END
    return [terminated_word, *(terminated_word[:length] for length in _STEM_LENGTHS)]


class Cues:
    """The set of stems that are predictive of one label."""

    def __init__(self, cue_stems: Iterable[bytes]):
        self._stems = frozenset(cue_stems)
        self._heads = {
            stem.removesuffix(_WORD_END)[: _STEM_LENGTHS[0]] for stem in self._stems
        }

    def hits(self, word_counts: Mapping[bytes, int]) -> int:
        """Count the occurrences of words that match at least one cue stem."""
        prefixes = self._heads
        prefix_slice = slice(_STEM_LENGTHS[0])
        candidates = [word for word in word_counts if word[prefix_slice] in prefixes]
        return sum(
            word_counts[word]
            for word in candidates
            if not self._stems.isdisjoint(stems(word))
        )


@dataclass(frozen=True)
class Classifiers:
    """Per-label cues and weights, with one row of weights over the ``extract_features`` output."""

    cues: Sequence[Cues]
    weights: np.ndarray

    def log_odds(self, text: bytes) -> list[float]:
        """Return the predicted log-odds of each label for a text."""
        return (self.weights @ extract_features(text, self.cues)).tolist()


def train_classifiers(
    docs: DataFrame,
    labels: DataFrame,
    label_exprs: Mapping[str, Column],
    max_examples: int,
) -> Classifiers:
    """Fit one classifier per label on at most ``max_examples`` labeled documents, sampled by hash.

    Texts are deduplicated, and conflicting labels resolve to positive. A label with no positive
    examples is never predicted.
    """
    label_columns = [f"flaw{index}" for index in range(len(label_exprs))]
    label_aggs = [F.max(name).alias(name) for name in label_columns]
    numeric_labels = labels.select(
        F.col("doc_id").cast("long"),
        *(
            expr.cast("double").alias(name)
            for name, expr in zip(label_columns, label_exprs.values())
        ),
    )
    doc_labels = (
        numeric_labels.dropna(how="all", subset=label_columns)
        .groupBy("doc_id")
        .agg(*label_aggs)
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labeled_docs = documents.select_encoded_texts(docs).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    # An ID can have several texts; keep one per ID so the sample size stays bounded.
    sampled_variants = labeled_docs.groupBy("doc_id").agg(
        F.min("variant").alias("variant"), *label_aggs
    )
    variant_labels = sampled_variants.groupBy("variant").agg(*label_aggs)
    examples = materialize(
        documents.select_encoded_texts(docs)
        .join(F.broadcast(variant_labels), "variant")
        .dropDuplicates(["variant"])
        .select("text", *label_columns)
    )

    cues = _learn_cues(examples, label_columns)

    def featurize_rows(rows: Rows) -> Rows:
        return (
            (extract_features(text, cues), label_values)
            for text, *label_values in rows
            if text.strip()
        )

    schema = "features array<double>, marks array<double>"
    training_data = map_partition_rows(examples, featurize_rows, schema).toArrow()
    n_features = len(extract_features(b"", cues))
    features = np.array(training_data["features"].to_pylist(), float).reshape(
        -1, n_features
    )
    targets = np.array(training_data["marks"].to_pylist(), float).reshape(
        -1, len(label_columns)
    )
    return Classifiers(
        cues,
        np.array([_fit_logistic_regression(features, target) for target in targets.T]),
    )


def extract_features(text: bytes, cues: Sequence[Cues]) -> list[float]:
    """Compute the feature vector of a whole text, starting with a constant 1 for the intercept.

    Ratios are smoothed because they are unreliable for short texts. The cue hit rate is included
    both with and without the first hit, since a single hit is often noise.
    """
    word_counts = Counter(tokenize_words(text))
    n_words = word_counts.total()
    smoothed_size = len(text) + 64
    char_ratios = (
        _CHARACTER_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / smoothed_size
    )
    features = [
        1.0,
        *char_ratios.tolist(),
        *np.sqrt(char_ratios).tolist(),
        math.log1p(n_words),
        math.log(smoothed_size / (n_words + 10)),
        (n_words - len(word_counts)) / (n_words + 10),
        max(word_counts.values(), default=0) / (n_words + 10),
        max(0, len(text) - len(zstandard.compress(text, -1))) / smoothed_size,
    ]
    for hits in (label_cues.hits(word_counts) for label_cues in cues):
        features += [
            math.sqrt(count / (n_words + 10)) for count in (hits, max(hits - 1, 0))
        ]
    return features


def _learn_cues(examples: DataFrame, label_columns: Sequence[str]) -> list[Cues]:
    """Select the stems that predict each label with high precision and statistical significance."""

    def extract_stems(rows: Rows) -> Rows:
        for text, *label_values in rows:
            yield list(
                {stem for word in set(tokenize_words(text)) for stem in stems(word)}
            ), *label_values

    schema = ", ".join(
        ["stems array<binary>", *(f"{label} double" for label in label_columns)]
    )
    occurrences = map_partition_rows(examples, extract_stems, schema).select(
        F.explode("stems").alias("stem"), *label_columns
    )
    stem_counts = occurrences.groupBy("stem").agg(
        *(
            F.struct(F.sum(c).alias("flawed"), F.count(c).alias("all")).alias(c)
            for c in label_columns
        )
    )

    def is_predictive(label: str) -> Column:
        n_positive = F.col(f"{label}.flawed")
        return (n_positive > 1) & (
            n_positive >= _MIN_CUE_PRECISION * F.col(f"{label}.all")
        )

    stem_counts = materialize(
        stem_counts.filter(
            F.array_contains(F.array(*map(is_predictive, label_columns)), True)
        )
    )
    cues = []
    for label, base_rate in zip(
        label_columns, examples.agg(*map(F.avg, label_columns)).first()
    ):
        score = _log_likelihood_ratio(
            F.col(f"{label}.flawed"), F.col(f"{label}.all"), base_rate or 0
        )
        significant_stems = stem_counts.filter(
            is_predictive(label) & (score >= _MIN_CUE_LOG_LIKELIHOOD)
        )
        ranked_stems = significant_stems.orderBy(score.desc(), "stem").select(
            "stem", f"{label}.flawed"
        )
        cues.append(
            Cues(
                _select_most_specific_stems(
                    {bytes(stem): n for stem, n in ranked_stems.take(CUE_STEMS)}
                )
            )
        )
    return cues


def _select_most_specific_stems(positive_counts: Mapping[bytes, float]) -> set[bytes]:
    """Keep the stems that occur in more positive examples than any longer stem extending them.

    A prefix with the same count is fully explained by the longer stem and would only add false
    positives.
    """
    prefix_pairs = (
        (stem, stem[:n])
        for stem in positive_counts
        for n in _STEM_LENGTHS
        if n < len(stem)
    )
    return set(positive_counts) - {
        prefix
        for stem, prefix in prefix_pairs
        if positive_counts.get(prefix) == positive_counts[stem]
    }


def _log_likelihood_ratio(hits: Column, trials: Column, base_rate: float) -> Column:
    """Compute the binomial log-likelihood ratio of the observed hit rate against the base rate."""
    outcomes = ((hits, base_rate), (trials - hits, 1 - base_rate))
    return sum(
        F.zeroifnull(n * F.log(F.try_divide(n, trials * rate))) for n, rate in outcomes
    )


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights with a unit L2 penalty on the standardized features."""
    features = features[~np.isnan(targets)]
    targets = targets[~np.isnan(targets)]
    weights = np.zeros(features.shape[1])
    if not targets.any():
        weights[0] = -20.0
        return weights
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    mean[0], scale[0] = 0.0, 1.0
    standardized = (features - mean) / scale
    for _ in range(_NEWTON_ITERATIONS):
        probs = (1 + np.tanh(standardized @ weights / 2)) / 2
        hessian = (standardized.T * (probs * (1 - probs))) @ standardized + np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, standardized.T @ (probs - targets) + weights
        )
    weights /= scale
    weights[0] -= weights @ mean
    return weights
