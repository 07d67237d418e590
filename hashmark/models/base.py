"""Base model classes: MLlib training, scoring with column expressions, and persistence."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.functions.numbers import clamp
from hashmark.sources.datasets import Dataset
from hashmark.storage import materialize

log = logging.getLogger(__name__)

INTERCEPT = "intercept"

# Log odds are clamped to this magnitude to keep probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 12.0


@dataclass(frozen=True)
class LinearModel(ABC):
    """Base class for linear models. Without training data, a model has no weights and predicts 0."""

    weights: Mapping[str, float]

    label: ClassVar[str]
    prediction: ClassVar[str]
    family: ClassVar[str] = "gaussian"
    # L2 regularization strength, in units of training examples. Features have roughly unit scale.
    ridge: ClassVar[float] = 1.0

    @staticmethod
    @abstractmethod
    def features() -> dict[str, Column]:
        """Return feature expressions keyed by name. Features must never be null."""

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit the model on rows containing the label and the features' input columns."""
        return cls(cls._fit_weights(examples))

    def predict(self) -> Column:
        """Return the prediction as a column expression."""
        features = {INTERCEPT: F.lit(1.0), **self.features()}
        terms = (
            features[name].cast("double") * w
            for name, w in sorted(self.weights.items())
        )
        return sum(terms, F.lit(0.0))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the prediction column. The label column is not required."""
        return df.withColumn(self.prediction, self.predict())

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model weights to ``model_dir`` so that ``load`` can restore them."""
        names = F.lit(list(self.weights)).cast("array<string>")
        terms = F.map_from_arrays(
            names, F.lit(list(self.weights.values())).cast("array<double>")
        )
        df = spark.range(1, numPartitions=1).select(
            F.explode(terms).alias("term", "weight")
        )
        Dataset(spark, f"{model_dir}/weights.parquet").write(df)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written by ``save``."""
        return cls(
            dict(Dataset(spark, f"{model_dir}/weights.parquet").read().collect())
        )

    @classmethod
    def _fit_weights(cls, examples: DataFrame) -> dict[str, float]:
        """Fit the coefficients, aggregating identical feature vectors into weighted rows for speed."""
        features = {
            name: value.cast("double") for name, value in cls.features().items()
        }
        weighted_examples = materialize(
            examples.groupBy(
                *(value.alias(name) for name, value in features.items())
            ).agg(F.avg(cls.label).alias("_label"), F.count("*").alias("_weight"))
        )
        num_examples, label_mean, *has_variance = weighted_examples.agg(
            F.sum("_weight"),
            F.sum(F.col("_label") * F.col("_weight")) / F.sum("_weight"),
            *(F.min(name) < F.max(name) for name in features),
        ).first()
        if num_examples is None or (cls.family == "binomial" and label_mean in (0, 1)):
            log.warning(
                "%s has nothing to learn from and predicts a constant", cls.__name__
            )
            return {}

        feature_names = [name for name, varies in zip(features, has_variance) if varies]
        regression = GeneralizedLinearRegression(
            family=cls.family,
            labelCol="_label",
            weightCol="_weight",
            regParam=cls.ridge / num_examples,
            tol=1e-4,
        )
        assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
        model = regression.fit(assembler.transform(weighted_examples))
        return {
            INTERCEPT: model.intercept,
            **dict(zip(feature_names, map(float, model.coefficients))),
        }


class ChanceModel(LinearModel):
    """Logistic regression on a 0/1 label. Predicts 0.5 unless trained on both classes."""

    family = "binomial"

    def log_odds(self) -> Column:
        """Return the log odds, the weighted sum of the features."""
        return super().predict()

    def predict(self) -> Column:
        return sigmoid(self.log_odds())


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability strictly between 0 and 1."""
    return 1 / (1 + F.exp(-clamp(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def split_latest_season(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set (earlier seasons) and a holdout set (latest season)."""
    examples = materialize(examples)
    latest_year = F.lit(examples.agg(F.max("year")).first()[0])
    return examples.filter(F.col("year") < latest_year), examples.filter(
        F.col("year") == latest_year
    )
