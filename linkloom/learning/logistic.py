"""Logistic regression trained with MLlib, saved as a table and applied as a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from linkloom.functions.numeric import or_zero
from linkloom.runtime.workspace import (
    checkpoint,
    store_with_metrics,
    create_local_table,
)

REGULARIZATION = 1e-3
MAX_ITERATIONS = 30
_INTERCEPT = "(intercept)"
_SCHEMA = "feature STRING, weight DOUBLE"


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label: Column
    ) -> LogisticModel:
        """Fit a model to the boolean ``label``. If either class is missing, fit only the intercept."""
        counts, n_positive, n_negative = _aggregate_examples(examples, features, label)
        if not (n_positive and n_negative):
            return cls(
                math.log((n_positive + 1) / (n_negative + 1)),
                dict.fromkeys(features, 0.0),
            )
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(counts)
        model = LogisticRegression(
            regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, weightCol="count"
        ).fit(vectors)
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load a model from a Parquet table with one row per feature."""
        weights = dict(spark.read.schema(_SCHEMA).parquet(path).collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table."""
        rows = [(_INTERCEPT, self.intercept), *self.weights.items()]
        create_local_table(spark, rows, _SCHEMA).coalesce(1).write.parquet(path)

    def weighted_sum(self, features: Sequence[str]) -> Column:
        """Return the contribution of ``features`` to the log odds."""
        return sum((col(name) * self.weights[name] for name in features), lit(0.0))

    def probability(self) -> Column:
        """Return the predicted probability of the positive class, using all feature columns."""
        return 1 / (1 + exp(-self.intercept - self.weighted_sum(sorted(self.weights))))


def compute_roc_auc(
    predictions: DataFrame, score_col: str, label: Column
) -> float | None:
    """Return the area under the ROC curve, or None if either class is missing.

    This is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half.
    """
    counts, n_positive, n_negative = _aggregate_examples(
        predictions, [score_col], label
    )
    if not (n_positive and n_negative):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, weightCol="count", numBins=0
    )
    return evaluator.evaluate(counts)


def _aggregate_examples(
    df: DataFrame, columns: Sequence[str], label: Column
) -> tuple[DataFrame, int, int]:
    """Return the distinct examples with their ``count``, plus the positive and negative totals."""
    positive_count = F.sum(col("label") * col("count"))
    counts, metrics = store_with_metrics(
        checkpoint,
        df.groupBy(*columns, label.cast("int").alias("label")).count(),
        n_yes=or_zero(positive_count),
        n_no=or_zero(F.sum("count") - positive_count),
    )
    return counts, metrics["n_yes"], metrics["n_no"]
