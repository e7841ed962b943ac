"""Logistic regression over numeric columns, shared by the jobs that predict a probability."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from trailhouse.operators import kernels
from trailhouse.session import cached
from trailhouse.sources.files import Location

logger = logging.getLogger(__name__)

REGULARIZATION = 0.003
MAX_ITERATIONS = 12
TOLERANCE = 1e-3


class Classifier:
    """Logistic regression fitted by iteratively reweighted least squares (IRLS), which needs few passes over the data."""

    def __init__(self, model: PipelineModel) -> None:
        self._model = model

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label_col: str,
        prior: Mapping[str, float] | None = None,
    ) -> Classifier:
        """Fit a model that predicts the probability of a boolean label.

        One synthetic all-zero example is added per class, so fitting succeeds on single-class or empty
        training data. ``prior`` overrides feature values of the positive example, which sets the
        direction of the coefficients in those cases.
        """
        columns = [col(name).cast("double") for name in (label_col, *features)]
        prior_features = (col("id") * (prior or {}).get(name, 0.0) for name in features)
        synthetic_df = examples.sparkSession.range(2, numPartitions=1).select(
            "id", *prior_features
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
        regression = GeneralizedLinearRegression(
            family="binomial",
            labelCol=label_col,
            featuresCol="_features",
            predictionCol="_score",
            regParam=REGULARIZATION,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        train_df = assembler.transform(
            examples.select(*columns).union(synthetic_df)
        ).select(label_col, "_features")
        with cached(train_df):
            return cls(PipelineModel([assembler, regression.fit(train_df)]))

    @classmethod
    def of_weights(cls, features: Sequence[str], weights: np.ndarray) -> Classifier:
        """Build a classifier from the weights returned by ``fit_weights``."""
        *coefficients, intercept = weights.tolist()
        terms = " + ".join(
            f"{coef!r}D * {name}"
            for name, coef in zip(features, coefficients, strict=True)
        )
        statement = f"SELECT *, 1 / (1 + exp(-({terms} + {intercept!r}D))) AS _score FROM __THIS__"
        return cls(PipelineModel([SQLTransformer(statement=statement)]))

    @classmethod
    def load(cls, path: str) -> Classifier:
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def weights(self) -> np.ndarray:
        """Return the weights learned by ``fit``, with the intercept last."""
        regression = self._model.stages[-1]
        return np.append(regression.coefficients.toArray(), regression.intercept)

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self._model.save(path)

    def score(self, df: DataFrame, score_col: str) -> DataFrame:
        """Add the predicted probability as ``score_col``. ``df`` must contain the feature columns."""
        return (
            self._model.transform(df)
            .withColumnRenamed("_score", score_col)
            .drop("_features")
        )


def fit_weights(
    compute_stats: Callable[[np.ndarray | None], DataFrame],
    features: Sequence[str],
    prior: Mapping[str, float],
) -> np.ndarray:
    """Fit the same weights as ``Classifier.fit`` (intercept last) on data too large to materialize as rows.

    ``compute_stats`` takes the current weights and returns ``kernels.compute_irls_statistics`` for each chunk of
    the training data, as a ``total`` per matrix ``cell``.
    """
    n_features, weights = len(features), None
    synthetic_features = [np.array([0.0, prior.get(name, 0.0)]) for name in features]
    for _ in range(MAX_ITERATIONS + 1):
        stats = kernels.compute_irls_statistics(
            synthetic_features, np.array([False, True]), weights
        )
        for cell, total in (
            compute_stats(weights).groupBy("cell").agg(F.sum("total")).collect()
        ):
            stats.flat[cell] += total
        means = stats[-1] / stats[-1, -1]
        covariance = stats / stats[-1, -1] - np.outer(means, means)
        variance = covariance.diagonal()
        # The first iteration regularizes on the standardized scale; later iterations use the original scale.
        scale = (
            variance[:n_features] / np.sqrt(variance[n_features])
            if weights is None
            else np.ones(n_features)
        )
        regularized_cov = covariance[:n_features, :n_features] + np.diag(
            REGULARIZATION * scale
        )
        coefficients = np.linalg.lstsq(
            regularized_cov, covariance[:n_features, n_features], rcond=None
        )[0] * (variance[:n_features] > 0)
        previous_weights = weights
        weights = np.append(
            coefficients, means[n_features] - coefficients @ means[:n_features]
        )
        if (
            previous_weights is not None
            and np.abs(weights - previous_weights).max() < TOLERANCE
        ):
            break
    return weights


def evaluate_scores(
    scored_df: DataFrame, label_col: str, score_col: str, count: str | None = None
) -> dict[str, Any]:
    """Return the example count, positive rate, mean score and ROC AUC (None unless both classes are present).

    ``count`` names a weight column holding the number of examples each row represents.
    """
    weighted_df = scored_df.select(
        col(label_col).cast("double"),
        score_col,
        (col(count) if count else lit(1)).alias("_count"),
    )
    example_count = F.sum("_count")
    metrics = weighted_df.agg(
        coalesce(example_count, lit(0)).alias("rows"),
        (F.sum(col(label_col) * col("_count")) / example_count).alias("positive_share"),
        (F.sum(col(score_col) * col("_count")) / example_count).alias("mean_score"),
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, weightCol="_count"
    )
    has_both_classes = metrics["rows"] and 0 < metrics["positive_share"] < 1
    return {
        **metrics.asDict(),
        "auc": evaluator.evaluate(weighted_df) if has_both_classes else None,
    }


def report_metrics(spark: SparkSession, folder: str, metrics: dict[str, Any]) -> None:
    """Log a model's holdout figures, and keep them as ``quality.json`` beside its other output."""
    logger.info("Holdout quality in %s: %s", folder, metrics)
    Location(spark, f"{folder}/quality.json").write_json(metrics)
