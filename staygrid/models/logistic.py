"""Class-balanced elastic-net logistic regression using Spark ML, with a convergence check.

Spark ML centres and scales features during optimisation, so their units do not matter, and applies
the penalty to coefficients on the original scale. However, it returns the last iterate whether it
converged or the line search failed. An extra pass therefore computes the gradient and rejects the
fit if updating any single coefficient could still noticeably improve the objective.
"""

import sys
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p

from staygrid.models.fitted import Classifier, ConstantModel, LogisticModel
from staygrid.models.training import TrainingSet

# A fit has converged if no single coefficient can lower the objective by more than this fraction.
GAIN_TOLERANCE = 1e-4

# Losses below this are negligible. Needed because separable data has no finite optimum.
NEGLIGIBLE_LOSS = 1e-3

# Mask features that provably cannot change the log odds by this much per standard deviation.
_NEGLIGIBLE_EFFECT = 1e-4


class NotConvergedError(ArithmeticError):
    """Raised when the optimiser stops before converging."""


class _FeatureMoments(NamedTuple):
    """The weighted mean and standard deviation of each feature."""

    mean: np.ndarray
    std: np.ndarray


@dataclass(frozen=True)
class LogisticSpec:
    """Minimises c * weighted log loss + l1_ratio * |b| + (1 - l1_ratio) / 2 * b ** 2.

    The intercept is not penalised. Optimisation stops when the objective changes by less than
    `tolerance`, or after `max_iterations`. An unconverged fit raises `NotConvergedError`.
    """

    c: float = 1.0
    l1_ratio: float = 0.0
    max_iterations: int = 1000
    tolerance: float = 1e-6

    def fit(self, training: TrainingSet, holdout_fold: int | None = None) -> Classifier:
        """Fit on stays outside `holdout_fold`, or return a constant model if a class is missing."""
        class_counts = training.class_sizes(holdout_fold)
        if not class_counts.all():
            return ConstantModel.of(class_counts)
        partitioned = training.laid_out(training.count_partitions())
        weighted_df = partitioned.weighted(
            class_counts.mean() / class_counts, holdout_fold
        )
        # Spark ML averages the loss, so the whole objective is divided by c * n.
        reg_param = 1 / (self.c * int(class_counts.sum()))
        l1 = self.l1_ratio * reg_param
        l2 = (1 - self.l1_ratio) * reg_param

        # Mask near-constant features: once standardised, their penalty would stall the optimiser.
        moments = compute_feature_moments(weighted_df)
        is_active = moments.std * (moments.std / 2 - l1) > _NEGLIGIBLE_EFFECT * l2
        mask = ElementwiseProduct(
            scalingVec=is_active * 1.0, inputCol="features", outputCol="masked"
        )
        estimator = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=reg_param,
            elasticNetParam=self.l1_ratio,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        masked_df = mask.transform(weighted_df).withColumn("features", col("masked"))
        spark_model = estimator.fit(masked_df)
        n_iterations = spark_model.summary.totalIterations
        model = LogisticModel(spark_model)

        gain = _estimate_remaining_gain(model, weighted_df, moments, l1, l2)
        if not gain <= GAIN_TOLERANCE:
            raise NotConvergedError(
                f"{self} stopped after {n_iterations} iterations, where one coefficient could "
                f"still lower the objective by {gain:.2%}"
            )
        return model


def compute_feature_moments(df: DataFrame) -> _FeatureMoments:
    summary = Summarizer.metrics(*_FeatureMoments._fields).summary(
        col("features"), col("weight")
    )
    return _FeatureMoments(*(vector.toArray() for vector in df.agg(summary).first()[0]))


def _estimate_remaining_gain(
    model: LogisticModel, df: DataFrame, moments: _FeatureMoments, l1: float, l2: float
) -> float:
    """Estimate the relative objective decrease from the best single-coordinate Newton step.

    The squared gradient divided by the curvature is invariant to feature scale.
    """
    loss, intercept_grad, coef_grad = _compute_loss_and_gradient(model, df)
    coefficients = model.coefficients
    # Adjust the intercept with each step, which is equivalent to centring the feature.
    smooth_grad = coef_grad - moments.mean * intercept_grad + l2 * coefficients
    subgradient = np.where(
        coefficients == 0,
        np.maximum(abs(smooth_grad) - l1, 0),
        smooth_grad + l1 * np.sign(coefficients),
    )
    # Each sample's p * (1 - p) is bounded above by both 0.25 and its loss.
    curvature = np.clip(loss, NEGLIGIBLE_LOSS, 0.25)
    has_variance = moments.std > 0
    gains = subgradient[has_variance] ** 2 / (
        curvature * moments.std[has_variance] ** 2 + l2
    )
    objective = (
        loss + l1 * abs(coefficients).sum() + l2 * coefficients @ coefficients / 2
    )
    return (
        gains.max(initial=intercept_grad**2 / curvature)
        / 2
        / max(objective, NEGLIGIBLE_LOSS)
    )


def _compute_loss_and_gradient(
    model: LogisticModel, df: DataFrame
) -> tuple[float, float, np.ndarray]:
    """Return the weighted mean log loss and its gradients for the intercept and coefficients."""
    # Log odds of the incorrect class.
    neg_margin = vector_to_array("rawPrediction")[1 - col("label")]
    loss = greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))
    # Summarizer needs positive weights, so sum the absolute errors separately for each label.
    abs_error = col("weight") * exp(neg_margin - loss) + sys.float_info.min
    negatives, positives = sorted(
        model.fitted.transform(df)
        .groupBy("label")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(col("weight") * loss).alias("loss"),
            F.sum(abs_error).alias("error"),
            Summarizer.sum(col("features"), abs_error).alias("pull"),
        )
        .collect()
    )
    total_weight = negatives.weight + positives.weight
    return (
        (negatives.loss + positives.loss) / total_weight,
        (negatives.error - positives.error) / total_weight,
        (negatives.pull.toArray() - positives.pull.toArray()) / total_weight,
    )
