"""Logistic regression and random forest baselines, and their cross-validation.

Each model spec has a `fit` method that takes a training set and an optional holdout fold, and
returns a `fitted.Classifier`.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, stddev_pop

from staygrid.evaluation.curves import ranking_metrics
from staygrid.models import newton
from staygrid.models.forest import ForestSpec
from staygrid.models.logistic import LogisticSpec
from staygrid.models.training import TrainingSet
from staygrid.operators.sets import union_by_name
from staygrid.session import checkpoint, run_concurrently

ModelSpec = LogisticSpec | ForestSpec

DEFAULT_MODEL_SPECS = {"lr": LogisticSpec(), "rf": ForestSpec()}


def cross_validate(training: TrainingSet, candidates: Sequence[ModelSpec]) -> DataFrame:
    """Return out-of-fold scores as (candidate, fold, stay_id, label, score)."""
    all_logistic = all(isinstance(spec, LogisticSpec) for spec in candidates)
    if all_logistic and 0 < training.n_inputs <= newton.MAX_INPUTS:
        return checkpoint(newton.compute_held_out_scores(training, candidates))
    return cross_validate_apart(training, candidates)


def cross_validate_apart(
    training: TrainingSet, candidates: Sequence[ModelSpec]
) -> DataFrame:
    """Cross-validate each candidate with its own `fit`, without sharing passes over the data."""

    def score_fold(candidate_and_fold: tuple[int, int]) -> DataFrame:
        candidate_idx, fold = candidate_and_fold
        model = candidates[candidate_idx].fit(training, fold)
        scores_df = model.score(training.rows.filter(col("fold") == fold))
        # Materialise the scores now so the model can be released before many more are fitted.
        return checkpoint(scores_df.withColumn("candidate", lit(candidate_idx)))

    score_dfs = run_concurrently(
        training.spark, score_fold, product(range(len(candidates)), training.folds)
    )
    return union_by_name(
        score_dfs or [training.spark.createDataFrame([], newton.HELD_OUT_SCHEMA)]
    )


def summarise_fold_auc(held_out_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the mean and population standard deviation of fold AUC, skipping one-class folds."""
    return (
        ranking_metrics(held_out_df, [*group_cols, "fold"])
        .groupBy(*group_cols)
        .agg(avg("auc").alias("cv_auc_mean"), stddev_pop("auc").alias("cv_auc_std"))
    )
