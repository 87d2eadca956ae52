"""Tests for batched cross-validation of logistic regression candidates on synthetic vectors."""

import numpy as np
import pytest

from staygrid.models import newton
from staygrid.models.baselines import cross_validate, cross_validate_apart
from staygrid.models.logistic import LogisticSpec, NotConvergedError
from staygrid.models.training import TrainingSet
from staygrid.models.tuning import build_logistic_search
from tests.support import frame, collect_sorted
from tests.test_models import (
    FOLDS,
    LABELS,
    FEATURE_VALUES,
    VECTORS_SCHEMA,
    reference_logistic_scores,
)


def make_training_set(spark, features):
    df = frame(
        spark, VECTORS_SCHEMA, [(n, LABELS[n], n, features[n]) for n in range(400)]
    )
    return TrainingSet(df, n_folds=3, cells_per_partition=2000)


def collect_scores_by_candidate(held_out_df):
    return np.array(collect_sorted(held_out_df, "candidate", "stay_id", "score"))[
        :, 2
    ].reshape(-1, 400)


def test_batched_search_matches_reference_with_fewer_jobs_than_fits(spark):
    training_set = make_training_set(spark, FEATURE_VALUES)
    candidates = build_logistic_search().candidates
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "search")
    try:
        held_out_df = cross_validate(training_set, candidates)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("search")) < 3 * len(candidates)
    for spec, scores in zip(
        candidates, collect_scores_by_candidate(held_out_df), strict=True
    ):
        expected = np.choose(
            FOLDS, [reference_logistic_scores(spec, FOLDS != fold) for fold in range(3)]
        )
        np.testing.assert_allclose(scores, expected, atol=1e-4)


def test_batched_fits_match_separate_fits_on_collinear_unscaled_features(
    spark, monkeypatch
):
    monkeypatch.setattr(newton, "CURVATURE_BYTES", 4 * 8 * 15**2)
    training_set = make_training_set(
        spark,
        np.c_[FEATURE_VALUES, FEATURE_VALUES[:, :3]] * ([1e4, 1, 30] * 5) + 98_765,
    )
    candidates = [
        LogisticSpec(tolerance=1e-10),
        LogisticSpec(c=0.05, l1_ratio=1.0, tolerance=1e-10),
    ]
    batched_df, separate_df = (
        cv_fn(training_set, candidates)
        for cv_fn in (cross_validate, cross_validate_apart)
    )
    np.testing.assert_allclose(
        collect_scores_by_candidate(batched_df),
        collect_scores_by_candidate(separate_df),
        atol=2e-3,
    )


def test_batched_fit_raises_if_not_converged_within_max_iterations(spark):
    with pytest.raises(NotConvergedError, match="could still lower the objective"):
        cross_validate(
            make_training_set(spark, FEATURE_VALUES), [LogisticSpec(max_iterations=2)]
        )
