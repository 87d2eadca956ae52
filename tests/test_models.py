"""Tests for model training and scoring on synthetic vectors with a known signal."""

import numpy as np
import pytest
from pyspark.sql.functions import count, expr

from staygrid.models.baselines import cross_validate
from staygrid.models.fitted import load_model
from staygrid.models.forest import ForestSpec
from staygrid.models.logistic import LogisticSpec, NotConvergedError
from staygrid.models.training import TrainingSet
from staygrid.storage.location import Location
from staygrid.storage.tables import write_table
from tests.support import frame, pairwise_auc, collect_sorted

VECTORS_SCHEMA = "stay_id long, label int, deal long, features array<double>"

_rng = np.random.default_rng(5)
FEATURE_VALUES = _rng.normal(size=(400, 12)) * ([1] * 11 + [0])
LABELS = (
    FEATURE_VALUES[:, 0] + FEATURE_VALUES[:, 3] + 0.5 * _rng.normal(size=400) > 1
).astype(int)
FOLDS = np.arange(400) % 3


@pytest.fixture(scope="module")
def vectors(spark):
    return frame(
        spark,
        VECTORS_SCHEMA,
        [(i, LABELS[i], i, FEATURE_VALUES[i]) for i in range(400)],
    )


@pytest.fixture(scope="module")
def training(vectors):
    return TrainingSet(vectors, n_folds=3, cells_per_partition=2000)


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def collect_scores(df):
    return np.array(collect_sorted(df, "stay_id", "score"))[:, 1]


def reference_logistic_scores(spec, train_mask):
    """Fit on `train_mask` by proximal gradient descent and return probabilities for all stays."""
    inputs = np.c_[FEATURE_VALUES, np.ones(400)]
    x, y = inputs[train_mask], LABELS[train_mask]
    weights = spec.c * len(y) / (2 * np.bincount(y)[y])
    penalty_mask = np.append(np.ones(12), 0)
    beta = np.zeros(13)
    step = 1 / (np.linalg.norm(x.T * weights @ x, 2) / 4 + 1)
    for _ in range(5000):
        gradient = (
            x.T @ (weights * (sigmoid(x @ beta) - y))
            + (1 - spec.l1_ratio) * penalty_mask * beta
        )
        beta -= step * gradient
        beta = np.sign(beta) * np.maximum(
            abs(beta) - step * spec.l1_ratio * penalty_mask, 0
        )
    return sigmoid(inputs @ beta)


def test_logistic_fit_matches_reference_solution(training, vectors):
    spec = LogisticSpec(c=0.1, l1_ratio=0.5)
    model = spec.fit(training)
    expected = reference_logistic_scores(spec, FOLDS >= 0)
    np.testing.assert_allclose(
        collect_scores(model.score(vectors)), expected, atol=1e-3
    )
    assert model.importances(12)[11] == 0


def reference_ridge_scores(features):
    """Fit the default L2 logistic regression by Newton's method and return its probabilities."""
    scales = np.maximum(features.std(axis=0), 1)
    x = np.c_[(features - features.mean(axis=0)) / scales, np.ones(400)]
    weights = 200 / np.bincount(LABELS)[LABELS]
    penalties = np.append(scales**-2.0, 0)
    beta = np.zeros(13)
    for _ in range(50):
        p = sigmoid(x @ beta)
        hessian = x.T * (weights * p * (1 - p)) @ x + np.diag(penalties)
        beta -= np.linalg.solve(
            hessian, x.T @ (weights * (p - LABELS)) + penalties * beta
        )
    return sigmoid(x @ beta)


@pytest.mark.parametrize(
    "factors, shift",
    [
        (1, 0),
        (1e4, 0),
        (1e6, 0),
        ([1e4] + [1] * 11, 0),
        ([1e6, 1e-6, 1e-2, 1] * 3, 98_765.4321),
    ],
)
def test_logistic_fit_converges_regardless_of_feature_scale(spark, factors, shift):
    features = FEATURE_VALUES * factors + shift
    df = frame(
        spark, VECTORS_SCHEMA, [(i, LABELS[i], i, features[i]) for i in range(400)]
    )
    scores = collect_scores(LogisticSpec().fit(TrainingSet(df)).score(df))
    np.testing.assert_allclose(scores, reference_ridge_scores(features), atol=1e-3)


def test_cross_validation_matches_reference_for_each_candidate_and_fold(training):
    candidates = [LogisticSpec(), LogisticSpec(c=0.05, l1_ratio=1.0)]
    held_out_df = cross_validate(training, candidates)
    for i, spec in enumerate(candidates):
        expected = np.choose(
            FOLDS, [reference_logistic_scores(spec, FOLDS != fold) for fold in range(3)]
        )
        scores = collect_scores(held_out_df.filter(f"candidate = {i}"))
        np.testing.assert_allclose(scores, expected, atol=5e-3)


def test_forest_learns_signal_without_fold_leakage(training):
    scores = collect_scores(cross_validate(training, [ForestSpec(n_trees=40)]))
    assert 0.88 < pairwise_auc(LABELS, scores) < 0.99


@pytest.mark.parametrize("recipe", [ForestSpec(n_trees=20), LogisticSpec()])
def test_save_load_round_trip_preserves_scores(
    spark, training, vectors, tmp_path, recipe
):
    model = recipe.fit(training)
    location = Location(spark, str(tmp_path))
    model.save(location)
    loaded = load_model(location)
    assert collect_sorted(loaded.score(vectors)) == collect_sorted(model.score(vectors))
    importances = loaded.importances(12)
    assert set(np.argsort(importances)[-2:]) == {0, 3}
    assert importances[11] == 0
    if isinstance(recipe, ForestSpec):
        assert sum(importances) == pytest.approx(1)


def test_fit_and_score_succeed_after_write_with_observed_metrics(
    training, vectors, tmp_path
):
    write_table(vectors, Location(training.spark, str(tmp_path)), metrics=[count("*")])
    for spec in (LogisticSpec(), ForestSpec(n_trees=2)):
        assert len(collect_scores(spec.fit(training).score(vectors))) == 400


def forest_scores(vectors, **params):
    return collect_scores(
        ForestSpec(n_trees=20, **params).fit(TrainingSet(vectors)).score(vectors)
    )


def test_forest_is_invariant_to_input_partitioning_and_feature_shift(vectors):
    scores = forest_scores(vectors)
    np.testing.assert_array_equal(forest_scores(vectors.repartition(7)), scores)
    shifted_df = vectors.withColumn(
        "features", expr("transform(features, x -> x + 20000)")
    )
    np.testing.assert_allclose(forest_scores(shifted_df), scores)


def test_forest_trains_on_sample_only_but_scores_all_stays(vectors):
    flipped_df = vectors.withColumn("label", expr("if(deal < 150, label, 1 - label)"))
    scores = forest_scores(flipped_df, max_stays=150)
    np.testing.assert_array_equal(scores, forest_scores(vectors, max_stays=150))
    assert pairwise_auc(LABELS[150:], scores[150:]) > 0.85


def test_forest_uses_configured_partition_count_and_is_deterministic(vectors):
    scores = forest_scores(vectors, partitions=7)
    np.testing.assert_array_equal(
        forest_scores(vectors.repartition(3), partitions=7), scores
    )
    assert (scores != forest_scores(vectors)).any()


def test_partitions_scale_with_sample_size(vectors):
    training = TrainingSet(vectors, cells_per_partition=12)
    assert [training.count_partitions(n_stays) for n_stays in (1, 5, 50, 400)] == [
        1,
        5,
        8,
        50,
    ]


@pytest.mark.parametrize(
    "recipe", [LogisticSpec(max_iterations=2), LogisticSpec(tolerance=0.5)]
)
def test_logistic_fit_raises_when_not_converged(vectors, recipe):
    scaled_df = vectors.withColumn(
        "features", expr("transform(features, x -> x * 10000)")
    )
    with pytest.raises(NotConvergedError, match="could still lower the objective"):
        recipe.fit(TrainingSet(scaled_df))


@pytest.mark.parametrize("labels, expected", [([1, 1, 1], 1.0), ([], 0.5)])
def test_prediction_is_constant_for_single_class_or_empty_training_set(
    spark, vectors, labels, expected
):
    df = frame(
        spark,
        VECTORS_SCHEMA,
        [(i, label, i, FEATURE_VALUES[i]) for i, label in enumerate(labels)],
    )
    training = TrainingSet(df)
    for spec in (LogisticSpec(), ForestSpec(n_trees=8)):
        assert set(collect_scores(spec.fit(training).score(vectors))) == {expected}
        held_out_df = cross_validate(training, [spec])
        assert collect_sorted(held_out_df, "score") == [(expected,)] * len(labels)
