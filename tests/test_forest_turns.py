"""Tests for the concurrency limit on large random forest fits, using synthetic vectors."""

import time

from pyspark.ml.classification import RandomForestClassifier

from staygrid.models.forest import ForestSpec
from staygrid.models.training import TrainingSet
from staygrid.session import run_concurrently
from tests.support import frame
from tests.test_models import LABELS, FEATURE_VALUES, VECTORS_SCHEMA


def test_large_forest_fits_respect_concurrency_limit_and_all_complete(
    spark, monkeypatch
):
    df = frame(
        spark,
        VECTORS_SCHEMA,
        [(i, LABELS[i], i, FEATURE_VALUES[i]) for i in range(400)],
    )
    training = TrainingSet(df, cells_per_partition=600)
    spec = ForestSpec(n_trees=1, max_depth=1)
    fitted_model = spec.fit(training).fitted
    active_fits = []
    concurrency_counts = []

    def fake_fit(estimator, dataset):
        active_fits.append(estimator)
        time.sleep(1)
        concurrency_counts.append(len(active_fits))
        active_fits.remove(estimator)
        return fitted_model

    monkeypatch.setattr(RandomForestClassifier, "fit", fake_fit)
    run_concurrently(spark, spec.fit, [training] * 8)
    assert len(concurrency_counts) == 8
    assert 1 < max(concurrency_counts) <= spark.sparkContext.defaultParallelism // 8 + 2
