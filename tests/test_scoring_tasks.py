"""Test on synthetic vectors that scoring deserialises a forest once per core for any input."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector

from staygrid.models.forest import ForestSpec
from staygrid.models.package import score_packages
from staygrid.models.training import TrainingSet
from tests.support import frame, collect_sorted
from tests.test_models import LABELS, FEATURE_VALUES, VECTORS_SCHEMA


@pytest.fixture(scope="module")
def cores(spark):
    return spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def scattered(spark, cores):
    df = frame(
        spark,
        VECTORS_SCHEMA,
        [(n, LABELS[n], n, FEATURE_VALUES[n]) for n in range(400)],
    )
    return df.repartition(3 * cores, "stay_id")


@pytest.fixture(scope="module")
def forest(scattered):
    return ForestSpec(n_trees=2, max_depth=2).fit(TrainingSet(scattered))


@pytest.fixture(scope="module")
def inputs(scattered):
    return scattered.withColumn("features", array_to_vector("features"))


@pytest.fixture(scope="module")
def expected(forest, inputs):
    return collect_sorted(
        PipelineModel(forest.stages()).transform(inputs), "stay_id", "score"
    )


def test_forest_scoring_uses_one_task_per_core(forest, scattered, cores, expected):
    scores_df = forest.score(scattered)
    assert scores_df.rdd.getNumPartitions() == cores
    assert collect_sorted(scores_df, "stay_id", "score") == expected


def test_packaged_model_scoring_uses_one_task_per_core(forest, inputs, cores, expected):
    scores_df = score_packages(
        {("shock", "rf"): PipelineModel(forest.stages())}, inputs, "network"
    )
    assert len(scores_df.inputFiles()) <= cores
    assert collect_sorted(scores_df, "stay_id", "score") == expected
