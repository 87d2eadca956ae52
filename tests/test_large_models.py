"""Tests that large models are serialised only to tasks that need them, using synthetic vectors."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import lit

from staygrid.config import SHOCK_2H
from staygrid.models.forest import ForestSpec
from staygrid.models.package import score_packages
from staygrid.models.training import TrainingSet
from staygrid.session import checkpoint
from tests.support import frame, collect_sorted
from tests.test_models import LABELS, FEATURE_VALUES, VECTORS_SCHEMA


@pytest.fixture(scope="module")
def vectors(spark):
    df = frame(
        spark,
        VECTORS_SCHEMA,
        [(i, LABELS[i], i, FEATURE_VALUES[i]) for i in range(400)],
    )
    return df.withColumn("task", lit(SHOCK_2H.name))


@pytest.fixture(scope="module")
def forest(vectors):
    return ForestSpec(n_trees=3).fit(TrainingSet(vectors))


def test_forest_fit_caches_node_ids_to_avoid_serialising_trees(forest):
    assert forest.fitted.getCacheNodeIds()


def test_score_packages_drops_model_udfs_from_lineage(vectors, forest, capsys):
    packages = {(SHOCK_2H.name, name): PipelineModel(forest.stages()) for name in "ab"}
    input_df = vectors.withColumn("features", array_to_vector("features"))
    scores_df = score_packages(packages, input_df, "network")
    scores_df.explain()
    assert "UDF" not in capsys.readouterr().out
    expected = collect_sorted(forest.score(vectors), "stay_id", "score")
    assert collect_sorted(scores_df, "stay_id", "score") == sorted(expected * 2)
