"""Tests for the preprocessing stages of packaged models."""

import re
import shutil

import pytest
from pyspark.ml import PipelineModel
from staygrid.config import MORTALITY_24H, SHOCK_2H
from staygrid.models.package import with_source_bounds
from staygrid.models.transformers import (
    SparseCellEncoder,
    OutlierFilter,
    Standardiser,
    WindowAssembler,
)
from tests.support import frame, collect_sorted

TASKS = [MORTALITY_24H, SHOCK_2H]


def test_pipeline_masks_outliers_scales_imputes_and_assembles_features(spark):
    features = ["vent", "ph_count", "ph_mean", "screen_last", "screen_mask"]
    stages = [
        SparseCellEncoder(features=features),
        OutlierFilter(bounds={"here": {}, "there": {"ph": (None, 9.0)}}, source="here"),
        Standardiser(statistics={"ph": (7.0, 0.5)}),
        WindowAssembler(features=features, observed=3, leading_gaps="stay_mean"),
    ]
    schema = "stay_id long, bin int, " + ", ".join(
        f"{name} double" for name in features
    )
    rows = [
        (1, 0, 0, 1, 99.0, None, 0),
        (1, 1, 1, 2, 8.0, 0, 1),
        (1, 2, 1, 0, None, 1, 1),
        (1, 3, 0, 1, 9.0, None, 0),
        (2, 0, None, 1, 6.0, None, 0),
    ]
    features_df = with_source_bounds(PipelineModel(stages), "there").transform(
        frame(spark, schema, rows)
    )
    assert {stay_id: list(vector) for stay_id, vector in features_df.collect()} == {
        1: [*(0, 1, 1), *(0, 1, 0), *(3, 2, 2), *(0, 0, 1), *(0, 1, 1)],
        2: [*(0, 0, 0), *(1, 0, 0), *(-2, 0, 0), *(0, 0, 0), *(0, 0, 0)],
    }
    with pytest.raises(ValueError, match="not for elsewhere"):
        with_source_bounds(PipelineModel(stages), "elsewhere").transform(
            frame(spark, schema, rows)
        )
