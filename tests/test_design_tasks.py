"""Tests that the design matrix partition count scales with the number of stays."""

from staygrid.config import MORTALITY_24H
from staygrid.datasets.compiled import TaskData
from staygrid.datasets.design import build_design_matrix
from staygrid.operators import grid
from tests.support import collect_sorted


def test_partitions_scale_with_stay_count_without_changing_vectors(
    ward_workspace, monkeypatch
):
    data = TaskData(ward_workspace, [MORTALITY_24H])
    inputs = (data.source, data.statistics(), data.labels(), data.tasks)
    expected = collect_sorted(build_design_matrix(*inputs))
    monkeypatch.setattr(grid, "FULL_BUCKET_STAYS", 1)
    vectors_df = build_design_matrix(*inputs)
    assert vectors_df.rdd.getNumPartitions() == data.source.stays().count() > 2
    assert expected and collect_sorted(vectors_df) == expected
