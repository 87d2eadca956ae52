"""Tests that shuffle partitions for lab result aggregation scale with source table size."""

import re

import pytest

from staygrid.centre.adapter import CentreAdapter
from staygrid.network.adapter import NetworkAdapter
from staygrid.storage import sizes
from tests.support import collect_sorted


@pytest.fixture
def planned_with(monkeypatch, capsys):
    def build_and_explain(build_df, bytes_per_task):
        monkeypatch.setattr(sizes, "STORED_BYTES_PER_TASK", bytes_per_task)
        df = build_df()
        df.explain("formatted")
        return df, capsys.readouterr().out

    return build_and_explain


def get_shuffle_partition_count(key: str, plan: str) -> int:
    counts = re.findall(
        rf"hashpartitioning\(.*{key}#.*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert len(counts) == 1
    return int(counts[0])


def test_network_lab_partitions_scale_with_input_size(ward_workspace, planned_with):
    def build_labs():
        return NetworkAdapter(ward_workspace.sources).lab_results()

    expected = collect_sorted(build_labs())
    input_bytes = sizes.estimate_input_bytes(ward_workspace.sources.table("unit_lab"))
    task_bytes = input_bytes / ward_workspace.spark.sparkContext.defaultParallelism
    (df, base_plan), (_, scaled_plan) = planned_with(
        build_labs, task_bytes
    ), planned_with(build_labs, task_bytes / 4)
    assert get_shuffle_partition_count("chartoffset", scaled_plan) == pytest.approx(
        4 * get_shuffle_partition_count("chartoffset", base_plan), abs=4
    )
    assert expected and collect_sorted(df) == expected


def test_centre_lab_partitions_scale_with_input_size_in_single_shuffle(
    ward_workspace, planned_with
):
    def build_labs():
        return CentreAdapter(ward_workspace.sources).lab_results()

    expected = collect_sorted(build_labs())
    input_bytes = sizes.estimate_input_bytes(ward_workspace.sources.table("labevents"))
    task_bytes = input_bytes / ward_workspace.spark.sparkContext.defaultParallelism
    (df, base_plan), (_, scaled_plan) = planned_with(
        build_labs, task_bytes
    ), planned_with(build_labs, task_bytes / 4)
    assert get_shuffle_partition_count("specimen_id", scaled_plan) == pytest.approx(
        4 * get_shuffle_partition_count("specimen_id", base_plan), abs=4
    )
    assert base_plan.count("hashpartitioning(specimen_id") == 1
    assert expected and collect_sorted(df) == expected
