"""Tests for physical plan properties that affect performance on large tables."""

import re
from collections import Counter

import pytest

from staygrid import ExtractConfig
from staygrid.catalog import discover_queries
from staygrid.centre.adapter import CentreAdapter
from staygrid.network.adapter import NetworkAdapter
from staygrid.operators.sampling import balanced_resample
from staygrid.profiling.stays import build_centre_summary
from staygrid.sources.tables import ParquetSources
from staygrid.storage import sizes
from tests.support import assert_matches_definition


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_vital_signs_scan_pushes_down_item_filter_and_prunes_columns(
    ward_workspace, plan_of
):
    plan = plan_of(CentreAdapter(ward_workspace.sources).vital_signs())
    scan = re.search(r"chartevents.*\nPushedFilters: (.*)\nReadSchema: (.*)", plan)
    filters, columns = scan.groups()
    assert "In(itemid, [1,2,3])" in filters
    assert re.findall(r"(\w+):", columns) == [
        "stay_id",
        "itemid",
        "charttime",
        "valuenum",
    ]


def test_patient_group_filter_scans_only_required_tables(ward_workspace, plan_of):
    plan = plan_of(
        CentreAdapter(
            ward_workspace.sources, ExtractConfig(patient_group="shock")
        ).stays()
    )
    assert (
        "treatment_events" in plan
        and "chartevents" not in plan
        and "labevents" not in plan
    )


@pytest.mark.parametrize(
    "name",
    ["admissions_overview", "icu_readmissions", "stay_split", "top_diagnoses"],
)
def test_aggregate_and_lookup_queries_avoid_cross_joins(
    spark, messy_dir, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(discover_queries()[name](spark, messy_dir))
    )


def count_table_scans(plan: str) -> Counter:
    return Counter(re.findall(r"Location: .*/(\w+)\.parquet", plan))


def test_centre_bins_scan_events_once_and_salt_skewed_stay_without_broadcast(
    spark, messy_dir, no_broadcasts, plan_of
):
    bins_df = CentreAdapter(ParquetSources(spark, messy_dir)).bins()
    plan = plan_of(bins_df)
    assert (
        count_table_scans(plan)["chartevents"]
        == count_table_scans(plan)["labevents"]
        == 1
    )
    assert "_salt" in plan and not re.search("Cartesian|NestedLoop|Python", plan)
    assert_matches_definition(bins_df, "centre_hourly_bins", messy_dir)


def test_network_bins_aggregate_before_single_cohort_join_without_broadcast(
    spark, messy_dir, no_broadcasts, plan_of
):
    bins_df = NetworkAdapter(ParquetSources(spark, messy_dir)).bins()
    plan = plan_of(bins_df)
    assert count_table_scans(plan) == {
        "nursecharting": 1,
        "unit_lab": 1,
        "unit_patient": 1,
    }
    assert not re.search("_salt|Cartesian|NestedLoop|Python", plan)
    assert_matches_definition(bins_df, "network_hourly_bins", messy_dir)


@pytest.mark.parametrize("name", ["network_vital_signs", "centre_intervention_table"])
def test_query_results_are_unchanged_without_broadcast(
    spark, messy_dir, no_broadcasts, name
):
    assert_matches_definition(
        discover_queries()[name](spark, messy_dir), name, messy_dir
    )


def test_joins_avoid_skew_on_task_and_null_admission_id_keys(
    spark, no_broadcasts, plan_of, ward_workspace
):
    labels_df = spark.range(9).selectExpr(
        "string(id % 2) AS task", "id AS stay_id", "id % 3 AS label"
    )
    assert not re.search(
        r"SortMergeJoin\nLeft keys \[1\]: \[task#",
        plan_of(balanced_resample(labels_df, ["task"])),
    )
    sources = ward_workspace.sources
    tables = map(sources.table, ("icustay_detail", "admissions", "treatment_events"))
    plan = plan_of(build_centre_summary(*tables, sources.rules))
    assert re.findall(r"Right keys \[1\]: \[hadm_id#.*\nJoin type: (\w+)", plan) == [
        "Inner"
    ]


@pytest.mark.parametrize("name", ["centre_extract_full", "network_extract_full"])
def test_bucketed_vital_table_avoids_shuffle_and_sort(
    spark, ward_dir, no_broadcasts, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, ward_dir))
    assert plan.count("Bucketed: true") == 2
    assert not re.search(r"(Exchange|Sort)\nInput .*so2_mean", plan)


@pytest.mark.parametrize("adapter", [CentreAdapter, NetworkAdapter])
def test_binning_partition_count_scales_with_input_size(
    spark, messy_dir, monkeypatch, plan_of, adapter
):
    def build_bins(bytes_per_task):
        monkeypatch.setattr(sizes, "STORED_BYTES_PER_TASK", bytes_per_task)
        bins_df = adapter(ParquetSources(spark, messy_dir)).bins()
        return bins_df, int(
            re.search(r"bin#\d+, (\d+)\), REPARTITION_BY_NUM", plan_of(bins_df))[1]
        )

    (bins_df, base_partitions), (_, scaled_partitions) = build_bins(2000), build_bins(
        500
    )
    assert scaled_partitions == pytest.approx(4 * base_partitions, abs=4)
    assert_matches_definition(bins_df, f"{adapter.name}_hourly_bins", messy_dir)
