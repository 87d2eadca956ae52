import numpy as np
import pandas as pd
import pytest

from staygrid.catalog import discover_queries
from staygrid.profiling import columns, outcomes, queries
from tests.support import frame, collect_sorted, write_sources


@pytest.fixture(scope="module")
def items(messy_dir):
    return {
        (table, item_id): events_pdf
        for table in ("chartevents", "labevents")
        for item_id, events_pdf in pd.read_parquet(
            f"{messy_dir}/{table}.parquet"
        ).groupby("itemid")
    }


def test_approx_quantiles_are_within_rank_error_bound(spark, messy_dir, items):
    values_by_item = {
        key: np.sort(events_pdf.valuenum.dropna()) for key, events_pdf in items.items()
    }
    estimates = queries.approx_item_quantiles(spark, messy_dir).collect()
    assert len(estimates) == sum(len(values) > 0 for values in values_by_item.values())
    for row in estimates:
        values = values_by_item[row.table_name, row.itemid]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for percentile in (1, 25, 50, 75, 99):
            ranks = np.flatnonzero(values == row[f"p{percentile:02}"]) + 1
            assert abs(ranks - percentile / 100 * row.n).min() <= 0.001 * row.n + 1


def test_approx_distinct_patient_count_is_within_five_percent(spark, messy_dir, items):
    rules_pdf = pd.read_parquet(f"{messy_dir}/concept_rules.parquet")
    used_item_ids = set(rules_pdf.itemid[rules_pdf.kind != "unused"])
    estimates = queries.approx_item_reach(spark, messy_dir).collect()
    assert len(estimates) == len(items)
    for row in estimates:
        events_pdf = items[row.table_name, row.itemid]
        assert (row.n_rows, row.is_used) == (
            len(events_pdf),
            row.itemid in used_item_ids,
        )
        assert row.n_patients == pytest.approx(
            events_pdf.subject_id.nunique(), rel=0.05
        )


@pytest.mark.parametrize(
    "query", [queries.centre_stay_summary, queries.network_stay_summary]
)
def test_summary_is_cached_until_refreshed(spark, ward_dir, query):
    first_df, cached_df, refreshed_df = (
        query(spark, ward_dir, refresh) for refresh in (False, False, True)
    )
    assert first_df.inputFiles() == cached_df.inputFiles() != refreshed_df.inputFiles()
    assert first_df.exceptAll(refreshed_df).isEmpty()


def test_histogram_widens_range_for_single_value(spark):
    values_df = frame(
        spark, "measure string, value double", [("age", 7.0), ("age", np.nan)]
    )
    assert collect_sorted(
        columns.compute_histogram(values_df, ["measure"], {"age": 2})
    ) == [
        ("age", 0, 6.5, 7.0, 0, 0.0),
        ("age", 1, 7.0, 7.5, 1, 2.0),
    ]


def test_correlation_is_null_for_constant_flag(spark):
    stays_df = frame(spark, "a int, b int", [(0, 1), (1, 1), (None, 1)])
    assert collect_sorted(
        outcomes.compute_correlation_matrix(stays_df, ["a", "b"])
    ) == [
        ("a", "a", 2, 1.0),
        ("a", "b", 2, None),
        ("b", "a", 2, None),
        ("b", "b", 3, None),
    ]


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("column_missingness", 113),
        ("culture_coverage", 34),
        ("extract_output_audit", 6),
        ("intervention_coverage", 32),
        ("key_granularity", 10),
        ("outcome_correlations", 25),
        ("outcome_prevalence", 11),
        ("population_flow", 24),
        ("source_comparison", 2),
        ("static_numeric_profile", 51),
        ("table_summary", 185),
        ("vital_coverage", 164),
    ],
)
def test_reports_return_all_rows_for_empty_source_tables(spark, tmp_path, name, n_rows):
    assert (
        len(discover_queries()[name](spark, write_sources(tmp_path, {})).collect())
        == n_rows
    )
