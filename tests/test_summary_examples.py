"""Test summary queries on the synthetic ward dataset against hand-computed results."""

from statistics import stdev

import pytest
from pytest import approx

from staygrid.catalog import discover_queries
from staygrid.layout import VITAL_COLUMNS
from tests import ward
from tests.support import collect_sorted, write_sources
from tests.ward import time_at, rule

# The centre cohort contains stays 1, 3 and 9, with 25, 241 and 28 bins respectively.
N_BINS = 294


@pytest.fixture
def result(spark, ward_dir, tmp_path):
    def run_query(name, condition="true", **tables):
        data_dir = write_sources(tmp_path, ward.TABLES | tables) if tables else ward_dir
        return discover_queries()[name](spark, data_dir).filter(condition)

    return run_query


def admission_row(hadm_id, subject_id, age, expire_flag, los_days, **overrides):
    fields = {"hadm_id": hadm_id, "subject_id": subject_id, "anchor_age": age}
    times = {
        "admittime": time_at(days=365 * hadm_id),
        "dischtime": time_at(days=365 * hadm_id + los_days),
    }
    return fields | times | {"hospital_expire_flag": expire_flag} | overrides


ADMISSIONS = [
    admission_row(
        0, 1, 30, 0, 1, insurance="Private", diagnoses=[("A", 9), ("A", 10), (None, 9)]
    ),
    admission_row(1, 1, 31, 1, 2, insurance="Private", dod=time_at(days=400)),
    admission_row(2, 2, 50, 0, 9, insurance="private", diagnoses=[("B", 9)]),
    admission_row(3, 3, 105, None, -1, admission_type="URGENT"),
]


def test_stays_per_patient_reports_stay_count_distribution(result):
    assert collect_sorted(result("stays_per_patient")) == [
        (1, 3, 50, 50),
        (2, 3, 50, 0),
    ]


def test_key_granularity_profiles_unique_duplicate_and_all_null_keys(result):
    stats_by_key = {
        row[:2]: row[2:] for row in collect_sorted(result("key_granularity"))
    }
    assert stats_by_key["icustay_detail", "stay_id"] == (9, 0, 9, True, 1, 1)
    assert stats_by_key["chartevents", "stay_id"] == (14, 0, 2, False, 7, 11)
    assert stats_by_key["unit_patient", "hospitalid"] == (6, 6, 0, False, None, None)


def test_outcomes_are_counted_per_stay_and_per_year(result):
    stay_1, stay_2, stay_3, *_ = ward.TABLES["icustay_detail"]
    stays = [
        stay_1 | {"sepsis3": True},
        stay_2,
        stay_3 | {"icu_intime": time_at(days=365)},
    ]
    stays.append(stay_3 | {"stay_id": 4, "icu_intime": None, "sepsis3": True})
    vent_event = ward.given(
        ward.VENT, time_at(), time_at(hours=1), ventilation_status="InvasiveVent"
    )
    oxygen_event = vent_event | {
        "stay_id": 2,
        "ventilation_status": "SupplementalOxygen",
    }
    events = [
        vent_event,
        vent_event,
        oxygen_event,
        ward.given(ward.DIALYSIS, time_at(hours=1)),
    ]
    tables = {"icustay_detail": stays, "treatment_events": events}
    assert collect_sorted(result("yearly_ventilation_trend", **tables)) == [
        (2021, 2, 1, 2, 50, 100),
        (2022, 1, 0, 0, 0, 0),
    ]
    assert collect_sorted(result("adverse_outcome_counts", **tables)) == [
        (0, 2, 50, 100),
        (1, 1, 25, 50),
        (3, 1, 25, 25),
    ]


def test_mortality_by_group_excludes_null_outcomes_and_out_of_range_ages(result):
    assert collect_sorted(result("mortality_by_group", admissions=ADMISSIONS)) == [
        ("admission_type", "URGENT", 0, None),
        ("age_band", "18-30", 1, 0),
        ("age_band", "31-50", 2, 50),
        ("insurance", "Private", 2, 50),
        ("insurance", "private", 1, 0),
    ]


def test_admissions_overview_counts_distinct_patients(result):
    one_third_pct = approx(100 / 3)
    assert collect_sorted(result("admissions_overview", admissions=ADMISSIONS)) == [
        (
            3,
            4,
            4,
            2,
            one_third_pct,
            1.5,
            (31 + 50 + 105) / 3,
            one_third_pct,
            time_at(),
            time_at(days=3 * 365),
            3,
        )
    ]


def test_class_weights_balance_only_observed_classes(result):
    balance_by_task = {
        row[1]: row[2:]
        for row in collect_sorted(result("task_class_balance", "source = 'centre'"))
    }
    assert balance_by_task["hosp_mort_24h_gap4h"] == (2, 1, 1, 50, 1, 1)
    assert balance_by_task["shock_2h_gap4h"] == (3, 0, 3, 0, None, 1)


def test_coverage_is_percentage_of_all_bins_and_stays(result):
    interventions_df = result(
        "intervention_coverage", "source = 'centre' AND n_bins_on > 0"
    )
    assert collect_sorted(interventions_df.drop("source")) == [
        ("crrt", 5, approx(500 / N_BINS), 1, approx(100 / 3)),
        ("crystalloid_bolus", 2, approx(200 / N_BINS), 1, approx(100 / 3)),
        ("vent", 3, approx(300 / N_BINS), 1, approx(100 / 3)),
    ]
    (heart_rate_row,) = collect_sorted(
        result("vital_coverage", "source = 'centre' AND variable = 'heart_rate'")
    )
    assert heart_rate_row[2:] == approx(
        (4, 400 / N_BINS, 234, stdev([85, 390, 391, 70]), 70, 237.5, 391)
    )


def test_venous_pressure_is_converted_and_rounded_without_deduplication(result):
    pressure_rule = rule(
        "nurse_single", "central_venous_pressure", code="P", code2="V", factor=0.5
    )
    raw_values = [
        (5, " 15 "),
        (5, " 15 "),
        (9000, "-1e0"),
        (6, "NaN"),
        (7, "12,5"),
        (-1, "4"),
    ]
    chart_rows = [
        (1, minute, minute, None, "P", "V", text) for minute, text in raw_values
    ]
    readings_df = result(
        "network_bedside_readings",
        concept_rules=[pressure_rule],
        nursecharting=chart_rows,
    )
    assert collect_sorted(readings_df, "chartoffset", "value") == [
        (5, 8),
        (5, 8),
        (9000, -1),
    ]


def test_shock_group_extract_uses_four_hour_bins(result):
    heart_rate_expr = f"slice(vitals, {VITAL_COLUMNS.index('heart_rate_mean') + 1}, 2)"
    extract_df = result("centre_extract_shock_group").selectExpr(
        "stay_id", "bin", heart_rate_expr, "vent", "crrt"
    )
    assert collect_sorted(extract_df) == [
        (1, 0, [approx((70 + 100 + 390) / 3), 3], 1, 1),
        (1, 1, [391, 1], 0, 1),
        *((1, bin_index, [None, 0], 0, 0) for bin_index in range(2, 6)),
        (1, 6, [70, 1], 0, 0),
    ]


def test_stage_cache_reports_counts_and_reuse(result):
    assert collect_sorted(result("network_stage_cache", "n_rows > 0")) == [
        ("network_cohort", 4, 4, True),
        ("network_comorbidities", 6, 6, False),
        ("network_drug_intervals", 1, 1, False),
        ("network_fluid_spans", 2, 1, False),
        ("network_lab_results", 3, 1, True),
        ("network_vital_signs", 3, 1, True),
    ]
