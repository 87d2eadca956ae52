"""Test catalog queries on a small synthetic dataset against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from math import nan, sqrt

import pytest
from pytest import approx

from staygrid.catalog import discover_queries
from staygrid.layout import FEATURES, PEEP
from tests import ward
from tests.support import collect_sorted, write_sources
from tests.ward import time_at, given, rule

ANTIBIOTIC, LAB_PRESSURE = 20, 21


def culture(minutes, specimen_type, test_name="", organism=None, interpretation=None):
    ids = {
        "subject_id": 1,
        "specimen_id": 50,
        "itemid": 99,
        "charttime": time_at(minutes=minutes),
    }
    findings = {
        "test_name": test_name,
        "org_name": organism,
        "interpretation": interpretation,
    }
    return ids | findings | {"spec_type_desc": specimen_type}


def pressure_row(subject, hours):
    ids = {"subject_id": subject, "specimen_id": 60, "itemid": LAB_PRESSURE}
    return ids | {"charttime": time_at(hours=hours)}


def ventilation_row(stay_id, start_offset, end_offset):
    return {
        "patientunitstayid": stay_id,
        "priorventstartoffset": start_offset,
        "priorventendoffset": end_offset,
    }


def scored(stay_id, label, score, gender):
    prediction = {"arf_2h_gap4h_gt": label, "arf_2h_gap4h_lr_prob": score}
    return prediction | {"stay_id": stay_id, "gender": gender, "age": 40.0}


def diagnosis_rows(*codes):
    return [{"icd_code": code, "icd_version": version} for code, version in codes]


ADMISSION_FACTS = {
    1: {
        "charlson": {"congestive_heart_failure": 1},
        "diagnoses": diagnosis_rows(("A", 9), ("A", 9)),
    },
    2: {
        "charlson": {"chronic_pulmonary_disease": 1},
        "diagnoses": diagnosis_rows(("A", 10), ("B", 9)),
    },
    3: {
        "admittime": time_at(),
        "dischtime": time_at(days=10),
        "diagnoses": diagnosis_rows(("C", 9)),
    },
    4: {"admittime": time_at(), "dischtime": time_at(days=110), "language": "Zoë"},
}
EXTRA_ROWS = {
    "concept_rules": [
        rule("episode", "antibiotic", itemid=ANTIBIOTIC),
        rule("lab_extra", PEEP, itemid=LAB_PRESSURE),
        rule("lab", PEEP, code="PEEP"),
        rule("drug", "vasopressin", code="vasopressin"),
        *(
            rule(kind, "cul_site2", code="Blood")
            for kind in ("specimen_site", "culture_site")
        ),
        *(
            rule(kind, "cul_site10", code="Urine")
            for kind in ("specimen_site", "culture_site")
        ),
        rule("title", "Fever", code="A", icd_version=9),
        rule("title", "Cough", code="A", icd_version=10),
        rule("title", "Fever", code="B", icd_version=9),
    ],
    "labevents": [
        culture(10, "Blood", "MRSA SCREEN", "E. coli", "S"),
        culture(10, "Urine"),
        culture(50, "Unlisted", "screen", "NEGATIVE"),
        culture(70, "Urine", "SCREEN", "E. coli"),
        culture(-1, "Blood"),
        pressure_row(subject=2, hours=24),
        pressure_row(subject=5, hours=48),
    ],
    "treatment_events": [
        given(
            ANTIBIOTIC,
            time_at(hours=-3),
            time_at(minutes=30),
            antibiotic="Z",
            route="IV",
        ),
        given(
            ANTIBIOTIC, time_at(hours=-1), time_at(hours=2), antibiotic="B", route="IV"
        ),
        given(
            ANTIBIOTIC, time_at(hours=-1), time_at(hours=3), antibiotic="B", route="PO"
        ),
        given(
            ANTIBIOTIC, time_at(hours=-1), time_at(hours=1), antibiotic=None, route="PO"
        ),
        given(
            ANTIBIOTIC, time_at(hours=24), time_at(hours=30), antibiotic="A", route="IV"
        ),
    ],
    "microlab": [
        (1, 10, "Blood", "E. coli", "ampicillin", "Sensitive"),
        (1, 10, "Urine", "E. coli", "ampicillin", "Resistant"),
        (1, 59, "blood", "no growth", "", "Intermediate"),
        (1, 60, None, "", None, None),
        (1, -1, "Blood", "E. coli", "", ""),
        (2, 10, "Blood", "E. coli", "", ""),
    ],
    "unit_lab": [(4, "PEEP", -5, None, 30.0), (5, "PEEP", 5, 5, 30.5)],
    "unit_treatments": [
        ventilation_row(1, 59, 60),
        ventilation_row(2, 1380, 2000),
        (3, "VASOPRESSIN 20 U", "No", -30, None, 60),
        (5, "vasopressin", "Yes", 0, None, 600),
        (6, "vaſopressin", "No", 0, None, 600),
    ],
    "saved_predictions": [
        scored(1, 0, 0.1, "F"),
        scored(2, 0, 0.35, "M"),
        scored(3, 1, 0.35, "M"),
        scored(4, 1, 1.0, "F"),
        scored(5, 0, 0.5, None),
        scored(6, 1, nan, "F"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables = ward.TABLES | {
        name: ward.TABLES.get(name, []) + rows for name, rows in EXTRA_ROWS.items()
    }
    tables["admissions"] = [
        row | ADMISSION_FACTS.get(row["hadm_id"], {}) for row in tables["admissions"]
    ]
    return write_sources(tmp_path_factory.mktemp("examples"), tables)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected tests' queries concurrently and yield futures keyed by query name."""

    def run_query(name):
        return spark.createDataFrame(
            discover_queries()[name](spark, data_dir).toArrow()
        )

    markers = (item.get_closest_marker("query") for item in request.session.items)
    with ThreadPoolExecutor(4) as pool:
        yield {
            marker.args[0]: pool.submit(run_query, *marker.args)
            for marker in markers
            if marker
        }


@pytest.fixture
def rows(results, request):
    return results[request.node.get_closest_marker("query").args[0]].result()


def cells(df, stay_id, *features):
    """Return the requested features from a stay's vitals arrays, as one tuple per bin."""
    stay_rows = collect_sorted(df.filter(f"stay_id = {stay_id}"), "bin", "vitals")
    return [
        tuple(vitals[FEATURES.index(name)] for name in features)
        for _, vitals in stay_rows
    ]


@pytest.mark.query("centre_disease_groups")
def test_centre_groups_filter_by_result_time_but_not_value_or_cohort(rows):
    expected = [
        (1, "arf"),
        (1, "chf"),
        (1, "shock"),
        (2, "copd"),
        (3, "arf"),
        (5, "arf"),
    ]
    assert collect_sorted(rows) == expected


@pytest.mark.query("network_disease_groups")
def test_network_groups_require_uncancelled_interval_crossing_hour_boundary(rows):
    assert collect_sorted(rows) == [(1, "arf"), (1, "chf"), (3, "shock"), (4, "arf")]


@pytest.mark.query("centre_culture_bins")
def test_centre_culture_bins_keep_latest_value_per_field_and_break_ties_by_code_point(
    rows,
):
    assert collect_sorted(rows) == [
        (1, 0, "cul_site2", 0, 0, 0),
        (1, 1, "cul_site10", 1, 1, 0),
    ]


@pytest.mark.query("network_culture_bins")
def test_blank_network_findings_do_not_overwrite_known_values(rows):
    assert collect_sorted(rows) == [
        (1, 0, "cul_site2", 0, 1, 1),
        (1, 1, None, None, None, None),
    ]


@pytest.mark.query("centre_antibiotic_bins")
def test_antibiotic_bins_keep_earliest_course_and_break_ties_by_name_and_route(rows):
    expected = [
        (1, 0, "Z", "IV"),
        (1, 1, None, "PO"),
        (1, 2, "B", "IV"),
        (1, 3, "B", "PO"),
    ]
    assert collect_sorted(rows) == expected


@pytest.mark.query("centre_unventilated_stays")
def test_peep_reading_alone_does_not_count_as_ventilation(rows):
    assert collect_sorted(rows, "stay_id") == [(3,), (9,)]


@pytest.mark.query("forward_filled_vitals")
def test_forward_fills_gaps_and_outliers_without_backfilling(rows):
    heart_rates = collect_sorted(
        rows.filter("variable = 'heart_rate'"), "bin", "value", "hours_since"
    )
    assert heart_rates[:5] == [
        (0, 85.0, 0),
        (1, 85.0, 1),
        (2, 85.0, 2),
        (3, 390.0, 0),
        (4, 390.0, 1),
    ]
    assert heart_rates[23:] == [(23, 390.0, 20), (24, 70.0, 0)]
    assert collect_sorted(rows.filter("variable = 'sbp'"), "bin") == [
        (bin_index,) for bin_index in range(25, 241)
    ]


@pytest.mark.query("padded_sequences")
def test_pads_short_stays_and_truncates_long_stays(rows):
    short_stay, long_stay, _ = collect_sorted(
        rows, "stay_id", "n_valid", "pad_mask", "padded"
    )
    assert short_stay[:3] == (1, 25, [0] * 25 + [1] * 23) and long_stay[:3] == (
        3,
        48,
        [0] * 48,
    )
    assert short_stay[3][FEATURES.index("vent")] == [1.0] * 3 + [0.0] * 22 + [-3.0] * 23


@pytest.mark.query("centre_extract_cultures")
def test_extract_populates_culture_columns_in_vital_table(rows):
    feature_values = cells(
        rows, 1, "screen_last", "screen_mask", "cul_site2", "cul_site10"
    )
    assert feature_values[:3] == [(0, 1, 1, 0), (1, 1, 0, 1), (None, 0, 0, 0)]


def test_causal_extract_zero_fills_bins_before_first_observation(spark, tmp_path):
    heart_rate_rows = [
        ward.chart_row(stay_id, ward.PULSE, time_at(hours=hour), value)
        for stay_id in (1, 3, 9)
        for hour, value in ((1, 60.0), (3, 60.0), (4, 90.0))
    ]
    data_dir = write_sources(tmp_path, ward.TABLES | {"chartevents": heart_rate_rows})
    extract_df = discover_queries()["centre_extract_causal"](spark, data_dir)
    # Two of the three stays are in the training split. Their six bins have mean 70 and variance 240.
    low_zscore = approx(-10 / sqrt(240))
    high_zscore = approx(20 / sqrt(240))
    feature_values = cells(extract_df, 1, "heart_rate_mean", "heart_rate_count")
    assert feature_values[:6] == [
        (0, 0),
        (low_zscore, 1),
        (low_zscore, 0),
        (low_zscore, 1),
        (high_zscore, 1),
        (high_zscore, 0),
    ]


@pytest.mark.query("culture_coverage")
def test_culture_coverage_counts_non_null_bins_for_findings_and_all_bins_for_sites(
    rows,
):
    coverage = {row[:2]: row[2:] for row in collect_sorted(rows)}
    assert len(coverage) == 34
    assert coverage["centre", "screen_last"] == approx(
        (2, 1, 200 / 294, 0.5, sqrt(0.5), 0, 0.5, 1)
    )
    assert coverage["centre", "cul_site2"] == approx(
        (294, 1, 100, 1 / 294, sqrt(1 / 294), 0, 0, 1)
    )
    assert coverage["network", "screen_last"] == (
        1,
        1,
        approx(100 / 117),
        1,
        None,
        1,
        1,
        1,
    )


@pytest.mark.query("population_flow")
def test_population_flow_counts_stays_at_each_stage(rows):
    stats_by_stage = {row[:2]: row[2:] for row in collect_sorted(rows)}
    stages = "all admitted first_stay adult cohort train dev test hosp_mort_24h_gap4h".split()
    assert [stats_by_stage["centre", stage][1] for stage in stages] == [
        9,
        9,
        6,
        5,
        3,
        2,
        0,
        1,
        2,
    ]
    assert stats_by_stage["centre", "all"] == (None, 9, None, None)
    assert stats_by_stage["network", "cohort"] == ("adult", 4, 1, 80.0)


@pytest.mark.query("table_summary")
def test_table_summary_previews_first_sorted_rows_with_nulls_last(rows):
    stats_by_column = {row[:2]: row[2:] for row in map(tuple, rows.collect())}
    assert len({table for table, _ in stats_by_column}) == 12
    assert stats_by_column["chartevents", "valuenum"] == (
        6,
        "double",
        14,
        1,
        100 / 14,
        None,
        [60, 80, 100],
    )
    expected_times = [
        "2021-03-13 23:40:00",
        "2021-03-13 23:40:00",
        "2021-03-14 00:10:00",
    ]
    assert stats_by_column["chartevents", "charttime"][5] == expected_times
    assert stats_by_column["microlab", "culturesite"][5] == ["Blood", "Blood", "Urine"]
    assert stats_by_column["unit_treatments", "drugname"][5] == [
        "HEP (IV) drip",
        "Hep (iv)",
        "hep iv",
    ]
    assert stats_by_column["unit_patient", "icd9codes"][5] == [
        '["428.0"]',
        None,
        '["038.9, 428.0"]',
    ]
    assert (
        stats_by_column["admissions", "diagnoses"][1]
        == "array<struct<icd_code:string,icd_version:int>>"
    )
    assert stats_by_column["admissions", "charlson"][5][0].startswith(
        '{"myocardial_infarct":null,"cong'
    )
    assert stats_by_column["centre_static_table", "stay_id"] == (
        0,
        "bigint",
        3,
        0,
        0,
        ["1", "3", "9"],
        None,
    )


@pytest.mark.query("static_categorical_profile")
def test_categorical_profile_includes_all_null_string_columns(rows):
    assert collect_sorted(
        rows.filter("source = 'network' AND column_name IN ('age', 'gender')")
    ) == [
        ("network", "age", 1, "50", 2, approx(200 / 3), 2, 1, 25.0),
        ("network", "age", 2, "> 89", 1, approx(100 / 3), 2, 1, 25.0),
        ("network", "gender", None, None, None, None, 0, 4, 100.0),
    ]


@pytest.mark.query("admission_histograms")
def test_length_of_stay_is_clipped_to_configured_maximum(spark, data_dir, rows):
    def collect_nonempty_bins(histogram_df):
        return collect_sorted(
            histogram_df.filter("measure = 'los_days' AND n > 0"), "high_edge", "n"
        )

    assert collect_nonempty_bins(rows) == [(10.4, 1), (30.0, 1)]
    unclipped_df = discover_queries()["admission_histograms"](
        spark, data_dir, longest_days=None
    )
    assert collect_nonempty_bins(unclipped_df) == [(12.0, 1), (110.0, 1)]


@pytest.mark.query("top_diagnoses")
def test_top_diagnoses_groups_codes_by_title(rows):
    assert collect_sorted(rows) == [(1, "Fever", 3, 1), (2, "Cough", 1, 1)]
