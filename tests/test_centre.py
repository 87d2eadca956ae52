import random

import pytest

from staygrid import ExtractConfig
from staygrid.centre import queries
from staygrid.centre.adapter import CentreAdapter
from staygrid.centre.cohort import flag_readmission
from staygrid.config import ARF_2H, ARF_6H, MORTALITY_24H
from staygrid.datasets.labels import build_source_labels
from tests.support import frame, collect_sorted
from tests.ward import time_at


@pytest.fixture(scope="module")
def centre(ward_workspace):
    return CentreAdapter(ward_workspace.sources)


def test_cohort_bounds_are_inclusive_and_unknown_age_is_excluded(centre):
    stays = collect_sorted(
        centre.stays(), "stay_id", "max_bin", "mort_icu", "mort_hosp"
    )
    assert stays == [(1, 24, 0, 0), (3, 240, 0, 0), (9, 27, 0, 1)]


def test_readmission_requires_return_within_30_days_and_higher_stay_id(spark, ward_dir):
    readmissions_df = queries.icu_readmissions(spark, ward_dir).filter(
        "next_stay_id IS NOT NULL"
    )
    flags = collect_sorted(
        readmissions_df, "stay_id", "next_stay_id", "returned_30", "readmission_30"
    )
    assert flags == [(1, 6, 1, 1), (3, 7, 0, 0), (9, 8, 1, 0)]


def test_next_stay_matches_brute_force_including_inverted_intervals(spark):
    rng = random.Random(0)
    times = [None, *(time_at(hours=10 * step) for step in range(8))]
    stays = [(i, rng.randrange(60), *rng.choices(times, k=2)) for i in range(400)]

    def find_next_stay_id(stay_id, subject_id, _, end):
        candidates = [
            s
            for s in stays
            if s[1] == subject_id and s[0] != stay_id and end and all(s[2:])
        ]
        return min(
            ((outtime, i) for i, _, intime, outtime in candidates if intime > end),
            default=(0, None),
        )[1]

    schema = "stay_id long, subject_id long, icu_intime timestamp_ntz, icu_outtime timestamp_ntz"
    actual = collect_sorted(
        flag_readmission(frame(spark, schema, stays)), "stay_id", "next_stay_id"
    )
    assert actual == [(stay[0], find_next_stay_id(*stay)) for stay in stays]


def test_bins_average_readings_rather_than_raw_entries(centre):
    assert collect_sorted(centre.bins()) == [
        (1, 0, "heart_rate", 85.0, 2),
        (1, 0, "temperature", 37.22, 1),
        (1, 2, "glucose", 90.0, 1),
        (1, 2, "sodium", 141.0, 1),
        (1, 3, "heart_rate", 390.0, 1),
        (1, 4, "heart_rate", 391.0, 1),
        (1, 24, "heart_rate", 70.0, 1),
        (3, 2, "positive_end_expiratory_pressure", 99.0, 1),
        (3, 6, "positive_end_expiratory_pressure", 5.0, 1),
        (3, 25, "sbp", 120.0, 1),
        (3, 25, "sbp_ni", 120.0, 1),
    ]


def test_filtering_to_one_variable_preserves_specimen_time(centre):
    assert collect_sorted(centre.bins_of(["glucose"])) == [(1, 2, "glucose", 90.0, 1)]


def test_supports_bin_width_that_does_not_divide_24_hours(ward_workspace):
    centre = CentreAdapter(ward_workspace.sources, ExtractConfig(bin_hours=5))
    assert collect_sorted(centre.bins_of(["sbp"]), "bin") == [(5,)]


def test_intervals_require_stay_overlap_and_bolus_above_threshold(centre):
    assert collect_sorted(
        centre.intervals(), "treatment", "starttime", "start_bin", "end_bin"
    ) == [
        ("crrt", time_at(minutes=70), 1, 5),
        ("crystalloid_bolus", time_at(hours=12), 12, 12),
        ("crystalloid_bolus", time_at(hours=14), 14, 14),
        ("dopamine", time_at(hours=9), 9, 7),
        ("vent", time_at(minutes=30), 0, 2),
    ]


def test_labels_exclude_early_onsets_and_ignore_outliers(centre):
    assert collect_sorted(
        build_source_labels(centre, [MORTALITY_24H, ARF_2H, ARF_6H])
    ) == [
        ("arf_2h_gap4h", 3, 1, 6),
        ("arf_2h_gap4h", 9, 0, None),
        ("arf_6h_gap4h", 9, 0, None),
        ("hosp_mort_24h_gap4h", 3, 0, None),
        ("hosp_mort_24h_gap4h", 9, 1, None),
    ]
