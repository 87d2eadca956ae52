import pytest

from staygrid.network.adapter import NetworkAdapter
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def network(ward_workspace):
    return NetworkAdapter(ward_workspace.sources)


def test_demographics_rounds_length_of_stay_and_excludes_only_known_minors(network):
    stays = collect_sorted(network.demographics(), "stay_id", "max_bin", "age")
    assert stays == [(1, 24, 50.0), (3, 23, 50.0), (5, 33, 90.0), (6, 33, None)]


def test_diagnosis_flags_match_by_prefix_and_are_null_without_diagnoses(network):
    flags = collect_sorted(network.static(), "stay_id", "congestive_heart_failure")
    assert flags == [(1, 1), (3, 0), (5, None), (6, 0)]


def test_bins_skip_conflicting_or_invalid_revisions_and_malformed_numbers(network):
    assert collect_sorted(network.bins()) == [
        (1, 0, "heart_rate", 85.0, 2),
        (1, 0, "ph", 7.3, 1),
        (1, 1, "fio2", 50.0, 1),
        (1, 2, "fio2", 50.0, 1),
    ]


def test_treatments_are_matched_literally_and_clipped_to_the_stay(network):
    assert collect_sorted(network.intervals()) == [
        (1, "crrt", 1, 5),
        (1, "ffp_trans", 1, 1),
        (1, "heparin", 0, 24),
    ]
