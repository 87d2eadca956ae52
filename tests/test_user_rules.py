"""Test user-supplied rule files, variable merge pairs and ICD code ranges."""

import json
import random
from dataclasses import replace
from pathlib import Path

import pytest

from staygrid import ExtractConfig, Workspace
from staygrid.__main__ import main
from staygrid.centre.diagnoses import group_diagnoses
from staygrid.layout import VITAL_COLUMNS
from staygrid.network.diagnoses import match_comorbidity_codes
from staygrid.operators import joins, merges
from staygrid.operators.code_index import CodeIndex
from staygrid.operators.merges import (
    MergeError,
    resolve_merge_targets,
    aggregate_merged_variables,
)
from staygrid.plans.extract import extract
from staygrid.plans.stages import open_source
from staygrid.sources.rule_files import RuleFileError, RuleFiles
from staygrid.sources.rules import Rule, RuleBook
from staygrid.sources.schemas import SCHEMAS, to_ddl
from staygrid.storage.location import Location
from tests import ward
from tests.support import frame, collect_sorted, write_sources

MERGE_PAIRS_SCHEMA = "variable string, merged_into string"
ICD_RANGES_SCHEMA = "icd_version int, first_code string, last_code string"


@pytest.fixture
def rules_dir(spark, ward_dir, tmp_path):
    main(["rules", ward_dir, str(tmp_path / "rules")])
    return tmp_path / "rules"


def test_rule_files_round_trip(spark, ward_workspace, tmp_path):
    default_rules = RuleFiles.standard(ward_workspace.sources.rules, "centre")
    assert (
        default_rules.upper_bounds["heart_rate"] == 390
        and not default_rules.lower_bounds
    )
    custom_rules = replace(
        default_rules, culture_sites={' Blüt "a"\n': "cul_site3", "URINE": "cul_site0"}
    )
    location = Location(spark, str(tmp_path))
    custom_rules.write(location)
    assert RuleFiles.read(location, "centre") == custom_rules
    with pytest.raises(FileExistsError):
        default_rules.write(location)


# Synthetic file contents that are intentionally invalid.
@pytest.mark.parametrize(
    "part, text, problem",
    [
        ("upper_bounds", None, "is missing"),
        ("upper_bounds", "", "is not valid JSON"),
        ("upper_bounds", '{"ph": 8', "is not valid JSON"),
        ("upper_bounds", '{"ph": 8}, "so2": 100}', "is not valid JSON"),
        ("lower_bounds", '{"so2": 1, "ph": "low"}', "is not valid JSON"),
        ("lower_bounds", '{"pH": 6}', "names unknown variables: pH"),
        ("lower_bounds", '{"ph": 6, "ph": 7}', "repeats ph"),
        ("culture_sites", '{"SWAB": "cul_site99"}', "names unknown sites: cul_site99"),
        ("column_order", '{"ph_mean": 1}', "is not valid JSON"),
        pytest.param(
            "column_order", json.dumps(VITAL_COLUMNS[1:]), "lacks.*so2_mean", id="short"
        ),
    ],
)
def test_invalid_rule_file_raises_error_with_file_name(
    ward_workspace, rules_dir, part, text, problem
):
    rule_path = rules_dir / f"centre_{part}.json"
    if text is None:
        rule_path.unlink()
    else:
        rule_path.write_text(text)
    with pytest.raises(RuleFileError, match=f"{rule_path.name} {problem}"):
        extract(ward_workspace, ExtractConfig(rules_dir=str(rules_dir)))


def test_editing_bounds_and_column_order_updates_output_and_reuses_stages(
    ward_workspace, rules_dir
):
    config = ExtractConfig(exit_point="impute", rules_dir=str(rules_dir))

    def run_extract():
        vital_df = extract(ward_workspace, config, keep_output=True).vital
        heart_rates = collect_sorted(
            vital_df.filter("heart_rate_count = 1"), "bin", "heart_rate_mean"
        )
        stage_files = set(Path(ward_workspace.cache.path).rglob("v*.json"))
        return vital_df.columns[4:], dict(heart_rates), stage_files

    columns, heart_rates, stage_files = run_extract()
    assert columns == list(VITAL_COLUMNS) and list(heart_rates) == [0, 3, 24]
    (rules_dir / "centre_upper_bounds.json").write_text(
        '{"heart_rate": 100}', "utf-8-sig"
    )
    (rules_dir / "centre_lower_bounds.json").write_text('{"heart_rate": null}')
    (rules_dir / "centre_column_order.json").write_text(json.dumps(VITAL_COLUMNS[::-1]))
    assert run_extract() == (
        columns[::-1],
        pytest.approx({0: 0.5**0.5, 24: -(0.5**0.5)}),
        stage_files,
    )


def test_editing_culture_site_mapping_invalidates_cached_stages(
    spark, rules_dir, tmp_path
):
    data_dir = write_sources(
        tmp_path / "data", ward.TABLES | {"microlab": [(1, 5, "Sputum ")]}
    )
    config = ExtractConfig(source="network", rules_dir=str(rules_dir))
    for site in ("cul_site4", "cul_site5"):
        (rules_dir / "network_culture_sites.json").write_text(
            json.dumps({"Sputum ": site})
        )
        source = open_source(Workspace.open(spark, data_dir), config)
        source.save("culture_bins")
        assert collect_sorted(source.culture_bins(), "site") == [(site,)]


def test_reading_is_counted_once_per_final_merge_target(spark):
    pairs = [*map(tuple, ["ab", "bc", "cd", "ad", "ac", "ae", "ab"])]
    readings = [
        ("a", 10.0, 1),
        ("b", 40.0, 2),
        ("c", 90.0, 3),
        ("d", 160.0, 4),
        ("A", 7.0, 1),
    ]
    totals_df = frame(spark, "variable string, total double, n long", readings)
    binned_df = totals_df.selectExpr("*", "1L AS stay_id", "0 AS bin")
    merged_df = aggregate_merged_variables(
        binned_df, frame(spark, MERGE_PAIRS_SCHEMA, pairs)
    )
    assert collect_sorted(merged_df, "variable", "mean", "n") == [
        ("A", 7, 1),
        ("d", 30, 10),
        ("e", 10, 1),
    ]


def test_deep_branching_merge_chains_resolve_to_final_targets(spark, monkeypatch):
    monkeypatch.setattr(merges, "FIRST_HOPS", 3)
    pairs = [
        (f"{src}{depth}", f"{dst}{depth + 1}")
        for depth in range(9)
        for src in "xy"
        for dst in "xy"
    ]
    expected = sorted({(name, target) for name, _ in pairs for target in ("x9", "y9")})
    assert (
        collect_sorted(
            resolve_merge_targets(frame(spark, MERGE_PAIRS_SCHEMA, pairs)),
            "variable",
            "target",
        )
        == expected
    )
    assert resolve_merge_targets(frame(spark, MERGE_PAIRS_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    "pairs, problem",
    [
        (["ax", "xy", "yz", "zx", "zb"], "cycle through x"),
        (["cc"], "cycle through c"),
        ([("a", None)], "lacks a name"),
    ],
)
def test_cycle_or_null_name_raises_merge_error(spark, pairs, problem):
    with pytest.raises(MergeError, match=problem):
        resolve_merge_targets(frame(spark, MERGE_PAIRS_SCHEMA, list(map(tuple, pairs))))


def test_extraction_applies_merge_pairs_file_and_picks_up_edits(
    ward_workspace, tmp_path
):
    pairs_path = tmp_path / "pairs.json"

    def collect_merged_counts(target):
        pairs_path.write_text(
            json.dumps([{"variable": "sbp_ni", "merged_into": target}])
        )
        source = open_source(
            ward_workspace, ExtractConfig(variable_merges=str(pairs_path))
        )
        source.save("bins")
        return collect_sorted(source.bins_of(["sbp", "sbp_ni", "mbp"]), "variable", "n")

    assert collect_merged_counts("sbp") == [("sbp", 2)]
    assert collect_merged_counts("mbp") == [("mbp", 1), ("sbp", 1)]
    with pytest.raises(MergeError, match="cuff, which the tables have no column for"):
        collect_merged_counts("cuff")


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8], ids=["shuffled", "broadcast"])
def test_code_index_matches_brute_force_on_ten_thousand_ranges(
    spark, monkeypatch, capsys, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_FILE_BYTES", broadcast_bytes)
    rng = random.Random(6)

    def random_string(max_length):
        return "".join(rng.choices("019.AVa é😀", k=rng.randint(0, max_length)))

    prefixes = [
        rng.choice(["", "", "", "0123456789"]) + random_string(4) for _ in range(10_000)
    ]
    ranges = [
        (version, prefix + random_string(2), prefix + random_string(2))
        for version, prefix in enumerate(prefixes)
    ]
    codes = sorted({"", *(prefix + random_string(3) for prefix in prefixes[:300])})
    codes_df = frame(spark, "code string", list(zip([*codes, None])))

    def match_and_count_plan_lines(code_ranges):
        index = CodeIndex.of_table(
            frame(
                spark,
                ICD_RANGES_SCHEMA,
                [*code_ranges, (-1, None, "z"), (-2, "", None)],
            )
        )
        matched_df = index.match_codes(codes_df, "code")
        matched_df.explain()
        return matched_df, len(capsys.readouterr().out.splitlines())

    matched_df, plan_lines = match_and_count_plan_lines(ranges)
    assert plan_lines == match_and_count_plan_lines(ranges[:10])[1]
    assert collect_sorted(matched_df, "icd_version", "code") == [
        (version, code)
        for version, low, high in ranges
        for code in codes
        if low <= code[: len(low)] <= high
    ]


def test_diagnoses_are_counted_in_each_matching_range_of_same_icd_version(spark):
    diagnoses = [
        ("4280", 9),
        ("4280", 9),
        ("429", 9),
        ("428", 10),
        (None, 9),
        ("428", None),
        None,
    ]
    admissions = [
        {"hadm_id": 1, "subject_id": 5, "diagnoses": diagnoses},
        {"hadm_id": 2, "subject_id": 5},
    ]
    ranges_df = frame(
        spark,
        ICD_RANGES_SCHEMA,
        [(9, "428", "429"), (9, "428", "429"), (9, "4281", "4290")],
    )
    assert collect_sorted(
        group_diagnoses(
            frame(spark, to_ddl(SCHEMAS["admissions"]), admissions), ranges_df
        )
    ) == [
        (1, 5, 9, "428", "429", 3),
        (1, 5, 9, "4281", "4290", 1),
    ]


def test_code_ranges_filter_cohort_in_both_sources(spark, tmp_path):
    diagnoses_by_admission = {1: [("I50", 10)], 3: [("4281", 9)]}
    admissions = [
        row | {"diagnoses": diagnoses_by_admission.get(row["hadm_id"])}
        for row in ward.TABLES["admissions"]
    ]
    data_dir = write_sources(
        tmp_path / "data", ward.TABLES | {"admissions": admissions}
    )
    (tmp_path / "ranges.csv").write_text(
        "first_code,last_code,icd_version\n428,428,9\n"
    )
    for source, expected_stay_ids in (("centre", [3]), ("network", [1, 3])):
        config = ExtractConfig(source, diagnosis_ranges=str(tmp_path / "ranges.csv"))
        cohort_df = open_source(Workspace.open(spark, data_dir), config).stays()
        assert collect_sorted(cohort_df, "stay_id") == list(zip(expected_stay_ids))


@pytest.mark.parametrize("code", ["7854", "785.4"])
def test_cohort_filter_matches_any_comma_separated_code_ignoring_dots(
    spark, tmp_path, code
):
    base_patient = ward.TABLES["unit_patient"][0]
    codes_by_stay = {1: ["015.8, 785.42"], 2: ["785.4"], 3: ["785.5, 078.54", "", None]}
    patients = [
        base_patient | {"patientunitstayid": stay_id, "icd9codes": codes}
        for stay_id, codes in codes_by_stay.items()
    ]
    data_dir = write_sources(
        tmp_path / "data", ward.TABLES | {"unit_patient": patients}
    )
    (tmp_path / "ranges.csv").write_text(
        f"first_code,last_code,icd_version\n{code},{code},9\n"
    )
    config = ExtractConfig("network", diagnosis_ranges=str(tmp_path / "ranges.csv"))
    cohort_df = open_source(Workspace.open(spark, data_dir), config).stays()
    assert collect_sorted(cohort_df, "stay_id") == [(1,), (2,)]


def test_comorbidity_matches_any_comma_separated_code_without_double_counting(spark):
    ranges = [
        ("heart", "428", "428"),
        ("heart", "428.0", "428.9"),
        ("kidney", "585", "586"),
    ]
    rules = RuleBook(
        Rule("comorbidity", name, code=low, code2=high) for name, low, high in ranges
    )
    codes_by_stay = {1: ["428.0, 585.1", "428.0", " ,428 ", None], 2: None, 3: [""]}
    patients = [
        {"patientunitstayid": stay_id, "icd9codes": codes}
        for stay_id, codes in codes_by_stay.items()
    ]
    matched_df = match_comorbidity_codes(
        frame(spark, to_ddl(SCHEMAS["unit_patient"]), patients), rules
    )
    assert collect_sorted(matched_df) == [(1, "heart", 3, 2), (1, "kidney", 1, 0)]
