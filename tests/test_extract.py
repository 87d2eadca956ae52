from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from staygrid import ExtractConfig, Workspace
from staygrid.centre.adapter import CentreAdapter
from staygrid.datasets.tensors import build_stay_tensors
from staygrid.layout import VITAL_COLUMNS
from staygrid.plans import extract as extraction
from staygrid.plans.audit import audit_extract
from staygrid.plans.extract import extract, read_extract, stage_source
from staygrid.plans.panel import combine_sources, read_hourly_rows
from staygrid.plans.stages import open_source
from staygrid.plans.verification import StayMismatchError, require_same_stays
from staygrid.sources import footers
from staygrid.sources.tables import MissingColumnError
from staygrid.storage.tables import StageStore
from tests import ward
from tests.support import collect_sorted, write_sources

CLEANED_CONFIG = ExtractConfig(exit_point="Outlier_removal")


@pytest.fixture(scope="module")
def cleaned(ward_workspace):
    return extract(ward_workspace, CLEANED_CONFIG)


def get_version_mtimes(location):
    return {
        path: path.stat().st_mtime_ns for path in Path(location.path).rglob("v*.json")
    }


def test_outlier_removal_nulls_means_but_keeps_rows_and_boundary_values(cleaned):
    assert cleaned.vital.columns == [
        "stay_id",
        "subject_id",
        "hadm_id",
        "bin",
        *VITAL_COLUMNS,
    ]
    stay_df = cleaned.vital.filter("stay_id = 1")
    heart_rates = collect_sorted(stay_df, "bin", "heart_rate_mean", "heart_rate_count")
    assert len(heart_rates) == 25
    assert heart_rates[:5] == [
        (0, 85.0, 2),
        (1, None, 0),
        (2, None, 0),
        (3, 390.0, 1),
        (4, None, 0),
    ]


def test_hourly_files_are_sorted_by_stay_and_bin(cleaned):
    for uri in [*cleaned.vital.inputFiles(), *cleaned.intervention.inputFiles()]:
        columns = pq.read_table(urlparse(uri).path).to_pydict()
        keys = list(zip(columns["stay_id"], columns["bin"]))
        assert keys == sorted(keys)


def test_interrupted_run_resumes_without_recomputing_stages(
    ward_workspace, cleaned, monkeypatch
):
    config = ExtractConfig(exit_point="outlier_removal", remove_outliers=False)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(extraction, "vital_table", interrupt)
        extract(ward_workspace, config)
    stage_mtimes = get_version_mtimes(ward_workspace.cache)
    output_mtimes = get_version_mtimes(ward_workspace.output)

    resumed = extract(ward_workspace, config)
    assert get_version_mtimes(ward_workspace.cache) == stage_mtimes
    new_versions = (
        get_version_mtimes(ward_workspace.output).keys() - output_mtimes.keys()
    )
    assert [path.parent.name for path in new_versions] == ["vital"]
    assert collect_sorted(
        resumed.vital.filter("stay_id = 1 AND bin = 4"), "heart_rate_mean"
    ) == [(391.0,)]


def test_rerun_writes_new_version_and_keeps_previous_version_readable(
    ward_workspace, cleaned
):
    extract(ward_workspace, CLEANED_CONFIG)
    latest = read_extract(ward_workspace, CLEANED_CONFIG)
    assert latest.static.inputFiles() != cleaned.static.inputFiles()
    assert collect_sorted(latest.static) == collect_sorted(cleaned.static)
    with pytest.raises(FileNotFoundError):
        read_extract(ward_workspace, ExtractConfig(age_min=99))


def test_force_rebuilds_every_stage(ward_workspace, cleaned):
    before = get_version_mtimes(ward_workspace.cache)
    extract(ward_workspace, CLEANED_CONFIG, force=True)
    rebuilt = {
        path.parent.name
        for path in get_version_mtimes(ward_workspace.cache).keys() - before
    }
    assert rebuilt == {"stays", "bins", *CentreAdapter.source_stages}


def test_each_event_table_is_read_by_one_stage_only(
    spark, ward_dir, tmp_path, monkeypatch
):
    stages_by_table = defaultdict(list)
    original_save = StageStore.save

    def spy_save(store, name, df, **kwargs):
        for file in df.inputFiles():
            stages_by_table[Path(file).stem].append(name)
        return original_save(store, name, df, **kwargs)

    monkeypatch.setattr(StageStore, "save", spy_save)
    stage_source(
        Workspace.open(spark, ward_dir, cache_dir=str(tmp_path)), CLEANED_CONFIG
    )
    assert (stages_by_table["chartevents"], stages_by_table["labevents"]) == (
        ["chart_tallies"],
        ["lab_results"],
    )


def test_changed_inputs_invalidate_cached_stages(spark, tmp_path):
    data_dir = write_sources(tmp_path, ward.TABLES)
    open_source(Workspace.open(spark, data_dir), CLEANED_CONFIG).save("stays")
    write_sources(
        tmp_path, ward.TABLES | {"icustay_detail": ward.TABLES["icustay_detail"][:1]}
    )
    assert (
        open_source(Workspace.open(spark, data_dir), CLEANED_CONFIG).stays().count()
        == 1
    )


def test_id_list_selects_subset_of_cohort(ward_workspace, tmp_path):
    (tmp_path / "ids.csv").write_text(
        "note,stay_id\nx,1\ny,1\ntoo short,2\nunknown,99\nblank,\n"
    )
    source = open_source(
        ward_workspace, ExtractConfig(id_list=str(tmp_path / "ids.csv"))
    )
    assert collect_sorted(source.static(), "stay_id", "readmission_30") == [(1, 1)]


def test_id_list_requires_stay_id_column(ward_workspace, tmp_path):
    (tmp_path / "ids.csv").write_text("id\n1\n")
    with pytest.raises(MissingColumnError, match="stay_id"):
        extract(ward_workspace, ExtractConfig(id_list=str(tmp_path / "ids.csv")))


def test_missing_source_column_raises(spark, tmp_path):
    data_dir = write_sources(tmp_path, ward.TABLES)
    chart_path = tmp_path / "chartevents.parquet"
    pq.write_table(pq.read_table(chart_path).drop_columns("valuenum"), chart_path)
    with pytest.raises(MissingColumnError, match="chartevents has no column valuenum"):
        extract(Workspace.open(spark, data_dir), CLEANED_CONFIG)


@pytest.mark.parametrize("few_files", [0, 32], ids=["in tasks", "on the spot"])
@pytest.mark.parametrize("damaged", range(3))
def test_missing_column_in_any_partition_file_raises(
    spark, tmp_path, monkeypatch, few_files, damaged
):
    monkeypatch.setattr(footers, "FEW_FILES", few_files)
    data_dir = Path(write_sources(tmp_path / "with space", ward.TABLES))
    chart_events = pq.read_table(data_dir / "chartevents.parquet").drop_columns(
        "subject_id"
    )
    (data_dir / "chartevents.parquet").unlink()
    for subject_id in range(3):
        part_path = (
            data_dir
            / "chartevents.parquet"
            / f"subject_id={subject_id}"
            / "part.parquet"
        )
        part_path.parent.mkdir(parents=True)
        pq.write_table(
            chart_events.drop_columns(["valuenum"] * (subject_id == damaged)), part_path
        )
    with pytest.raises(
        MissingColumnError, match=f"no column valuenum in .*subject_id={damaged}"
    ):
        extract(Workspace.open(spark, str(data_dir)), CLEANED_CONFIG)


@pytest.mark.parametrize(
    "setting", [{"patient_group": "flu"}, {"bin_hours": 0}, {"los_min": 300}]
)
def test_invalid_config_is_rejected(setting):
    with pytest.raises(ValueError):
        ExtractConfig(**setting)


def test_network_extract_requires_centre_statistics(ward_workspace):
    with pytest.raises(FileNotFoundError, match="Extract the centre"):
        extract(ward_workspace, ExtractConfig(source="network", age_min=21))


def test_detects_stay_mismatch_between_tables(cleaned):
    mismatched = cleaned._replace(static=cleaned.static.filter("stay_id <> 3"))
    with pytest.raises(StayMismatchError, match="3 is only in intervention, vital"):
        require_same_stays(mismatched._asdict())
    assert collect_sorted(
        audit_extract(mismatched), "table_name", "n_absent", "n_extra", "n_blank"
    ) == [
        ("intervention", 0, 1, 2),
        ("static", 1, 0, 2),
        ("vital", 0, 1, 1),
    ]


def test_building_tensors_and_combining_sources_raise_on_missing_treatment_column(
    ward_workspace, cleaned
):
    with pytest.raises(MissingColumnError, match="heparin"):
        build_stay_tensors(
            cleaned._replace(intervention=cleaned.intervention.drop("heparin"))
        )
    hourly_df = read_hourly_rows(ward_workspace, CLEANED_CONFIG)
    with pytest.raises(ValueError, match="heparin"):
        combine_sources({"centre": hourly_df, "network": hourly_df.drop("heparin")})


def test_empty_sources_produce_empty_tables(spark, tmp_path):
    tables = extract(
        Workspace.open(spark, write_sources(tmp_path, {})), ExtractConfig()
    )
    assert [table.count() for table in tables] == [0, 0, 0]
