"""Tests for reading and publishing catalog tables, and for write-time integrity checks."""

import re
import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from staygrid import ExtractConfig, Workspace
from staygrid.__main__ import main
from staygrid.catalog import discover_queries
from staygrid.centre.adapter import CentreAdapter
from staygrid.operators.joins import fits_broadcast
from staygrid.plans import extract as extraction
from staygrid.plans import verification
from staygrid.plans.extract import Extract, extract, read_extract, get_written_versions
from staygrid.plans.panel import read_published_rows
from staygrid.plans.stages import open_source
from staygrid.plans.verification import (
    StayMismatchError,
    check_table_integrity,
    build_stay_metrics,
)
from staygrid.sources.named_tables import MissingTableError, CatalogSources
from staygrid.sources.queries import source_inventory
from staygrid.sources.schemas import CLINICAL_TABLES
from staygrid.sources.tables import MissingColumnError, ParquetSources
from staygrid.storage.location import Location
from staygrid.storage.publishing import publish_tables, get_published_properties
from staygrid.storage.tables import require_latest_version, write_table
from tests import ward
from tests.support import collect_sorted, write_sources

RAW_CONFIG = ExtractConfig(exit_point="raw")
PARTITION_COLUMNS = {"icustay_detail": ["hospstay_seq"], "chartevents": ["itemid"]}


@pytest.fixture(scope="module")
def names(spark, ward_workspace):
    spark.sql("CREATE DATABASE ward")
    table_names = {
        table: f"ward.my_{table}"
        for table in (*CLINICAL_TABLES["centre"], "concept_rules")
    }
    for table, name in table_names.items():
        df = ward_workspace.sources.table(table)
        df.write.partitionBy(PARTITION_COLUMNS.get(table, [])).saveAsTable(name)
    return table_names


def test_catalog_tables_match_parquet_results_and_prune_partitions(
    spark, names, ward_workspace, capsys
):
    catalog_adapter = CentreAdapter(CatalogSources(spark, names))
    parquet_adapter = CentreAdapter(ward_workspace.sources)
    assert collect_sorted(catalog_adapter.static()) == collect_sorted(
        parquet_adapter.static()
    )
    assert collect_sorted(catalog_adapter.bins()) == collect_sorted(
        parquet_adapter.bins()
    )
    catalog_adapter.vital_signs().explain("formatted")
    filters = " ".join(re.findall(r"PartitionFilters: (.*)", capsys.readouterr().out))
    assert re.search(r"itemid#\w+ IN \(1,2,3\)", filters)
    assert re.search(r"hospstay_seq#\w+ = 1", filters)


@pytest.mark.parametrize("query", ["centre_extra_readings", "stays_per_patient"])
def test_builtin_queries_run_on_catalog_tables(spark, names, ward_dir, tmp_path, query):
    table_args = [f"--table={table}={name}" for table, name in names.items()]
    main(["run", query, *table_args, "--save", str(tmp_path / "rows")])
    expected = collect_sorted(discover_queries()[query](spark, ward_dir))
    assert (
        expected
        and collect_sorted(spark.read.parquet(str(tmp_path / "rows"))) == expected
    )


def test_source_inventory_probes_catalog_tables(spark, names):
    table_names = names | {"unit_lab": "ward.absent", "labevents": names["chartevents"]}
    inventory = {
        probe: rest for probe, *rest in source_inventory(spark, table_names).collect()
    }
    assert inventory["chartevents"] == ["YES", 10, ""]
    assert inventory["labevents"] == ["NO", 0, "Column not found: hadm_id"]
    assert (
        inventory["unit_lab"] == inventory["microlab"] == ["NO", 0, "Table not found"]
    )


def test_broadcast_requires_table_size_statistics(spark, names):
    sources = CatalogSources(spark, names)
    assert not fits_broadcast(sources.table("icustay_detail"))
    spark.sql(f"ANALYZE TABLE {names['icustay_detail']} COMPUTE STATISTICS NOSCAN")
    assert fits_broadcast(sources.table("icustay_detail"))


def test_errors_identify_missing_table_or_column(spark, names):
    with pytest.raises(MissingTableError, match="ward.absent"):
        extract(Workspace.open(spark, names | {"labevents": "ward.absent"}), RAW_CONFIG)
    with pytest.raises(
        MissingColumnError, match="ward.my_chartevents has no column hadm_id"
    ):
        extract(
            Workspace.open(spark, names | {"labevents": names["chartevents"]}),
            RAW_CONFIG,
        )
    with pytest.raises(MissingTableError, match="unit_patient"):
        open_source(Workspace.open(spark, names), ExtractConfig(source="network"))


def test_table_and_view_fingerprints_change_after_insert(spark, names):
    spark.sql(f"CREATE TABLE ward.growing USING parquet AS FROM {names['admissions']}")
    spark.sql("CREATE VIEW ward.seen AS FROM ward.growing")
    readers = [
        CatalogSources(spark, {"admissions": name})
        for name in ("ward.growing", "ward.seen")
    ]
    before = [sources.fingerprint(["admissions"]) for sources in readers]
    assert [sources.fingerprint(["admissions"]) for sources in readers] == before
    spark.sql(f"INSERT INTO ward.growing SELECT * FROM {names['admissions']} LIMIT 1")
    assert all(sources.fingerprint(["admissions"]) not in before for sources in readers)


def test_publish_records_metrics_and_overwrites_tables_on_rerun(
    spark, names, ward_workspace, monkeypatch
):
    monkeypatch.delattr(verification, "require_same_stays")
    first_extract = extract(ward_workspace, RAW_CONFIG, publish_to="study")
    table_args = [f"--table={table}={name}" for table, name in names.items()]
    main(["extract", *table_args, "--no-first-only", "--publish-to", "study"])

    properties = [
        get_published_properties(spark, f"study.{name}") for name in Extract._fields
    ]
    counts = [spark.table(f"study.{name}").count() for name in Extract._fields]
    assert [int(props["n_rows"]) for props in properties] == counts == [369, 369, 6]
    assert (
        len({(props["n_stays"], props["stay_checksum"]) for props in properties}) == 1
    )
    published_df = read_published_rows(spark, "study", ["readmission_30"]).filter(
        "bin = 0 AND subject_id = 1"
    )
    assert collect_sorted(published_df, "stay_id", "readmission_30", "vent") == [
        (1, 1, 1),
        (6, 0, 0),
    ]
    assert first_extract.static.count() == 3


def test_publish_never_overwrites_table_it_does_not_own(spark, names, ward_workspace):
    spark.range(1).write.saveAsTable("ward.static")
    with pytest.raises(FileExistsError, match="ward.static"):
        extract(ward_workspace, RAW_CONFIG, keep_output=True, publish_to="ward")
    assert spark.table("ward.static").count() == 1 and not spark.catalog.tableExists(
        "ward.vital"
    )


@pytest.mark.parametrize(
    "lost, named",
    [
        ("stay_id = 3", "stays: 3 is only in static, vital$"),
        (
            "stay_id = 9 AND bin = 5",
            "9 with 27 bins from bin 0 is only in intervention",
        ),
    ],
)
def test_missing_output_rows_fail_extract_and_report_stay_id(
    spark, ward_dir, ward_workspace, tmp_path, monkeypatch, lost, named
):
    original_fn = extraction.intervention_table
    predicate = f"NOT ({lost})"
    monkeypatch.setattr(
        extraction,
        "intervention_table",
        lambda *args: original_fn(*args).filter(predicate),
    )
    workspace = Workspace.open(
        spark, ward_dir, str(tmp_path), ward_workspace.cache.path
    )
    with pytest.raises(StayMismatchError, match=named):
        extract(workspace, RAW_CONFIG, publish_to="broken")
    assert not spark.catalog.databaseExists("broken")
    with pytest.raises(StayMismatchError, match=named):
        read_extract(workspace, RAW_CONFIG)


def written(df, folder, **write_options):
    folder = Location(df.sparkSession, str(folder))
    write_table(
        df, folder, metrics=build_stay_metrics("bin" in df.columns), **write_options
    )
    return require_latest_version(folder)


def test_verification_detects_bin_replaced_by_duplicate(spark, tmp_path):
    static_df = spark.range(2).selectExpr("id AS stay_id", "3 AS max_bin")
    hourly_df = spark.range(8).selectExpr(
        "id div 4 AS stay_id", "int(if(id = 6, 1, id % 4)) AS bin"
    )
    versions = {
        "static": written(static_df, tmp_path / "a"),
        "vital": written(hourly_df, tmp_path / "b"),
    }
    with pytest.raises(
        StayMismatchError, match="1 with bins that add up to 5 is only in vital"
    ):
        verification.verify_written(versions)


def test_integrity_check_detects_missing_or_swapped_files(spark, tmp_path):
    df = spark.range(0, 8, 1, 2).selectExpr("id div 4 AS stay_id", "int(id % 4) AS bin")
    original = written(df, tmp_path / "whole")
    shutil.copytree(
        original.files.path,
        tmp_path / "part",
        ignore=shutil.ignore_patterns("*-00001-*"),
    )
    shifted = written(
        df.selectExpr("stay_id + 1 AS stay_id", "bin"), tmp_path / "others"
    )
    versions = {
        "whole": original,
        "part": replace(original, files=Location(spark, str(tmp_path / "part"))),
        "others": replace(original, files=shifted.files),
    }
    assert collect_sorted(check_table_integrity(versions)) == [
        ("others", 8, 2, 8, 2, False),
        ("part", 4, 1, 8, 2, False),
        ("whole", 8, 2, 8, 2, True),
    ]


def test_verify_command_reports_table_with_duplicate_file(
    ward_dir, ward_workspace, tmp_path
):
    cache_dir = ward_workspace.cache.path
    workspace = Workspace.open(ward_workspace.spark, ward_dir, str(tmp_path), cache_dir)
    args = [
        ward_dir,
        "--exit-point=raw",
        f"--output-dir={tmp_path}",
        f"--cache-dir={cache_dir}",
    ]
    main(["extract", *args])
    main(["verify", *args])
    vital_dir = Path(get_written_versions(workspace, RAW_CONFIG)["vital"].files.path)
    largest_file = max(
        vital_dir.glob("*.parquet"), key=lambda file: file.stat().st_size
    )
    shutil.copy(largest_file, vital_dir / "again.parquet")
    with pytest.raises(SystemExit, match="written: vital$"):
        main(["verify", *args])


def test_failed_publish_preserves_existing_tables_and_statistics(spark, tmp_path):
    df = spark.range(6).selectExpr(
        "id AS stay_id", "0 AS max_bin", "string(id % 2) AS split"
    )
    old, new = (written(df.limit(n), tmp_path, partition_by=["split"]) for n in (4, 6))
    publish_tables(spark, {"first": old, "second": old}, "kept")
    unreadable = replace(new, record=new.record | {"partition_by": ["absent"]})
    with pytest.raises(AnalysisException, match="absent"):
        publish_tables(spark, {"first": new, "second": unreadable}, "kept")
    remaining_tables = spark.catalog.listTables("kept", "first*|second*")
    assert [table.name for table in remaining_tables] == ["first", "second"]
    assert spark.table("kept.first").count() == 4 and fits_broadcast(
        spark.table("kept.first")
    )
    publish_tables(spark, {"first": new}, "kept")
    assert spark.table("kept.first").filter("split = '1'").count() == 3
    assert old.table().count() == 4


def test_lab_result_joins_to_both_overlapping_stays_of_readmitted_patient(
    spark, tmp_path
):
    first_stay = ward.TABLES["icustay_detail"][0]
    readmission = {
        "stay_id": 10,
        "icustay_seq": None,
        "icu_outtime": ward.START + timedelta(days=365),
    }
    tables = ward.TABLES | {"icustay_detail": [first_stay, first_stay | readmission]}
    sources = ParquetSources(spark, write_sources(tmp_path, tables))
    for first_only, stay_ids in ((True, [1]), (False, [1, 10])):
        panels_df = CentreAdapter(
            sources, ExtractConfig(first_only=first_only, los_max=8760)
        ).lab_panels()
        assert collect_sorted(
            panels_df.filter("variable = 'sodium'"), "stay_id"
        ) == list(zip(stay_ids))
