import csv
from datetime import datetime

from staygrid.__main__ import main
from staygrid.sources.csv_files import ADMISSION_EXPORT_COLUMNS, load_admissions
from staygrid.sources.queries import source_inventory
from tests import ward
from tests.support import collect_sorted, write_sources


def test_load_admissions_preserves_special_characters_and_nulls_invalid_dates(
    spark, tmp_path
):
    # Synthetic strings covering CSV parsing edge cases.
    texts = [
        'a, "b"',
        "back\\slash\\",
        "a\nb",
        "a\r\nb",
        " padded ",
        "NULL",
        "Zoë",
        "#1",
    ]
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, ADMISSION_EXPORT_COLUMNS[::-1], lineterminator="\n"
        )
        writer.writeheader()
        timestamps = {
            "admittime": "2021-03-14 02:30:00",
            "dischtime": "2021-03-13 14:30:00",
        }
        for hadm_id, text in enumerate([*texts, ""]):
            writer.writerow(
                {
                    "hadm_id": hadm_id,
                    "language": text,
                    "edregtime": "unknown",
                    **timestamps,
                }
            )
    admissions_df = load_admissions(spark, str(tmp_path / "export.csv"), line_end="\n")
    columns = (
        "hadm_id",
        "language",
        "admittime",
        "edregtime",
        "admit_year",
        "los_days",
    )
    assert collect_sorted(admissions_df, *columns) == [
        (hadm_id, text, datetime(2021, 3, 14, 2, 30), None, 2021, -0.5)
        for hadm_id, text in enumerate([*texts, None])
    ]


def test_source_inventory_reports_failed_probes_as_rows(spark, tmp_path):
    data_dir = write_sources(tmp_path, ward.TABLES)
    (tmp_path / "unit_lab.parquet").write_text("deliberately not Parquet")
    inventory = {
        probe: rest for probe, *rest in source_inventory(spark, data_dir).collect()
    }
    assert len(inventory) == 15
    assert inventory["chartevents"] == ["YES", 10, ""]
    assert inventory["labevents"] == ["YES", 4, ""]
    assert inventory["microlab"] == ["YES", 0, ""]
    assert inventory["culture"] == ["NO", 0, "Table not found"]
    assert inventory["old_icustay_detail"] == ["NO", 0, "Column not found: ethnicity"]
    assert inventory["unit_lab"][2].startswith("Table not readable")


def test_cli_runs_query(spark, ward_dir, tmp_path):
    main(["run", "network_cohort", ward_dir, "--save", str(tmp_path / "cohort")])
    assert spark.read.parquet(str(tmp_path / "cohort")).count() == 4


def test_cli_forwards_options_to_extract(spark, ward_dir, tmp_path):
    dir_args = [
        "--output-dir",
        str(tmp_path / "out"),
        "--cache-dir",
        str(tmp_path / "cache"),
    ]
    config_args = (
        "--source network --exit-point Raw --los-max 24 --bin-hours 12".split()
    )
    main(["extract", ward_dir, *config_args, *dir_args])
    (static_dir,) = {
        path.parent for path in tmp_path.glob("out/network/raw/*/static/*/*.parquet")
    }
    assert collect_sorted(
        spark.read.parquet(str(static_dir)), "stay_id", "max_bin"
    ) == [(1, 2), (3, 1)]
