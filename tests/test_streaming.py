"""Test that streaming tables converge to the batch result regardless of how rows arrive."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from staygrid.centre.adapter import CentreAdapter
from staygrid.models.queries import mortality_logistic_model
from staygrid.network.adapter import NetworkAdapter
from staygrid.sources.schemas import SCHEMAS, to_ddl
from staygrid.sources.tables import ParquetSources
from staygrid.storage.location import Location
from staygrid.streaming import late_entries, queries
from staygrid.streaming.labs import LabResults
from staygrid.streaming.late_entries import HourlyBins
from tests.support import arrow_table, assert_matches_definition, frame, collect_sorted
from tests.ward import PULSE, time_at


def make_incremental_source(source_dir: str, data_dir: Path, streamed_table: str):
    """Return a data directory with one empty table and a function that appends half its rows."""
    for name in SCHEMAS.keys() - {streamed_table}:
        (data_dir / f"{name}.parquet").symlink_to(Path(source_dir) / f"{name}.parquet")
    rows = pq.read_table(f"{source_dir}/{streamed_table}.parquet")
    input_dir = data_dir / f"{streamed_table}.parquet"
    input_dir.mkdir()

    def append_batch(index: int) -> None:
        pq.write_table(
            rows.take(list(range(index, rows.num_rows, 2))),
            input_dir / f"{index}.parquet",
        )

    return str(data_dir), append_batch


def append_and_read_stream(spark, data_dir: Path, table: str, rows: list):
    """Append rows to the table as a new Parquet file and return its streaming DataFrame."""
    input_dir = data_dir / f"{table}.parquet"
    input_dir.mkdir(exist_ok=True)
    file = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(to_ddl(SCHEMAS[table]), rows), file)
    return ParquetSources(spark, str(data_dir)).stream(table)


def crash(*_):
    raise InterruptedError


@pytest.mark.parametrize(
    "name, table, streamed",
    [
        ("stream_lab_upsert", LabResults, "unit_lab"),
    ],
)
def test_recovers_from_mid_batch_failure_without_data_loss_or_duplicates(
    spark, messy_dir, tmp_path, monkeypatch, name, table, streamed
):
    data_dir, append_batch = make_incremental_source(messy_dir, tmp_path, streamed)
    run_query = getattr(queries, name)
    append_batch(0)
    assert_matches_definition(run_query(spark, data_dir), name, data_dir)

    append_batch(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, "derive", crash)
        run_query(spark, data_dir)
    assert_matches_definition(run_query(spark, data_dir), name, data_dir)


def test_lab_upsert_keeps_latest_unconflicted_revision_or_deletes_result(
    spark, ward_workspace, tmp_path
):
    table = LabResults(
        Location(spark, str(tmp_path)), NetworkAdapter(ward_workspace.sources)
    )
    revisions = [
        (20, 7.4, [7.4]),
        (10, 7.3, [7.4]),
        (None, 7.0, [7.4]),
        (20, 7.5, [7.3]),
    ]
    for revised_at, result, expected in [*revisions, (10, 7.2, [])]:
        stream_df = append_and_read_stream(
            spark, tmp_path, "unit_lab", [(1, "pH", 5, revised_at, result)]
        )
        assert [
            value for (value,) in collect_sorted(table.catch_up(stream_df), "value")
        ] == expected


def test_late_event_merge_updates_bin_idempotently(
    spark, ward_workspace, tmp_path, monkeypatch
):
    table = HourlyBins(
        Location(spark, str(tmp_path)), CentreAdapter(ward_workspace.sources)
    )
    table.start(ward_workspace.sources.table("chartevents"))
    first_bin, *other_bins = collect_sorted(table.read())
    assert first_bin == (1, 0, "heart_rate", 85.0, 2)

    event = {
        "stay_id": 1,
        "itemid": PULSE,
        "charttime": time_at(minutes=40),
        "valuenum": 120.0,
    }
    late_df = frame(spark, to_ddl(SCHEMAS["chartevents"]), [event])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(late_entries, "_bins", crash)
        table.merge("late", late_df)
    for _ in range(2):
        table.merge("late", late_df)
        assert collect_sorted(table.read()) == [
            (1, 0, "heart_rate", 90.0, 2),
            *other_bins,
        ]
