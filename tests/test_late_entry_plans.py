"""Query plan tests for table scans and join strategies when merging late-arriving entries."""

import re

from pyspark.sql import DataFrameWriter

from staygrid.centre.adapter import CentreAdapter
from staygrid.storage.location import Location
from staygrid.streaming.late_entries import HourlyBins
from tests.test_query_plans import count_table_scans


def test_merge_scans_cohort_and_labs_once_without_broadcasting_bins(
    spark, ward_workspace, tmp_path, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    table = HourlyBins(
        Location(spark, str(tmp_path)), CentreAdapter(ward_workspace.sources)
    )
    events_df = ward_workspace.sources.table("chartevents")
    table.start(events_df)
    table.merge("late", events_df)
    plans = capsys.readouterr().out
    assert (
        count_table_scans(plans)["admissions"]
        == count_table_scans(plans)["labevents"]
        == 1
    )
    bin_joins = re.findall(r"(\w+Join)\nLeft keys \[3\]: \[stay_id#\w+, bin#", plans)
    assert bin_joins == ["SortMergeJoin"] * 2
