"""Incrementally update the live tables from the files in `data_dir` and return them.

Subsequent calls resume from the stored table and read only newly added files.
"""

from pyspark.sql import DataFrame, SparkSession

from staygrid.centre.adapter import CentreAdapter
from staygrid.config import MORTALITY_24H
from staygrid.datasets.compiled import TaskData
from staygrid.network.adapter import NetworkAdapter
from staygrid.sources.schemas import CLINICAL_TABLES
from staygrid.storage.location import Location
from staygrid.storage.tables import settings_key
from staygrid.streaming.labs import LabResults
from staygrid.streaming.late_entries import BIN_KEY, HourlyBins, is_late_entry
from staygrid.workspace import Workspace

# Approximate input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def _folder(
    workspace: Workspace, name: str, stream_table: str, *static_tables: str
) -> Location:
    """Return a live table's directory. Any input change other than a stream append yields a new one."""
    sources = workspace.sources
    non_appendable_tables = [] if sources.can_grow(stream_table) else [stream_table]
    fingerprint = sources.fingerprint(
        [*non_appendable_tables, *static_tables, "concept_rules"]
    )
    return workspace.output / "live" / name / settings_key(fingerprint)


def _read_stream(workspace: Workspace, table: str) -> DataFrame:
    cores = workspace.spark.sparkContext.defaultParallelism
    return workspace.sources.stream(
        table, maxBytesPerTrigger=cores * BATCH_BYTES_PER_CORE
    )


def stream_lab_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's current lab results, applying revisions as upserts or deletes."""
    workspace = Workspace.open(spark, data_dir)
    table_dir = _folder(workspace, "lab_results", "unit_lab", "unit_patient")
    return LabResults(table_dir, NetworkAdapter(workspace.sources)).catch_up(
        _read_stream(workspace, "unit_lab")
    )


def late_chart_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly bins from on-time chart events, then merge in late-arriving events.

    old_mean and old_n hold each row's values from before the merge.
    """
    workspace = Workspace.open(spark, data_dir)
    chart_df = workspace.sources.table("chartevents")
    table = HourlyBins(
        workspace.new_folder("late_chart_merge"), CentreAdapter(workspace.sources)
    )
    table.start(chart_df.filter(~is_late_entry()))
    pre_merge_df = table.read().withColumnsRenamed({"mean": "old_mean", "n": "old_n"})
    table.merge("late", chart_df.filter(is_late_entry()))
    return table.read().join(pre_merge_df, list(BIN_KEY), "left").fillna(0, "old_n")
