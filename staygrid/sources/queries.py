"""Validation queries for the source tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from staygrid.sources.inventory import STANDARD_PROBES, probe_tables
from staygrid.workspace import Workspace


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source table is readable and has the required columns."""
    workspace = Workspace.open(spark, data_dir)
    return probe_tables(
        workspace.sources, STANDARD_PROBES, workspace.new_folder("inventory")
    )
