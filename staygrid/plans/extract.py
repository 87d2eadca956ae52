"""Extraction entry point for both sources and all exit points."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from staygrid.config import ExtractConfig
from staygrid.layout import TREATMENTS, VITAL_TYPES
from staygrid.operators.cleaning import mask_outliers
from staygrid.operators.grid import choose_bucket_count
from staygrid.operators.intervals import rasterize_intervals
from staygrid.plans.stages import open_source
from staygrid.plans.statistics import (
    load_statistics,
    get_statistics_folder,
    resolve_statistics,
)
from staygrid.plans.verification import build_stay_metrics, verify_written
from staygrid.plans.vitals import build_imputed_rows, build_raw_rows
from staygrid.session import run_concurrently
from staygrid.sources.adapter import Adapter
from staygrid.sources.schemas import CLINICAL_TABLES
from staygrid.storage.publishing import publish_tables
from staygrid.storage.tables import (
    StageStore,
    Version,
    require_latest_version,
    latest_version,
)
from staygrid.workspace import Workspace


class Extract(NamedTuple):
    """The three output tables for a cohort. At exit point 'all', each has a `split` column."""

    vital: DataFrame
    intervention: DataFrame
    static: DataFrame


def extract(
    workspace: Workspace,
    config: ExtractConfig,
    force: bool = False,
    keep_output: bool = False,
    publish_to: str | None = None,
) -> Extract:
    """Extract the configured cohort, write its three tables and return them read from storage.

    Each stage is cached so an interrupted run can resume; `force` rebuilds all stages. The output
    of a completed run is replaced by a new version, or reused if `keep_output` is set. If
    `publish_to` is given, the tables are registered in that database after verifying that they
    contain the same stays.
    """
    if config.reaches("impute") and not config.fits_statistics:
        # Fail fast if the precomputed statistics are missing, since staging can take hours.
        load_statistics(workspace, config)
    source = stage_source(workspace, config, force)
    stats_version = (
        resolve_statistics(workspace, source) if config.reaches("impute") else None
    )
    output = get_output_store(workspace, source, force)
    if not keep_output and all(
        output.find(name) is not None for name in Extract._fields
    ):
        output = get_output_store(workspace, source, force=True)
    buckets = choose_bucket_count(source.stays())
    builders = {
        "vital": lambda: vital_table(source, stats_version, buckets),
        "intervention": lambda: intervention_table(source, buckets),
        "static": lambda: _with_split(source, source.static()),
    }

    def materialize_table(name: str) -> DataFrame:
        return output.materialize(
            name,
            builders[name],
            partition_by=["split"] if config.reaches("all") else [],
            buckets=None if name == "static" else buckets,
            metrics=build_stay_metrics(hourly=name != "static"),
        )

    tables = Extract(
        *run_concurrently(workspace.spark, materialize_table, Extract._fields)
    )
    versions = _get_table_versions(output)
    verify_written(versions)
    if publish_to:
        publish_tables(workspace.spark, versions, publish_to)
    return tables


def read_extract(workspace: Workspace, config: ExtractConfig) -> Extract:
    """Read the tables that an earlier `extract` wrote for these inputs and settings.

    Runs the same validation as `extract`, so tables with mismatched stays are rejected here too.
    """
    versions = get_written_versions(workspace, config)
    verify_written(versions)
    return Extract(*(version.table() for version in versions.values()))


def get_written_versions(
    workspace: Workspace, config: ExtractConfig
) -> dict[str, Version]:
    """Return the latest version of each output table for these inputs and settings."""
    return _get_table_versions(
        get_output_store(workspace, open_source(workspace, config))
    )


def _get_table_versions(output: StageStore) -> dict[str, Version]:
    return {
        name: require_latest_version(output.folder / name) for name in Extract._fields
    }


def stage_source(
    workspace: Workspace, config: ExtractConfig, force: bool = False
) -> Adapter:
    """Run all raw data processing, saving the source stages and the binned readings."""
    # Opening a table validates its schema, so a missing column fails the run before any processing.
    run_concurrently(
        workspace.spark, workspace.sources.table, CLINICAL_TABLES[config.source]
    )
    source = open_source(workspace, config, force)
    source.save("stays")
    optional = {"culture_bins": source.uses_cultures, "split": config.reaches("all")}
    source.save(
        *source.source_stages, *(name for name, enabled in optional.items() if enabled)
    )
    source.save("bins")
    return source


def vital_table(
    source: Adapter, stats_version: Version | None, buckets: int
) -> DataFrame:
    """Build the 184 measurement columns for every bin of every cohort stay, partitioned by stay."""
    stays = _with_split(
        source, source.stays().select("stay_id", *source.other_ids, "max_bin")
    )
    cultures = source.culture_bins() if source.uses_cultures else None
    binned_df, config = source.bins(), source.config
    if config.reaches("outlier_removal"):
        binned_df = mask_outliers(binned_df, source.bounds)
    if config.reaches("impute"):
        hourly_df = build_imputed_rows(
            binned_df,
            cultures,
            stays,
            stats_version.table(),
            config.leading_gaps,
            buckets,
        )
    else:
        hourly_df = build_raw_rows(binned_df, cultures, stays, buckets)
    if source.rule_files:
        key_columns = (name for name in hourly_df.columns if name not in VITAL_TYPES)
        return hourly_df.selectExpr(*key_columns, *source.rule_files.column_order)
    return hourly_df


def intervention_table(source: Adapter, buckets: int) -> DataFrame:
    """Build the 16 treatment flags for every bin of every cohort stay, partitioned by stay."""
    stays = _with_split(source, source.stays().select("stay_id", "max_bin"))
    return rasterize_intervals(source.intervals(), stays, TREATMENTS, buckets)


def get_output_store(
    workspace: Workspace, source: Adapter, force: bool = False
) -> StageStore:
    """Return the store for the output tables, keyed by inputs, settings and statistics."""
    config = source.config
    stats_version = config.reaches("impute") and latest_version(
        get_statistics_folder(workspace, config)
    )
    stats_settings = stats_version.record["settings"] if stats_version else None
    settings = source.settings | {"statistics": stats_settings}
    return StageStore(
        workspace.output / config.source / config.exit_point, settings, force
    )


def _with_split(source: Adapter, stays: DataFrame) -> DataFrame:
    if not source.config.reaches("all"):
        return stays
    return stays.join(source.split().select("stay_id", "split"), "stay_id")
