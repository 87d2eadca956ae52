"""Fit normalisation statistics and save them for reuse by later runs and the other source."""

from dataclasses import replace

from pyspark.sql import DataFrame

from staygrid.config import ExtractConfig
from staygrid.layout import VARIABLES
from staygrid.operators.cleaning import fit_stats
from staygrid.operators.joins import join_binned
from staygrid.sources.adapter import Adapter
from staygrid.storage.location import Location
from staygrid.storage.tables import Version, latest_version, settings_key, write_table
from staygrid.workspace import Workspace


def get_statistics_folder(workspace: Workspace, config: ExtractConfig) -> Location:
    """Return the location of the normalisation statistics used by `config`."""
    if config.statistics_dir:
        return Location(workspace.spark, config.statistics_dir)
    if not config.fits_statistics:
        config = replace(config, source=config.normalise_by, id_list=None)
    key = settings_key(config.statistics_settings())
    return workspace.output / config.source / "statistics" / key


def load_statistics(workspace: Workspace, config: ExtractConfig) -> Version:
    version = latest_version(get_statistics_folder(workspace, config))
    if version is None:
        raise FileNotFoundError(
            f"No statistics in {get_statistics_folder(workspace, config).path}. Extract the centre "
            "with the same settings first, or normalise the network by its own statistics."
        )
    return version


def resolve_statistics(workspace: Workspace, source: Adapter) -> Version:
    """Return the normalisation statistics for a source.

    A source that fits its own statistics recomputes them if they are missing or stale, or if the
    run is forced. Any other source loads precomputed statistics.
    """
    config = source.config
    if config.fits_statistics:
        folder = get_statistics_folder(workspace, config)
        version = latest_version(folder)
        settings = source.store.settings | config.statistics_settings()
        if source.rule_files:
            settings["bounds"] = settings_key(source.bounds)
        if (
            source.store.force
            or version is None
            or version.record["settings"] != settings
        ):
            write_table(_fit_source_stats(source), folder, settings=settings)
    return load_statistics(workspace, config)


def _fit_source_stats(source: Adapter) -> DataFrame:
    binned_df = source.bins()
    if source.config.fit_on == "train":
        binned_df = join_binned(
            binned_df, source.split().filter("split = 'train'"), "left_semi"
        )
    return fit_stats(binned_df, source.bounds, VARIABLES)
