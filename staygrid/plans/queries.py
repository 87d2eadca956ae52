"""End-to-end extractions of the tables in `data_dir`. Each writes to the session's workspace."""

from operator import call

from pyspark.sql import DataFrame, SparkSession

from staygrid.config import LEAK_FREE_CONFIG, DEFAULT_CONFIG, ExtractConfig
from staygrid.layout import SOURCES
from staygrid.operators.sets import union_tagged
from staygrid.plans.audit import audit_extract
from staygrid.plans.extract import extract, stage_source, get_written_versions
from staygrid.plans.panel import combine_sources, read_hourly_rows, pack_vitals
from staygrid.plans.stages import open_source, prefetch
from staygrid.plans.standard import get_default_extracts, open_default_source
from staygrid.plans.statistics import resolve_statistics
from staygrid.plans.verification import check_table_integrity
from staygrid.session import run_concurrently
from staygrid.storage.tables import write_table
from staygrid.workspace import Workspace

_CENTRE_KEYS = ("stay_id", "subject_id", "hadm_id", "bin")

SHOCK_GROUP_CONFIG = ExtractConfig(
    patient_group="shock",
    age_min=40,
    los_min=12,
    los_max=480,
    bin_hours=4,
    exit_point="raw",
)
NETWORK_STANDALONE_CONFIG = ExtractConfig(
    source="network", exit_point="impute", remove_outliers=False, normalise_by="own"
)


def centre_extract_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the centre; return the vital table with hourly means and counts as measured."""
    tables = extract(Workspace.open(spark, data_dir), ExtractConfig(exit_point="raw"))
    return pack_vitals(tables.vital, *_CENTRE_KEYS)


def centre_extract_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the centre; return the vital table with implausible hourly means blanked."""
    tables = extract(
        Workspace.open(spark, data_dir), ExtractConfig(exit_point="outlier_removal")
    )
    return pack_vitals(tables.vital, *_CENTRE_KEYS)


def centre_extract_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the centre and save its statistics; return the normalised, gap-free vital table."""
    tables = extract(
        Workspace.open(spark, data_dir), ExtractConfig(exit_point="impute")
    )
    return pack_vitals(tables.vital, *_CENTRE_KEYS)


def centre_extract_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the centre into train, dev and test tables; return all 200 features per hour."""
    workspace = Workspace.open(spark, data_dir)
    extract(workspace, DEFAULT_CONFIG)
    return pack_vitals(
        read_hourly_rows(workspace, DEFAULT_CONFIG), *_CENTRE_KEYS, "split"
    )


def centre_extract_shock_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shock patients aged 40 or older with stays of 12 to 480 hours, in four-hour bins."""
    workspace = Workspace.open(spark, data_dir)
    extract(workspace, SHOCK_GROUP_CONFIG)
    return pack_vitals(
        read_hourly_rows(workspace, SHOCK_GROUP_CONFIG), "stay_id", "bin"
    )


def centre_extract_cultures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the centre with its optional culture columns filled; return the raw vital table."""
    config = ExtractConfig(exit_point="raw", centre_cultures=True)
    return pack_vitals(
        extract(Workspace.open(spark, data_dir), config).vital, *_CENTRE_KEYS
    )


def centre_extract_causal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the centre without look-ahead: statistics of train stays, forward filling only."""
    return pack_vitals(
        extract(Workspace.open(spark, data_dir), LEAK_FREE_CONFIG).vital, *_CENTRE_KEYS
    )


def network_stage_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new cache in two runs, cohort and largest stages first; return its report."""
    cache_dir = Workspace.open(spark, data_dir).new_folder("prefetch").path
    workspace = Workspace.open(spark, data_dir, cache_dir=cache_dir)
    config = ExtractConfig(source="network")
    prefetch(open_source(workspace, config), ["lab_results", "vital_signs"])
    return prefetch(open_source(workspace, config))


def network_extract_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the network; return its vital table, in the same layout as the centre's."""
    config = ExtractConfig(source="network", exit_point="raw")
    return pack_vitals(
        extract(Workspace.open(spark, data_dir), config).vital, "stay_id", "bin"
    )


def network_extract_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all network features, normalised with the centre's statistics so models transfer."""
    workspace = Workspace.open(spark, data_dir)
    config = ExtractConfig(source="network")
    setup_tasks = (
        lambda: resolve_statistics(workspace, open_default_source(workspace, "centre")),
        lambda: stage_source(workspace, config),
    )
    run_concurrently(spark, call, setup_tasks)
    extract(workspace, config)
    return pack_vitals(read_hourly_rows(workspace, config), "stay_id", "bin", "split")


def network_extract_own_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the network using its own statistics and keeping outliers; return the vital table."""
    tables = extract(Workspace.open(spark, data_dir), NETWORK_STANDALONE_CONFIG)
    return pack_vitals(tables.vital, "stay_id", "bin")


def normalisation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each source's mean, standard deviation and outlier counts per variable."""
    workspace = Workspace.open(spark, data_dir)

    def get_source_stats(name: str) -> DataFrame:
        source = open_source(workspace, ExtractConfig(source=name, normalise_by="own"))
        return resolve_statistics(workspace, source).table()

    return union_tagged(
        "source", dict(zip(SOURCES, run_concurrently(spark, get_source_stats, SOURCES)))
    )


def combined_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both sources' hourly features, with age, gender and mortality, as one table."""
    workspace = Workspace.open(spark, data_dir)
    get_default_extracts(workspace, "all")
    panels = {
        name: read_hourly_rows(workspace, ExtractConfig(source=name)).drop(
            "subject_id", "hadm_id"
        )
        for name in SOURCES
    }
    combined_df = write_table(
        combine_sources(panels), workspace.output / "combined_panel"
    )
    return pack_vitals(
        combined_df, "source", "stay_id", "bin", "age", "gender", "mort_hosp"
    )


def extract_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the six raw tables: sizes, stay consistency across tables, and stays without data."""
    extracts = get_default_extracts(Workspace.open(spark, data_dir), "raw")
    audits = {name: audit_extract(tables) for name, tables in extracts.items()}
    return union_tagged("source", audits)


def extract_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the six raw tables still contain the stays and bins that were written."""
    workspace = Workspace.open(spark, data_dir)
    get_default_extracts(workspace, "raw")
    configs = {name: ExtractConfig(source=name, exit_point="raw") for name in SOURCES}
    reports = {
        name: check_table_integrity(get_written_versions(workspace, config))
        for name, config in configs.items()
    }
    return union_tagged("source", reports)
