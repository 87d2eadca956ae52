"""Cache source stages so that resumed or repeated runs do not rescan the raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from staygrid.centre.adapter import CentreAdapter
from staygrid.config import ExtractConfig
from staygrid.functions.constants import create_lookup_table, isin_literals
from staygrid.layout import VARIABLES
from staygrid.network.adapter import NetworkAdapter
from staygrid.operators.merges import MergeError, get_terminal_variables
from staygrid.operators.sets import union_tagged
from staygrid.sources.adapter import Adapter
from staygrid.sources.schemas import CLINICAL_TABLES
from staygrid.sources.tables import content_fingerprint
from staygrid.storage.location import Location
from staygrid.storage.tables import StageStore, settings_key
from staygrid.workspace import Workspace

ADAPTERS = {
    adapter_cls.name: adapter_cls for adapter_cls in (CentreAdapter, NetworkAdapter)
}


def open_source(
    workspace: Workspace, config: ExtractConfig, force: bool = False
) -> Adapter:
    """Create the configured source adapter with a stage cache keyed by its settings and inputs."""
    source = ADAPTERS[config.source](workspace.sources, config)
    fingerprints = workspace.sources.fingerprint(
        [*CLINICAL_TABLES[config.source], "concept_rules"]
    )
    fingerprints |= {
        setting: content_fingerprint(df) for setting, df in source.user_tables.items()
    }
    if config.id_list:
        fingerprints["id_list"] = Location(
            workspace.spark, config.id_list
        ).fingerprint()
    # Bounds and column order are applied after staging, so edits do not invalidate the cache.
    if source.rule_files and source.uses_cultures:
        fingerprints["culture_sites"] = settings_key(source.rule_files.culture_sites)
    if config.variable_merges:
        _validate_merge_targets(
            get_terminal_variables(source.user_tables["variable_merges"])
        )
    settings = {**config.stage_settings(), "inputs": fingerprints}
    source.store = StageStore(workspace.cache / config.source, settings, force)
    return source


def _validate_merge_targets(variables: DataFrame) -> None:
    if unknown_target := variables.filter(
        ~isin_literals("variable", VARIABLES)
    ).first():
        raise MergeError(
            f"Merges end in {unknown_target.variable}, which the tables have no column for"
        )


def prefetch(source: Adapter, stages: Sequence[str] | None = None) -> DataFrame:
    """Cache the cohort and the given source stages (all by default) and return a report.

    The report lists each stage's row and stay counts, and whether an earlier run had cached it.
    """
    stages = source.source_stages if stages is None else stages
    labels = {"stays": f"{source.name}_cohort"} | {
        name: f"{source.name}_{name}" for name in stages
    }
    cache_status = [
        (label, source.store.find(name) is not None) for name, label in labels.items()
    ]
    source.save("stays")
    source.save(*stages)

    stay_ids = {
        label: source.store.find(name).select("stay_id")
        for name, label in labels.items()
    }
    stage_counts = (
        union_tagged("stage", stay_ids)
        .groupBy("stage")
        .agg(count("*").alias("n_rows"), count_distinct("stay_id").alias("n_stays"))
    )
    return (
        create_lookup_table(
            source.sources.spark, cache_status, stage="string", reused="boolean"
        )
        .join(stage_counts, "stage", "left")
        .select("stage", "n_rows", "n_stays", "reused")
        .fillna(0)
    )
