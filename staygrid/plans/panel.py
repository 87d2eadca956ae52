"""Join measurements and treatments into a feature panel for one or both sources."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, getbit, lit

from staygrid.config import ExtractConfig
from staygrid.layout import FEATURES, TREATMENTS, VITAL_TYPES
from staygrid.operators.sets import union_tagged
from staygrid.plans.extract import Extract, get_output_store
from staygrid.plans.stages import ADAPTERS, open_source
from staygrid.sources.tables import SourceTables
from staygrid.storage.tables import require_latest_version
from staygrid.workspace import Workspace


def read_hourly_rows(workspace: Workspace, config: ExtractConfig) -> DataFrame:
    """Read the saved vital table joined with its treatment flags and stay demographics."""
    source = open_source(workspace, config)
    folder = get_output_store(workspace, source).folder
    vital_version, flags_version = (
        require_latest_version(folder / name) for name in ("vital", "intervention")
    )
    static_df = source.demographics().drop("max_bin")
    if config.reaches("all"):
        static_df = static_df.join(source.split().select("stay_id", "split"), "stay_id")
    static_df = static_df.repartition(vital_version.record["buckets"], "stay_id")
    return _join_hourly_tables(
        vital_version.in_buckets(), flags_version.in_buckets(), static_df
    )


def read_published_rows(
    spark: SparkSession, database: str, static_columns: Sequence[str]
) -> DataFrame:
    """Read the published vital table joined with its treatment flags and `static_columns`."""
    vital_df, flags_df, static_df = (
        spark.table(f"{database}.{name}") for name in Extract._fields
    )
    return _join_hourly_tables(
        vital_df.drop(*static_columns),
        flags_df.drop("split"),
        static_df.select("stay_id", *static_columns),
    )


def _join_hourly_tables(
    vital_df: DataFrame, flags_df: DataFrame, static_df: DataFrame
) -> DataFrame:
    """Join treatment flags and static columns onto the vital rows.

    Both hourly tables are bucketed by stay, so the wide rows are neither shuffled nor sorted.
    Each bucket's flags are bit-packed into one row per stay and looked up with a hash join.
    """
    flag_types = dict(flags_df.drop("stay_id", "bin").dtypes)
    bitmask_expr = " | ".join(
        f"({name} << {bit})" for bit, name in enumerate(flag_types)
    )
    packed_df = flags_df.groupBy("stay_id").agg(
        expr(
            f"sort_array(collect_list(struct(bin, {bitmask_expr} AS bits))).bits AS flags"
        )
    )
    unpacked_columns = {
        name: getbit(expr("flags[bin]"), lit(bit)).cast(dtype)
        for bit, (name, dtype) in enumerate(flag_types.items())
    }
    stays = packed_df.join(static_df, "stay_id").hint("shuffle_hash")
    return vital_df.join(stays, "stay_id").withColumns(unpacked_columns).drop("flags")


def pack_vitals(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select `leading_columns`, the measurements as a `vitals` array, and any treatment flags."""
    vitals_sql = ", ".join(
        f"double({name})" for name in df.columns if name in VITAL_TYPES
    )
    flag_columns = [name for name in df.columns if name in TREATMENTS]
    return df.selectExpr(
        *leading_columns, f"array({vitals_sql}) AS vitals", *flag_columns
    )


def combine_sources(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union the sources' hourly rows after validating that their feature schemas match."""
    schemas = {source: dict(df.dtypes) for source, df in panels.items()}
    for feature in FEATURES:
        types = {source: schema.get(feature) for source, schema in schemas.items()}
        if None in types.values() or len(set(types.values())) > 1:
            raise ValueError(f"The sources disagree on feature {feature}: {types}")
    return union_tagged("source", panels)


def union_source_bins(sources: SourceTables, config: ExtractConfig) -> DataFrame:
    """Union both sources' binned readings in long format, which allows any merged variable name."""
    adapters = (
        adapter_cls(sources, replace(config, source=name))
        for name, adapter_cls in ADAPTERS.items()
    )
    return union_tagged(
        "source", {adapter.name: adapter.bins() for adapter in adapters}
    )
