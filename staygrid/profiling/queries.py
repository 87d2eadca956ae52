"""Profiling queries for the source tables in `data_dir` and the extraction outputs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from staygrid.config import BENCHMARK_TASKS
from staygrid.functions.categories import age_band
from staygrid.layout import SOURCES, TREATMENTS
from staygrid.operators.intervals import rasterize_intervals
from staygrid.operators.sets import union_tagged
from staygrid.plans.stages import ADAPTERS
from staygrid.plans.standard import open_default_source
from staygrid.profiling import (
    admissions,
    columns,
    coverage,
    flow,
    items,
    outcomes,
    stays,
)
from staygrid.session import checkpoint, run_concurrently
from staygrid.sources.named_tables import open_sources
from staygrid.sources.schemas import CLINICAL_TABLES
from staygrid.sources.tables import SourceTables
from staygrid.storage.tables import StageStore
from staygrid.workspace import Workspace

KEY_COLUMNS = {
    "admissions": ("hadm_id", "subject_id"),
    "icustay_detail": ("stay_id", "hadm_id", "subject_id"),
    "chartevents": ("stay_id",),
    "labevents": ("specimen_id",),
    "unit_patient": ("patientunitstayid", "hospitalid"),
    "nursecharting": ("patientunitstayid",),
}
CATEGORY_COLUMNS = {
    "admissions": (
        "admission_type",
        "admission_location",
        "discharge_location",
        "insurance",
        "language",
        "marital_status",
        "race",
        "gender",
        "anchor_year_group",
    ),
    "unit_patient": (
        "gender",
        "ethnicity",
        "hospitaladmitsource",
        "unitdischargelocation",
    ),
}
ID_COLUMNS = ("stay_id", "subject_id", "hadm_id", "hospitalid")
ITEM_TABLES = ("chartevents", "labevents")
SOURCE_TABLES = tuple(table for source in SOURCES for table in CLINICAL_TABLES[source])

ADVERSE_OUTCOMES = ("death_in_icu", "sepsis", "invasive_vent", "crrt")
SHARED_OUTCOMES = ("hospital_expire_flag", "death_in_icu", "invasive_vent", "crrt")
CENTRE_OUTCOMES = (*SHARED_OUTCOMES, "sepsis", "noninvasive_vent", "ventilation")

# Cap length of stay in histograms so that a few outliers do not compress the distribution.
MAX_DISPLAYED_LOS_DAYS = 30


def _select_table_columns(
    sources: SourceTables, table_columns: dict[str, tuple[str, ...]]
) -> dict[str, DataFrame]:
    return {
        table: sources.table(table).select(*names)
        for table, names in table_columns.items()
    }


def _build_centre_summary(sources: SourceTables) -> DataFrame:
    tables = map(sources.table, ("icustay_detail", "admissions", "treatment_events"))
    return stays.build_centre_summary(*tables, sources.rules)


def _build_network_summary(sources: SourceTables) -> DataFrame:
    return stays.build_network_summary(
        sources.table("unit_patient"), sources.table("unit_treatments")
    )


def _materialize_summary(
    workspace: Workspace,
    source: str,
    build: Callable[[SourceTables], DataFrame],
    refresh: bool,
) -> DataFrame:
    fingerprint = workspace.sources.fingerprint(
        [*CLINICAL_TABLES[source], "concept_rules"]
    )
    store = StageStore(
        workspace.output / source / "summary", {"inputs": fingerprint}, refresh
    )
    return store.materialize("stays", lambda: build(workspace.sources))


def _load_comparable_stays(sources: SourceTables) -> dict[str, DataFrame]:
    return stays.build_comparable_stays(
        sources.table("icustay_detail"), sources.table("unit_patient")
    )


def _build_static_tables(sources: SourceTables) -> dict[str, DataFrame]:
    return {
        name: ADAPTERS[name](sources).static().drop(*ID_COLUMNS) for name in SOURCES
    }


def _cap_length_of_stay(measures: DataFrame, max_los_days: float | None) -> DataFrame:
    if max_los_days is None:
        return measures
    exceeds_cap = (
        f"measure = 'los_days' AND value > {max_los_days}D AND NOT isnan(value)"
    )
    return measures.withColumn(
        "value", expr(f"if({exceeds_cap}, {max_los_days}D, value)")
    )


def centre_stay_summary(
    spark: SparkSession, data_dir: str, refresh: bool = False
) -> DataFrame:
    """Return all centre stays with outcomes, materialized once and reused unless refreshed."""
    return _materialize_summary(
        Workspace.open(spark, data_dir), "centre", _build_centre_summary, refresh
    )


def network_stay_summary(
    spark: SparkSession, data_dir: str, refresh: bool = False
) -> DataFrame:
    """Return all network stays with outcomes, materialized once and reused unless refreshed."""
    return _materialize_summary(
        Workspace.open(spark, data_dir), "network", _build_network_summary, refresh
    )


def outcome_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of death, sepsis, ventilation and renal replacement per source."""
    sources = open_sources(spark, data_dir)
    # The network records invasive ventilation only.
    network = _build_network_summary(sources).withColumnRenamed(
        "ventilation", "invasive_vent"
    )
    rates = {
        "centre": outcomes.compute_prevalence(
            _build_centre_summary(sources), CENTRE_OUTCOMES
        ),
        "network": outcomes.compute_prevalence(network, SHARED_OUTCOMES),
    }
    return union_tagged("source", rates)


def yearly_ventilation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centre's stay counts and ventilation rates by ICU admission year."""
    sources = open_sources(spark, data_dir)
    tables = map(sources.table, ("icustay_detail", "treatment_events"))
    flagged = stays.add_centre_support_flags(*tables, sources.rules)
    flagged = flagged.withColumnRenamed("ventilation", "any_vent")
    trend = outcomes.compute_yearly_trend(
        flagged, "icu_intime", ["invasive_vent", "any_vent"]
    )
    return trend.withColumnRenamed("year", "icu_year")


def outcome_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the centre's adverse outcomes."""
    summary = _build_centre_summary(open_sources(spark, data_dir))
    return outcomes.compute_correlation_matrix(
        summary, ["hospital_expire_flag", *ADVERSE_OUTCOMES]
    )


def adverse_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the centre's stays by number of adverse outcomes."""
    summary = _build_centre_summary(open_sources(spark, data_dir))
    outcome_counts = summary.selectExpr(f"{' + '.join(ADVERSE_OUTCOMES)} AS n_outcomes")
    distribution = columns.compute_count_distribution(outcome_counts, "n_outcomes")
    return distribution.selectExpr("n_outcomes", "n AS n_stays", "pct", "pct_at_least")


def stays_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the centre's patients by number of ICU stays, with the percentage who have more."""
    icustays = open_sources(spark, data_dir).table("icustay_detail")
    stay_counts = icustays.groupBy("subject_id").agg(count("*").alias("n_stays"))
    distribution = columns.compute_count_distribution(stay_counts, "n_stays")
    return distribution.selectExpr("n_stays", "n AS n_patients", "pct", "pct_more")


def source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare age, ICU length of stay and gender distribution between the two sources."""
    return stays.compare_sources(_load_comparable_stays(open_sources(spark, data_dir)))


def age_los_histograms(
    spark: SparkSession,
    data_dir: str,
    max_los_days: float | None = MAX_DISPLAYED_LOS_DAYS,
) -> DataFrame:
    """Compute histograms and densities of age and ICU length of stay for both sources.

    Length of stay is capped at `max_los_days`; pass None to disable the cap.
    """
    measures = stays.unpivot_stay_measures(
        _load_comparable_stays(open_sources(spark, data_dir))
    )
    measures = _cap_length_of_stay(measures, max_los_days)
    return columns.compute_histogram(
        measures, ["source", "measure"], {"age": 40, "los_days": 60}
    )


def admissions_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the centre's hospital admissions."""
    return admissions.summarise_dataset(
        open_sources(spark, data_dir).table("admissions")
    )


def admission_histograms(
    spark: SparkSession,
    data_dir: str,
    max_los_days: float | None = MAX_DISPLAYED_LOS_DAYS,
) -> DataFrame:
    """Compute histograms of patient age and hospital length of stay at the centre.

    Length of stay is capped at `max_los_days`; pass None to disable the cap.
    """
    admissions_df = open_sources(spark, data_dir).table("admissions")
    ages = admissions.aggregate_patients(admissions_df).selectExpr(
        "'age' AS measure", "anchor_age AS value"
    )
    los = _cap_length_of_stay(
        admissions.get_lengths_of_stay(admissions_df), max_los_days
    )
    return columns.compute_histogram(
        los.unionByName(ages), ["measure"], {"age": 50, "los_days": 50}
    )


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre's 20 most frequent diagnoses by title."""
    sources = open_sources(spark, data_dir)
    return admissions.get_top_diagnosis_titles(
        sources.table("admissions"), sources.table("concept_rules"), k=20
    )


def mortality_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-hospital mortality by age band, admission type and insurance."""
    dimensions = {
        "age_band": age_band(col("anchor_age")),
        "admission_type": col("admission_type"),
        "insurance": col("insurance"),
    }
    admissions_df = open_sources(spark, data_dir).table("admissions")
    rates = outcomes.compute_rate_by_group(
        admissions_df, dimensions, "hospital_expire_flag"
    )
    return rates.withColumnsRenamed({"n": "n_admissions", "pct": "mortality_pct"})


def column_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in every column of the ten clinical tables."""
    sources = open_sources(spark, data_dir)
    profiles = {
        name: columns.profile_missing_values(sources.table(name))
        for name in SOURCE_TABLES
    }
    return union_tagged("table_name", profiles).drop("position", "data_type")


def table_summary(spark: SparkSession, data_dir: str, n_rows: int = 3) -> DataFrame:
    """Return types, missing values and a deterministic preview of the clinical and static tables."""
    sources = open_sources(spark, data_dir)
    static_builders = {
        f"{name}_static_table": ADAPTERS[name](sources).static for name in SOURCES
    }

    def summarise_table(name: str) -> DataFrame:
        table = (
            checkpoint(static_builders[name]())
            if name in static_builders
            else sources.stored(name)
        )
        return columns.profile_missing_values(table).join(
            columns.preview_columns(table, n_rows), "column_name"
        )

    names = [*SOURCE_TABLES, *static_builders]
    return union_tagged(
        "table_name", dict(zip(names, run_concurrently(spark, summarise_table, names)))
    )


def key_granularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's grain: distinct keys, uniqueness and rows per key."""
    return columns.key_granularity(
        _select_table_columns(open_sources(spark, data_dir), KEY_COLUMNS)
    )


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values per categorical column of admissions and network stays."""
    sources = open_sources(spark, data_dir)
    profile = columns.categorical_profile(
        _select_table_columns(sources, CATEGORY_COLUMNS), k=10
    )
    return profile.filter("place IS NOT NULL").drop("missing_pct")


def static_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of both static tables, with exact quartiles and missing rates."""
    profile = columns.numeric_profile(
        _build_static_tables(open_sources(spark, data_dir))
    )
    return profile.withColumnRenamed("table_name", "source")


def static_categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing rate and top three values of each string column in both static tables."""
    categorical_tables = {
        source: table.select(
            *(name for name, dtype in table.dtypes if dtype == "string")
        )
        for source, table in _build_static_tables(open_sources(spark, data_dir)).items()
    }
    return columns.categorical_profile(categorical_tables, k=3).withColumnRenamed(
        "table_name", "source"
    )


def intervention_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of hours and stays covered by each treatment, per source."""
    sources = open_sources(spark, data_dir)
    profiles = {}
    for name in SOURCES:
        source = ADAPTERS[name](sources)
        grid = source.stays().select("stay_id", "max_bin")
        flags = rasterize_intervals(source.intervals(), grid, TREATMENTS)
        profiles[name] = coverage.intervention_coverage(flags)
    return union_tagged("source", profiles)


def vital_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's measurement rate and statistics of its hourly means, per source."""
    workspace = Workspace.open(spark, data_dir)
    adapters = run_concurrently(
        spark, lambda name: open_default_source(workspace, name, "bins"), SOURCES
    )
    profiles = {a.name: coverage.vital_coverage(a.bins(), a.stays()) for a in adapters}
    return union_tagged("source", profiles)


def culture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage of the 17 culture columns per source, including the centre's optional ones."""
    sources = open_sources(spark, data_dir)
    adapters = (ADAPTERS[name](sources) for name in SOURCES)
    profiles = {
        a.name: coverage.culture_coverage(a.culture_bins(), a.stays()) for a in adapters
    }
    return union_tagged("source", profiles)


def population_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stays remaining after each cohort criterion, in each split and in the five tasks."""
    workspace = Workspace.open(spark, data_dir)
    adapters = run_concurrently(
        spark, lambda name: open_default_source(workspace, name), SOURCES
    )
    flows = {
        source.name: flow.population_flow(source, BENCHMARK_TASKS)
        for source in adapters
    }
    return union_tagged("source", flows)


def approx_item_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw item's quartiles and tails, for reviewing valid ranges and outlier bounds."""
    sources = open_sources(spark, data_dir)
    profiles = {
        name: items.estimate_item_quantiles(sources.table(name)) for name in ITEM_TABLES
    }
    return union_tagged("table_name", profiles)


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per raw item, to find common items that no rule uses."""
    sources = open_sources(spark, data_dir)
    profiles = {
        name: items.estimate_item_coverage(sources.table(name), sources.rules)
        for name in ITEM_TABLES
    }
    return union_tagged("table_name", profiles)
