"""Network cohort, reading and treatment queries, run on `data_dir` with default settings."""

from pyspark.sql import DataFrame, SparkSession

from staygrid.layout import TREATMENTS
from staygrid.network.adapter import NetworkAdapter
from staygrid.network.diagnoses import match_comorbidity_codes
from staygrid.operators.intervals import rasterize_intervals
from staygrid.sources.named_tables import open_sources


def network_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ICU stays of 1-10 days, excluding known minors, with mortality from status text."""
    return NetworkAdapter(open_sources(spark, data_dir)).stays()


def network_comorbidities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 comorbidity flags for each stay, derived from its diagnosis codes."""
    return NetworkAdapter(open_sources(spark, data_dir)).comorbidities()


def network_comorbidity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's comorbidities using all of its codes, including those the flags miss."""
    sources = open_sources(spark, data_dir)
    return match_comorbidity_codes(sources.table("unit_patient"), sources.rules)


def network_static_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort with comorbidity flags and hospital IDs."""
    return NetworkAdapter(open_sources(spark, data_dir)).static()


def network_disease_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays with sepsis, respiratory or heart failure, shock or chronic lung disease."""
    return NetworkAdapter(open_sources(spark, data_dir)).disease_groups()


def network_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid, non-conflicting result for each lab test."""
    return NetworkAdapter(open_sources(spark, data_dir)).lab_results()


def network_vital_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vital signs parsed and validated from nurse charting text."""
    return NetworkAdapter(open_sources(spark, data_dir)).vital_signs()


def network_bedside_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric coma scores, urine output, weight, venous pressure and tidal volume."""
    return NetworkAdapter(open_sources(spark, data_dir)).bedside_readings()


def network_hourly_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and count of all readings per stay, hour and variable."""
    return NetworkAdapter(open_sources(spark, data_dir)).bins()


def network_culture_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest culture site and findings for each hour with a microbiology row."""
    return NetworkAdapter(open_sources(spark, data_dir)).culture_bins()


def network_drug_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword-matched antibiotic, vasoactive and heparin orders as hourly bin ranges."""
    return NetworkAdapter(open_sources(spark, data_dir)).drug_intervals()


def network_fluid_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans from first to last entry for renal replacement, transfusions and fluids."""
    return NetworkAdapter(open_sources(spark, data_dir)).fluid_spans()


def network_vent_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct ventilation episodes as hourly bin ranges."""
    return NetworkAdapter(open_sources(spark, data_dir)).vent_intervals()


def network_intervention_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 16 treatment flags for every hour of every cohort stay."""
    adapter = NetworkAdapter(open_sources(spark, data_dir))
    stays = adapter.stays().select("stay_id", "max_bin")
    return rasterize_intervals(adapter.intervals(), stays, TREATMENTS)
