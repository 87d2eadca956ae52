"""Centre cohort, reading and treatment queries, run directly on `data_dir` with default config."""

from pyspark.sql import DataFrame, SparkSession

from staygrid.centre.adapter import CentreAdapter
from staygrid.centre.cohort import COHORT_COLUMNS, flag_readmission
from staygrid.centre.readings import VITAL_SIGNS
from staygrid.layout import TREATMENTS
from staygrid.operators.cleaning import forward_fill, mask_outliers
from staygrid.operators.intervals import rasterize_intervals
from staygrid.operators.joins import filter_stays_without_events
from staygrid.sources.named_tables import open_sources


def centre_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adults' first ICU stays lasting 1-10 days, with mortality and readmission flags."""
    return CentreAdapter(open_sources(spark, data_dir)).static().select(*COHORT_COLUMNS)


def centre_static_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort with its 17 comorbidity flags and anchor year group."""
    return CentreAdapter(open_sources(spark, data_dir)).static()


def centre_disease_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays with sepsis, respiratory failure, shock, heart failure or chronic lung disease."""
    return CentreAdapter(open_sources(spark, data_dir)).disease_groups()


def icu_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's next ICU stay and 30-day readmission flags."""
    return flag_readmission(open_sources(spark, data_dir).table("icustay_detail"))


def centre_vital_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated vital signs in standard units, one row per stay and chart time."""
    return CentreAdapter(open_sources(spark, data_dir)).vital_signs().drop("icu_intime")


def centre_lab_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chemistry, blood gas, CBC, coagulation, enzyme and marker results per specimen."""
    return CentreAdapter(open_sources(spark, data_dir)).lab_panels().drop("icu_intime")


def centre_extra_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coma scores, urine, weight, ventilator settings and other chart or lab readings."""
    adapter = CentreAdapter(open_sources(spark, data_dir))
    return (
        adapter.chart_readings().unionByName(adapter.lab_readings()).drop("icu_intime")
    )


def centre_hourly_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and count of all readings per stay, hour and variable."""
    return CentreAdapter(open_sources(spark, data_dir)).bins()


def centre_culture_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest culture site and findings for each hour with a microbiology record."""
    return CentreAdapter(open_sources(spark, data_dir)).culture_bins()


def centre_fluid_boluses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return infusions that qualify as colloid or crystalloid boluses by rate or volume."""
    return CentreAdapter(open_sources(spark, data_dir)).fluid_boluses()


def centre_treatment_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's treatment intervals, clipped to the stay."""
    return CentreAdapter(open_sources(spark, data_dir)).intervals()


def centre_antibiotic_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active antibiotic and route for each hour."""
    return CentreAdapter(open_sources(spark, data_dir)).antibiotic_bins()


def centre_intervention_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 16 treatment flags for every hour of every cohort stay."""
    adapter = CentreAdapter(open_sources(spark, data_dir))
    stays = adapter.stays().select("stay_id", "max_bin")
    return rasterize_intervals(adapter.intervals(), stays, TREATMENTS)


def centre_unventilated_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort stays with no ventilation, the control group for ventilation studies."""
    adapter = CentreAdapter(open_sources(spark, data_dir))
    return filter_stays_without_events(
        adapter.demographics(), adapter.intervals().filter("treatment = 'vent'")
    )


def forward_filled_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill hourly vital sign means after masking outliers, with no lookahead.

    `hours_since` is the time elapsed since the value was observed.
    """
    adapter = CentreAdapter(open_sources(spark, data_dir))
    observed = mask_outliers(adapter.bins_of(VITAL_SIGNS), adapter.bounds)
    filled = forward_fill(observed, adapter.stays())
    return filled.selectExpr(
        "stay_id", "variable", "bin", "value", "bins_since AS hours_since"
    )
