"""Measurements from the network source: lab results, nurse charting text and cultures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from staygrid.functions.categories import recode
from staygrid.functions.constants import isin_literals
from staygrid.functions.numbers import parse_numeric
from staygrid.functions.times import offset_bin
from staygrid.network.treatments import rename_stay_key
from staygrid.operators.aggregates import (
    bin_last,
    drop_conflicts,
    get_latest_revision,
    pivot_avg,
    tally_readings,
    aggregate_value_ranges,
)
from staygrid.operators.joins import join_binned, restrict_to_cohort, screen
from staygrid.operators.rules import filter_by_valid_range
from staygrid.sources.rules import RuleBook
from staygrid.storage.sizes import repartition_by_input_size

VITAL_SIGNS = tuple(
    "heart_rate sbp dbp mbp sbp_ni dbp_ni mbp_ni resp_rate temperature so2".split()
)

# The chart categories whose entries count as vital signs.
VITAL_CATEGORIES = ("Vital Signs", "Scores", "Other Vital Signs and Infusions")

# As in the centre source, a cuff pressure also counts towards the overall blood pressure variable.
CUFF_PRESSURES = {"sbp_ni": "sbp", "dbp_ni": "dbp", "mbp_ni": "mbp"}

SAMPLE_KEYS = ("stay_id", "chartoffset")
REVISION_KEYS = (*SAMPLE_KEYS, "code", "revised")

# The task that selects the latest results runs two aggregations with two hash tables each.
_MAX_BUFFERED_RESULTS = 4


def aggregate_lab_revisions(labs: DataFrame, rules: RuleBook) -> DataFrame:
    """Return one row per revision of a known lab test, with its minimum and maximum result."""
    revisions = (
        rename_stay_key(labs)
        .withColumnRenamed("labname", "code")
        .withColumnRenamed("labresultoffset", "chartoffset")
        .withColumnRenamed("labresultrevisedoffset", "revised")
        .filter(isin_literals("code", rules.of_kind("lab").values("code")))
        .filter("chartoffset >= 0 AND revised IS NOT NULL")
    )
    return aggregate_value_ranges(revisions, REVISION_KEYS, "labresult")


def get_latest_valid_results(revisions: DataFrame, rules: RuleBook) -> DataFrame:
    """Return the latest valid, non-conflicting revision of each lab test.

    If several tests at the same offset map to one variable, the maximum value is used.
    """
    value_by_kind = {"lab": col("result")}
    valid = filter_by_valid_range(
        drop_conflicts(revisions, "result"), value_by_kind, rules, "code"
    )
    # Both remaining aggregations share one shuffle. Its input is already one row per revision.
    repartitioned = repartition_by_input_size(
        valid, *SAMPLE_KEYS, held=_MAX_BUFFERED_RESULTS
    )
    samples = (
        valid.repartition(*SAMPLE_KEYS) if repartitioned is valid else repartitioned
    )
    latest = get_latest_revision(samples, [*SAMPLE_KEYS, "code"], "revised", "result")
    readings = filter_by_valid_range(latest, value_by_kind, rules, "code")
    return readings.groupBy(*SAMPLE_KEYS, "variable").agg(F.max("value").alias("value"))


def vital_signs(charting: DataFrame, stays: DataFrame, rules: RuleBook) -> DataFrame:
    """Return one row per stay, chart offset and entry offset, with the mean of each vital sign."""

    def pivot_vital_signs(df: DataFrame) -> DataFrame:
        valid = _filter_valid_entries(df, rules.of_kind("nurse_vital"))
        return pivot_avg(valid, [*SAMPLE_KEYS, "entryoffset"], VITAL_SIGNS)

    return restrict_to_cohort(rename_stay_key(charting), stays, pivot_vital_signs)


def bedside_readings(
    charting: DataFrame, stays: DataFrame, rules: RuleBook
) -> DataFrame:
    """Extract coma scores, urine output, weight, tidal volume and venous pressure (whole mmHg)."""

    def extract_readings(df: DataFrame) -> DataFrame:
        valid = _filter_valid_entries(df, rules.of_kind("nurse_single"))
        return valid.select(*SAMPLE_KEYS, "variable", "value")

    return restrict_to_cohort(rename_stay_key(charting), stays, extract_readings)


def chart_tallies(charting: DataFrame, rules: RuleBook) -> DataFrame:
    """Sum and count the `vital_signs` and `bedside_readings` values for all stays in one scan."""
    valid = _filter_valid_entries(charting, rules)
    return tally_readings(
        valid, [*SAMPLE_KEYS, "entryoffset"], "nurse_vital", VITAL_SIGNS
    )


def culture_bins(
    microlab: DataFrame, stays: DataFrame, rules: RuleBook, bin_hours: int
) -> DataFrame:
    """Return the latest site and findings for each bin with a culture. Blank findings are null."""
    organism = col("organism")
    sensitivity = col("sensitivitylevel")
    findings = {
        "site": recode(
            col("culturesite"), rules.of_kind("culture_site").targets_by_code()
        ),
        "positive_culture": when(organism == "no growth", 0).when(organism != "", 1),
        "screen": when(col("antibiotic") != "", 1),
        "has_sensitivity": when(sensitivity == "Sensitive", 1).when(
            sensitivity == "Resistant", 0
        ),
    }
    cultures = screen(rename_stay_key(microlab), stays).withColumns(
        {"bin": offset_bin("culturetakenoffset", bin_hours), **findings}
    )
    return filter_to_stay_bins(
        bin_last(cultures, "culturetakenoffset", list(findings)), stays
    )


def filter_to_stay_bins(binned: DataFrame, stays: DataFrame) -> DataFrame:
    """Keep the bins of the given stays from admission to discharge, inclusive."""
    joined = join_binned(binned, stays.select("stay_id", "max_bin"))
    return joined.filter("bin >= 0 AND bin <= max_bin").drop("max_bin")


def _filter_valid_entries(charting: DataFrame, rules: RuleBook) -> DataFrame:
    """Parse and validate chart entries. Only vital signs get category checks and strict parsing."""

    def has_known_code(kind: str) -> Column:
        return isin_literals("code", rules.of_kind(kind).values("code"))

    is_vital = has_known_code("nurse_vital") & isin_literals(
        "category", VITAL_CATEGORIES
    )
    value_by_kind = {
        "nurse_vital": when(is_vital, parse_numeric(col("text"), strict=True)),
        "nurse_single": when(
            has_known_code("nurse_single"), parse_numeric(col("text"))
        ),
    }
    valid = filter_by_valid_range(
        _select_chart_entries(charting), value_by_kind, rules, "code", "code2"
    )
    needs_rounding = "kind = 'nurse_single' AND variable = 'central_venous_pressure'"
    return valid.withColumn("value", expr(f"if({needs_rounding}, round(value), value)"))


def _select_chart_entries(charting: DataFrame) -> DataFrame:
    return (
        rename_stay_key(charting)
        .filter("nursingchartoffset >= 0")
        .selectExpr(
            "stay_id",
            "nursingchartoffset AS chartoffset",
            "nursingchartentryoffset AS entryoffset",
            "nursingchartcelltypecat AS category",
            "nursingchartcelltypevallabel AS code",
            "nursingchartcelltypevalname AS code2",
            "nursingchartvalue AS text",
        )
    )
