"""The centre's measurements: vital signs, laboratory panels, other readings and cultures.

Events are joined to `stays` and include the stay's icu_intime for time binning.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from staygrid.functions.categories import recode
from staygrid.functions.numbers import as_flag, nan_to_null, parse_numeric, round_mean
from staygrid.functions.times import time_bin
from staygrid.operators.aggregates import bin_last, pivot_avg, tally_readings
from staygrid.operators.joins import (
    join_events_to_stays,
    aggregate_stay_events,
    prefilter_groups,
)
from staygrid.operators.rules import filter_by_valid_range, has_item
from staygrid.sources.rules import RuleBook
from staygrid.storage.sizes import repartition_by_input_size

VITAL_SIGNS = tuple(
    "heart_rate sbp dbp mbp sbp_ni dbp_ni mbp_ni resp_rate temperature so2 glucose".split()
)
TEMPERATURE_DECIMALS = 2

_READING_COLUMNS = ("stay_id", "icu_intime", "charttime", "kind", "variable", "value")

# The task that aggregates lab results buffers them in two hash tables and a sorter.
_MAX_BUFFERED_RESULTS = 3


def chart_bin(bin_hours: int) -> Column:
    return time_bin("charttime", "icu_intime", bin_hours)


def extract_chart_entries(chartevents: DataFrame, rules: RuleBook) -> DataFrame:
    """Return valid chart entries in standard units, parsing 'chart_extra' values from text.

    An entry produces one row per matching rule; for example, a cuff pressure maps to two variables.
    """
    should_parse = (
        has_item(rules.of_kind("chart_extra")) & nan_to_null("valuenum").isNotNull()
    )
    value_exprs = {
        "vital": col("valuenum"),
        "chart_single": col("valuenum"),
        "chart_extra": when(should_parse, parse_numeric(col("value"))),
    }
    valid = filter_by_valid_range(chartevents, value_exprs, rules, "itemid")
    return valid.select("stay_id", "charttime", "kind", "variable", "value")


def vital_signs(chartevents: DataFrame, stays: DataFrame, rules: RuleBook) -> DataFrame:
    """Return one row per stay and chart time, with the mean of each vital sign's valid entries."""
    entries = extract_chart_entries(chartevents, rules.of_kind("vital"))
    return (
        aggregate_stay_events(
            entries, stays, partial(pivot_avg, variables=VITAL_SIGNS), chartevents
        )
        .withColumn("temperature", round_mean("temperature", TEMPERATURE_DECIMALS))
        .select("stay_id", "icu_intime", "charttime", *VITAL_SIGNS)
    )


def chart_readings(
    chartevents: DataFrame, stays: DataFrame, rules: RuleBook
) -> DataFrame:
    """Return chart entries other than vital signs."""
    entries = extract_chart_entries(
        chartevents, rules.of_kind("chart_single", "chart_extra")
    )
    return join_events_to_stays(entries, stays, "stay_id", source=chartevents).select(
        *_READING_COLUMNS
    )


def chart_tallies(
    chartevents: DataFrame, stays: DataFrame, rules: RuleBook
) -> DataFrame:
    """Aggregate `vital_signs` and `chart_readings` to sums and counts per chart time in one scan."""
    agg_fn = partial(tally_readings, kind="vital", variables=VITAL_SIGNS)
    entries = extract_chart_entries(chartevents, rules)
    return round_temperatures(
        aggregate_stay_events(entries, stays, agg_fn, chartevents)
    )


def round_temperatures(aggregates: DataFrame) -> DataFrame:
    """Round `total` for `averaged` temperature rows to match `vital_signs`."""
    is_temperature = expr("averaged AND variable = 'temperature'")
    rounded = when(is_temperature, round_mean("total", TEMPERATURE_DECIMALS))
    return aggregates.withColumn("total", rounded.otherwise(col("total")))


def lab_results(labevents: DataFrame, stays: DataFrame, rules: RuleBook) -> DataFrame:
    """Return `lab_panels` and `lab_readings` rows from a single scan, distinguished by `kind`."""
    should_parse = has_item(rules.of_kind("lab_extra")) & (nan_to_null("valuenum") > 0)
    value_exprs = {
        "panel": col("valuenum"),
        "lab_extra": when(should_parse, parse_numeric(col("text"))),
    }
    # Panel results are grouped by specimen. Other results are only deduplicated.
    group_keys = {
        "specimen_id": expr("if(kind = 'panel', specimen_id, NULL)"),
        **{
            f"same_{name}": expr(f"if(kind = 'panel', NULL, {name})")
            for name in ("hadm_id", "charttime", "rule", "text", "valueuom")
            if rules.of_kind("lab_extra")
        },
    }
    id_cols = ("subject_id", "hadm_id", "charttime")
    # A specimen takes its admission from one of its rows, so specimens with no admission in the
    # cohort can be filtered out early.
    candidates = prefilter_groups(labevents, stays, "hadm_id", "specimen_id")
    valid = filter_by_valid_range(
        candidates.withColumnRenamed("value", "text"), value_exprs, rules, "itemid"
    )
    # Repartition first: duplicates are rare, so map-side aggregation would buffer a whole split.
    results = (
        repartition_by_input_size(
            valid.withColumns(group_keys), *group_keys, held=_MAX_BUFFERED_RESULTS
        )
        .groupBy(*group_keys, "kind", "variable")
        .agg(*(F.max(name).alias(name) for name in ("value", *id_cols)))
        .withColumns(
            {
                name: F.max(name).over(Window.partitionBy(*group_keys))
                for name in id_cols
            }
        )
    )
    patient_stays = stays.withColumnRenamed("subject_id", "patient")
    joined = join_events_to_stays(
        results, patient_stays, "hadm_id", carry=["patient"], source=labevents
    )
    return joined.filter("kind <> 'panel' OR subject_id = patient")


def lab_panels(labevents: DataFrame, stays: DataFrame, rules: RuleBook) -> DataFrame:
    """Return the maximum valid result per specimen and variable.

    If a specimen's rows conflict on patient, admission or time, the maximum of each is used.
    """
    return lab_results(labevents, stays, rules.of_kind("panel")).select(
        "stay_id", "icu_intime", "specimen_id", "charttime", "variable", "value"
    )


def lab_readings(labevents: DataFrame, stays: DataFrame, rules: RuleBook) -> DataFrame:
    """Return positive-valued non-panel lab results, parsed from text and deduplicated."""
    return lab_results(labevents, stays, rules.of_kind("lab_extra")).select(
        *_READING_COLUMNS
    )


def culture_bins(
    labevents: DataFrame, stays: DataFrame, rules: RuleBook, bin_hours: int
) -> DataFrame:
    """Return the latest culture site and findings for each bin with a microbiology record."""
    sites = rules.of_kind("specimen_site").targets_by_code()
    findings = {
        "site": recode(col("spec_type_desc"), sites),
        "screen": as_flag(col("test_name").contains("SCREEN")),
        "positive_culture": as_flag(col("org_name") != "NEGATIVE"),
        "has_sensitivity": as_flag(isnotnull("interpretation")),
    }
    cultures = (
        labevents.filter("spec_type_desc IS NOT NULL")
        .groupBy("subject_id", "charttime")
        .agg(*(F.max(finding).alias(name) for name, finding in findings.items()))
    )
    binned = join_events_to_stays(cultures, stays, "subject_id").withColumn(
        "bin", chart_bin(bin_hours)
    )
    return bin_last(binned, "charttime", list(findings))
