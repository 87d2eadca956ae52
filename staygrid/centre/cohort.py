"""Cohort selection, outcomes, readmissions and disease groups for the centre's ICU stays."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from staygrid.config import ExtractConfig
from staygrid.functions.numbers import as_flag
from staygrid.functions.times import days_between, in_period_flag, time_bin
from staygrid.layout import (
    CHRONIC_GROUPS,
    COMORBIDITIES,
    PEEP,
    PEEP_VARIABLES,
    VASOPRESSORS,
)
from staygrid.operators.joins import join_asof_forward
from staygrid.operators.rules import has_item
from staygrid.operators.sets import union_by_name, union_distinct, union_tagged
from staygrid.sources.rules import RuleBook

READMISSION_DAYS = 30

_MIN_ID = -(2**63)

COHORT_COLUMNS = tuple("""
    stay_id subject_id hadm_id gender age race hospital_expire_flag hospstay_seq los_icu admittime
    dischtime icu_intime icu_outtime admission_type insurance deathtime discharge_location
    mort_icu mort_hosp readmission_30 max_bin
    """.split())


def cohort_criteria(config: ExtractConfig) -> dict[str, Column]:
    """Return the ordered inclusion filters, keyed by the subset remaining after each step."""
    is_first = "hospstay_seq = 1 AND icustay_seq = 1"
    return {
        "first_stay": expr(is_first if config.first_only else "true"),
        "adult": expr(
            f"admission_age >= {config.age_min} AND NOT isnan(admission_age)"
        ),
        "cohort": expr(
            f"""icu_outtime - icu_intime >= {config.los_min} * INTERVAL 1 HOUR
            AND icu_outtime - icu_intime <= {config.los_max} * INTERVAL 1 HOUR"""
        ),
    }


def filter_cohort(
    icustays: DataFrame, admissions: DataFrame, config: ExtractConfig
) -> DataFrame:
    """Return the ICU stays that meet the inclusion criteria, with mortality flags.

    Each stay includes its admission's charlson flags and anchor_year_group.
    """
    eligible = icustays.filter(reduce(and_, cohort_criteria(config).values()))
    admission_details = admissions.select(
        "hadm_id",
        "admission_type",
        "insurance",
        "deathtime",
        "discharge_location",
        "charlson",
        "anchor_year_group",
    )
    stays = eligible.join(admission_details, "hadm_id")
    return stays.withColumns(
        {
            "age": stays["admission_age"],
            "mort_icu": in_period_flag("deathtime", "icu_intime", "icu_outtime"),
            "mort_hosp": in_period_flag("deathtime", "admittime", "dischtime"),
            "max_bin": time_bin("icu_outtime", "icu_intime", config.bin_hours),
        }
    )


def flag_readmission(icustays: DataFrame) -> DataFrame:
    """Find each stay's next ICU stay and flag 30-day readmissions.

    The next stay is the earliest-ending of the patient's other stays that start after discharge.
    `returned_30` indicates that it started within 30 days. `readmission_30`, used in the static
    table, also requires the next stay to have a greater stay_id.
    """
    is_readmitted = expr(
        f"next.icu_intime - moment <= INTERVAL {READMISSION_DAYS} DAYS"
    )
    return _find_next_stays(icustays).select(
        "stay_id",
        "subject_id",
        col("next.stay_id").alias("next_stay_id"),
        days_between("moment", "next.icu_intime").alias("gap_days"),
        as_flag(is_readmitted).alias("returned_30"),
        as_flag(is_readmitted & expr("next.stay_id > stay_id")).alias("readmission_30"),
    )


def _find_next_stays(icustays: DataFrame) -> DataFrame:
    """Join each discharge time (`moment`) to its `next` stay: (icu_outtime, stay_id, icu_intime).

    A reversed stay (one that ends before it starts) can match itself. Its actual next stay then
    sorts after it, so it falls back to `second_look`, a match in which reversed candidates are
    keyed by (icu_outtime, stay_id) instead of start time.
    """
    stays = icustays.selectExpr(
        "*",
        "struct(icu_outtime, stay_id, icu_intime) AS stay",
        "(icu_outtime < icu_intime) IS TRUE AS reversed",
    )
    start_keys = ("subject_id", "icu_intime AS moment", f"{_MIN_ID}L AS tie")
    end_keys = (
        "subject_id",
        "icu_outtime AS moment",
        f"if(reversed, stay_id, {_MIN_ID}L) AS tie",
    )
    completed = stays.filter("icu_outtime IS NOT NULL")
    candidates = union_by_name(
        [
            completed.selectExpr(
                *start_keys, "stay AS next", "if(reversed, NULL, stay) AS second_look"
            ),
            completed.filter("reversed").selectExpr(*end_keys, "stay AS second_look"),
        ]
    )
    discharges = stays.selectExpr("stay_id", *end_keys)
    joined = join_asof_forward(discharges, candidates, "subject_id", ["moment", "tie"])
    return joined.withColumn(
        "next", expr("if(next.stay_id = stay_id, second_look, next)")
    )


def build_static_table(stays: DataFrame, icustays: DataFrame) -> DataFrame:
    """Return cohort attributes, comorbidities and readmission flags computed over all ICU stays."""
    readmissions = flag_readmission(icustays).select("stay_id", "readmission_30")
    flags = (f"charlson.{name}" for name in COMORBIDITIES)
    return stays.join(readmissions, "stay_id").select(
        *COHORT_COLUMNS, *flags, "anchor_year_group"
    )


def disease_groups(
    icustays: DataFrame,
    admissions: DataFrame,
    chartevents: DataFrame,
    labevents: DataFrame,
    treatments: DataFrame,
    rules: RuleBook,
) -> DataFrame:
    """Return (stay_id, patient_group) for all stays.

    Filtering on one group prunes the scans for the other groups.
    """

    def build_item_filter(kind: str, *targets: str):
        return has_item(rules.of_kind(kind).for_targets(targets))

    def filter_stays_with_events(*event_dfs: DataFrame) -> DataFrame:
        stay_ids = union_distinct(df.select("stay_id") for df in event_dfs)
        return icustays.join(stay_ids, "stay_id", "left_semi")

    groups = {
        "sepsis_3": icustays.filter("sepsis3"),
        "shock": filter_stays_with_events(
            treatments.filter(build_item_filter("episode", *VASOPRESSORS))
        ),
        "arf": filter_stays_with_events(
            treatments.filter(build_item_filter("episode", "vent")),
            chartevents.filter(build_item_filter("chart_extra", *PEEP_VARIABLES)),
            _filter_stays_with_result(
                icustays, labevents.filter(build_item_filter("lab_extra", PEEP))
            ),
        ),
    }
    for group, comorbidity in CHRONIC_GROUPS.items():
        diagnosed = admissions.filter(col("charlson")[comorbidity] == 1)
        groups[group] = icustays.join(diagnosed, "hadm_id", "left_semi")
    ids_by_group = {group: stays.select("stay_id") for group, stays in groups.items()}
    return union_tagged("patient_group", ids_by_group).select(
        "stay_id", "patient_group"
    )


def _filter_stays_with_result(icustays: DataFrame, results: DataFrame) -> DataFrame:
    """Keep stays where the patient's first result since ICU admission is at or before discharge."""
    times = results.select(
        "subject_id", col("charttime").alias("icu_intime"), "charttime"
    )
    joined = join_asof_forward(
        icustays, times, "subject_id", ["icu_intime"], inclusive=True
    )
    return joined.filter(col("charttime") <= col("icu_outtime"))
