"""Cohort selection, outcomes, comorbidities and disease groups for the network source."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from staygrid.config import ExtractConfig
from staygrid.functions.categories import recode, status_flag
from staygrid.functions.constants import isin_literals
from staygrid.functions.numbers import parse_numeric
from staygrid.functions.times import offset_bin
from staygrid.layout import CHRONIC_GROUPS, COMORBIDITIES, PEEP, VASOPRESSORS
from staygrid.network.treatments import (
    rename_stay_key,
    clip_to_bins,
    match_drug_orders,
    get_vent_episodes,
)
from staygrid.operators.code_index import CodeIndex
from staygrid.operators.joins import flag_exists, join_binned
from staygrid.operators.rules import label_rows
from staygrid.operators.sets import union_distinct, union_tagged
from staygrid.sources.rules import RuleBook

GENDER_CODES = {"Male": "M", "Female": "F"}

# The source masks ages above 89 with this placeholder.
OLDEST_AGE_TEXT, OLDEST_AGE = "> 89", 90.0

# End-expiratory pressures, in cmH2O, that count as evidence of ventilation.
PEEP_EVIDENCE_RANGE = (0, 30)

_LOS_HOURS_EXPR = "int(round(unitdischargeoffset / 60))"

_STATIC_COLUMNS = tuple("""
    stay_id gender age ethnicity hosp_mort icu_los_hours hospitaladmitoffset
    hospitaldischargeoffset unitdischargeoffset hospitaladmitsource unitdischargelocation
    icu_mort hospitaldischargeyear
    """.split())


def parse_age() -> Column:
    """Parse the age string as a finite number, or return null if it is invalid."""
    years = parse_numeric(col("age"))
    is_finite = F.abs(years) < float("inf")
    return when(col("age") == OLDEST_AGE_TEXT, OLDEST_AGE).when(is_finite, years)


def encode_gender() -> Column:
    return recode(col("gender"), GENDER_CODES, "Other")


def build_cohort_criteria(config: ExtractConfig) -> dict[str, Column]:
    """Build the ordered inclusion criteria, keyed by the population remaining after each step."""
    is_underage = isin_literals("age", map(str, range(config.age_min)))
    los_condition = f"{_LOS_HOURS_EXPR} BETWEEN {config.los_min} AND {config.los_max}"
    return {
        "adult": isnull("age") | ~is_underage,
        "cohort": expr(f"unitdischargeoffset >= 0 AND {los_condition}"),
    }


def filter_cohort(patients: DataFrame, config: ExtractConfig) -> DataFrame:
    """Filter by length of stay (rounded to the hour) and minimum age, keeping unknown ages."""
    mortality_codes = {"alive": 0, "expired": 1}
    return (
        rename_stay_key(patients)
        .filter(reduce(and_, build_cohort_criteria(config).values()))
        .withColumn("icu_los_hours", expr(_LOS_HOURS_EXPR))
        .withColumns(
            {
                "hosp_mort": status_flag(
                    col("hospitaldischargestatus"), mortality_codes
                ),
                "icu_mort": status_flag(col("unitdischargestatus"), mortality_codes),
                "max_bin": offset_bin("unitdischargeoffset", config.bin_hours),
            }
        )
        .select(*_STATIC_COLUMNS, "hospitalid", "max_bin")
    )


def comorbidities(
    patients: DataFrame, rules: RuleBook, names: Sequence[str] = COMORBIDITIES
) -> DataFrame:
    """Flag each stay's comorbidities by ICD-9 prefix. Flags are null if it has no diagnoses."""
    stays = rename_stay_key(patients)
    range_rules = rules.of_kind("comorbidity").for_targets(names)
    index = CodeIndex.of_rules(patients.sparkSession, range_rules)
    matched = index.match_codes(
        stays.selectExpr("stay_id", "explode(icd9codes) AS code"), "code"
    )
    diagnosis_status = stays.selectExpr("stay_id", "size(icd9codes) > 0 AS known")
    flagged = flag_exists(
        diagnosis_status, matched, {name: col("target") == name for name in names}
    )
    return flagged.selectExpr(
        "stay_id", *(f"if(known, {name}, NULL) AS {name}" for name in names)
    )


def build_static_table(stays: DataFrame, flags: DataFrame) -> DataFrame:
    """Join cohort attributes with comorbidity flags. Offsets are relative to admission (0)."""
    return stays.join(flags, "stay_id", "left").select(
        *_STATIC_COLUMNS,
        lit(0).alias("unitadmitoffset"),
        "max_bin",
        *COMORBIDITIES,
        "hospitalid",
    )


def disease_groups(
    patients: DataFrame, labs: DataFrame, treatments: DataFrame, rules: RuleBook
) -> DataFrame:
    """Return the distinct (stay_id, patient_group) pairs across all stays.

    Ventilation and vasopressor episodes count only if they cross an hour boundary within the stay.
    """
    stays = rename_stay_key(patients)
    episodes = {
        "arf": get_vent_episodes(treatments),
        "shock": match_drug_orders(treatments, rules.for_targets(VASOPRESSORS)).drop(
            "treatment"
        ),
    }
    clipped = clip_to_bins(union_tagged("patient_group", episodes), stays, bin_hours=1)
    peep_results = rename_stay_key(labs).filter(
        col("labname").isin(rules.of_kind("lab").for_targets([PEEP]).values("code"))
        & col("labresult").between(*PEEP_EVIDENCE_RANGE)
    )
    peep_stays = join_binned(
        peep_results.select("stay_id").distinct(), stays, "left_semi"
    )
    flags = comorbidities(patients, rules, list(CHRONIC_GROUPS.values()))
    chronic_criteria = {group: col(flag) == 1 for group, flag in CHRONIC_GROUPS.items()}
    group_dfs = (
        clipped.filter(col("start_bin") < col("end_bin")),
        peep_stays.withColumn("patient_group", lit("arf")),
        stays.filter("sepsis3").withColumn("patient_group", lit("sepsis_3")),
        label_rows(flags, "patient_group", chronic_criteria),
    )
    return union_distinct(df.select("stay_id", "patient_group") for df in group_dfs)
