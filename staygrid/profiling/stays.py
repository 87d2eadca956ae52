"""Per-stay ICU summaries with main outcomes for both sources, without cohort filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from staygrid.functions.categories import contains_any, status_flag
from staygrid.functions.constants import isin_literals
from staygrid.functions.numbers import as_flag
from staygrid.functions.times import in_period_flag
from staygrid.network.cohort import encode_gender, parse_age
from staygrid.network.treatments import FLUID_KEYWORDS, rename_stay_key
from staygrid.operators.joins import flag_exists
from staygrid.operators.quantiles import describe
from staygrid.operators.rules import has_item
from staygrid.operators.sets import union_tagged
from staygrid.sources.rules import RuleBook

# The ventilation_status values for each type of respiratory support.
INVASIVE_VENT_TYPES = ("InvasiveVent", "Tracheostomy")
NONINVASIVE_VENT_TYPES = ("SupplementalOxygen", "NonInvasiveVent", "HFNC")

MEASURES = ("age", "los_days")

_CENTRE_COLUMNS = tuple("""
    stay_id subject_id hadm_id gender admission_age race los_icu los_hospital icu_intime icu_outtime
    hospstay_seq icustay_seq hospital_expire_flag death_in_icu sepsis invasive_vent
    noninvasive_vent ventilation crrt
    """.split())


def add_centre_support_flags(
    icustays: DataFrame, treatments: DataFrame, rules: RuleBook
) -> DataFrame:
    """Add flags for ventilation (invasive, non-invasive and any) and renal replacement."""
    is_vent = has_item(rules.of_kind("episode").for_targets(["vent"]))
    is_crrt = has_item(rules.of_kind("span").for_targets(["crrt"]))
    conditions = {
        "invasive_vent": is_vent
        & isin_literals("ventilation_status", INVASIVE_VENT_TYPES),
        "noninvasive_vent": is_vent
        & isin_literals("ventilation_status", NONINVASIVE_VENT_TYPES),
        "ventilation": is_vent,
        "crrt": is_crrt,
    }
    return flag_exists(icustays, treatments.filter(is_vent | is_crrt), conditions)


def build_centre_summary(
    icustays: DataFrame, admissions: DataFrame, treatments: DataFrame, rules: RuleBook
) -> DataFrame:
    """Return the centre's stays with flags for death, sepsis, ventilation and renal replacement."""
    # Inner join first to avoid skew from shuffling all stays with a null hadm_id to one task.
    deaths = icustays.join(
        admissions.select("hadm_id", "deathtime").dropna(), "hadm_id"
    ).select(
        "stay_id",
        in_period_flag("deathtime", "icu_intime", "icu_outtime").alias("died"),
    )
    return (
        add_centre_support_flags(icustays, treatments, rules)
        .join(deaths, "stay_id", "left")
        .withColumns(
            {"death_in_icu": zeroifnull("died"), "sepsis": as_flag(col("sepsis3"))}
        )
        .select(*_CENTRE_COLUMNS)
    )


def harmonise_network_stays(patients: DataFrame) -> DataFrame:
    """Return the network's stays with demographics and mortality in the centre's encoding."""
    status_mapping = {"expired": 1, "alive": 0}
    return rename_stay_key(patients).select(
        "stay_id",
        encode_gender().alias("gender"),
        "age",
        parse_age().alias("age_numeric"),
        "ethnicity",
        F.expr("round(unitdischargeoffset / 60, 2) AS icu_los_hours"),
        "hospitaldischargeyear",
        "hospitalid",
        "hospitaladmitsource",
        status_flag(col("hospitaldischargestatus"), status_mapping).alias(
            "hospital_expire_flag"
        ),
        status_flag(col("unitdischargestatus"), status_mapping).alias("death_in_icu"),
    )


def build_network_summary(patients: DataFrame, treatments: DataFrame) -> DataFrame:
    """Add ventilation and renal replacement flags to the output of `harmonise_network_stays`."""
    conditions = {
        "ventilation": F.expr("priorventstartoffset > 0 OR priorventendoffset > 0"),
        "crrt": contains_any(col("cellpath"), FLUID_KEYWORDS["crrt"]),
    }
    return flag_exists(
        harmonise_network_stays(patients), rename_stay_key(treatments), conditions
    )


def build_comparable_stays(
    icustays: DataFrame, patients: DataFrame
) -> dict[str, DataFrame]:
    """Project each source's stays to the common schema (gender, age, los_days)."""
    return {
        "centre": icustays.selectExpr(
            "gender", "admission_age AS age", "los_icu AS los_days"
        ),
        "network": harmonise_network_stays(patients).selectExpr(
            "gender", "age_numeric AS age", "icu_los_hours / 24 AS los_days"
        ),
    }


def unpivot_stay_measures(stays: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the output of `build_comparable_stays` to (source, measure, value) rows."""
    return union_tagged("source", stays).unpivot(
        "source", list(MEASURES), "measure", "value"
    )


def compare_sources(stays: dict[str, DataFrame]) -> DataFrame:
    """Summarise `build_comparable_stays` output by source: count, age, length of stay and gender."""
    agg_exprs = (
        "count(*) AS n_stays",
        "try_divide(100D * count_if(gender = 'M'), count(*)) AS male_pct",
        "try_divide(100D * count_if(gender = 'F'), count(*)) AS female_pct",
    )
    gender_stats = union_tagged(
        "source", {name: df.selectExpr(*agg_exprs) for name, df in stays.items()}
    )
    stat_exprs = {
        f"{measure}_{name.removesuffix('_value')}": f"max(if(measure = '{measure}', {name}, NULL))"
        for measure in MEASURES
        for name in ("mean", "median", "std", "min_value", "max_value")
    }
    measure_stats = (
        describe(unpivot_stay_measures(stays), ["source", "measure"], {"median": 0.5})
        .groupBy("source")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in stat_exprs.items()))
    )
    return gender_stats.join(measure_stats, "source", "left").select(
        "source", "n_stays", *stat_exprs, "male_pct", "female_pct"
    )
