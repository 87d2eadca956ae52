"""Treatment intervals for the centre's ICU stays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from staygrid.functions.numbers import convert_units, nan_to_null
from staygrid.functions.times import time_bin
from staygrid.operators.aggregates import aggregate_event_spans
from staygrid.operators.intervals import rasterize_labels
from staygrid.operators.joins import join_events_to_stays, clip_intervals_to_stay
from staygrid.operators.rules import has_item, match_rules
from staygrid.sources.rules import RuleBook

# Rate thresholds (mL/hour) above which an infusion is classified as a bolus.
COLLOID_BOLUS_ML = 100
CRYSTALLOID_BOLUS_ML = 248

MILLILITRES_PER_UNIT = {"ml": 1, "L": 1000}


def is_bolus() -> Column:
    """Check that a 'bolus' rule match was administered and exceeds the rate or volume threshold."""
    rate = "nanvl(rate, NULL)"
    amount = "nanvl(amount, NULL)"

    def rate_exceeds(ml: int) -> str:
        return f"{rate} > CASE rateuom WHEN 'mL/hour' THEN {ml} WHEN 'mL/min' THEN {ml} / 60 END"

    def volume_exceeds(ml: int) -> str:
        return f"{amount} > CASE amountuom WHEN 'ml' THEN {ml} WHEN 'L' THEN {ml} / 1000 END"

    return expr(f"""statusdescription <> 'Rewritten' AND CASE treatment
        WHEN 'colloid_bolus' THEN {rate_exceeds(COLLOID_BOLUS_ML)}
            OR (rateuom = 'mL/kg/hour' AND nanvl(rate * patientweight, NULL) > {COLLOID_BOLUS_ML})
        WHEN 'crystalloid_bolus' THEN {rate_exceeds(CRYSTALLOID_BOLUS_ML)}
            OR ({rate} IS NULL AND {volume_exceeds(CRYSTALLOID_BOLUS_ML)})
        END""")


def fluid_boluses(
    treatments: DataFrame, stays: DataFrame, rules: RuleBook
) -> DataFrame:
    """Return colloid and crystalloid boluses that overlap their stay, with volumes in mL."""
    volume = convert_units(
        nan_to_null("amount"), col("amountuom"), MILLILITRES_PER_UNIT
    )
    boluses = (
        _classify_treatments(treatments, rules.of_kind("bolus"))
        .filter(is_bolus())
        .select(
            "stay_id",
            "treatment",
            "starttime",
            "endtime",
            F.round(volume).alias("amount_ml"),
        )
    )
    return clip_intervals_to_stay(boluses, stays).select(*boluses.columns)


def build_treatment_intervals(
    treatments: DataFrame, stays: DataFrame, rules: RuleBook, bin_hours: int
) -> DataFrame:
    """Return distinct intervals for all 16 treatments, clipped to the stay, with start/end bins."""
    is_episode_or_dose = expr(
        "kind = 'episode' OR (kind = 'dose' AND amount > 0 AND NOT isnan(amount))"
    )
    administered = (
        _classify_treatments(treatments, rules.of_kind("episode", "dose", "bolus"))
        .filter(is_episode_or_dose | (expr("kind = 'bolus'") & is_bolus()))
        .select("stay_id", "treatment", "starttime", "endtime")
    )
    keys = ["stay_id", "treatment", "icu_intime"]
    episodes = clip_intervals_to_stay(administered, stays).select(
        *keys,
        col("clipped_start").alias("starttime"),
        col("clipped_end").alias("endtime"),
    )
    span_events = _classify_treatments(treatments, rules.of_kind("span")).select(
        "stay_id", "treatment", col("starttime").alias("charttime")
    )
    spans = aggregate_event_spans(
        join_events_to_stays(span_events, stays, "stay_id"), keys, "charttime"
    ).select(*keys, col("first").alias("starttime"), col("last").alias("endtime"))
    binned = _with_bins(episodes.unionByName(spans), "starttime", "endtime", bin_hours)
    return binned.drop("icu_intime").distinct()


def antibiotic_bins(
    treatments: DataFrame, stays: DataFrame, rules: RuleBook, bin_hours: int
) -> DataFrame:
    """Return the antibiotic and route for each covered bin, using the earliest-starting course."""
    courses = treatments.filter(
        has_item(rules.of_kind("episode").for_targets(["antibiotic"]))
    )
    label_cols = ["antibiotic", "route"]
    clipped = clip_intervals_to_stay(
        courses.select("stay_id", "starttime", "endtime", *label_cols), stays
    )
    binned = _with_bins(clipped, "clipped_start", "clipped_end", bin_hours)
    return rasterize_labels(binned, "starttime", label_cols)


def _classify_treatments(treatments: DataFrame, rules: RuleBook) -> DataFrame:
    return match_rules(treatments, rules, "itemid").withColumnRenamed(
        "target", "treatment"
    )


def _with_bins(
    intervals: DataFrame, start_col: str, end_col: str, bin_hours: int
) -> DataFrame:
    return intervals.withColumns(
        {
            "start_bin": time_bin(start_col, "icu_intime", bin_hours),
            "end_bin": time_bin(end_col, "icu_intime", bin_hours),
        }
    )
