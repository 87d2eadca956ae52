"""Treatments from the network source as bin ranges: drug orders, fluids and ventilation."""

from pyspark.sql import DataFrame

from staygrid.functions.times import offset_bin
from staygrid.operators.aggregates import aggregate_event_spans
from staygrid.operators.joins import join_stays
from staygrid.operators.rules import filter_keywords
from staygrid.sources.rules import RuleBook

# Keywords that identify each treatment in the `cellpath` of a fluid-balance entry.
FLUID_KEYWORDS = {
    "crrt": ["crrt"],
    "rbc_trans": ["rbc", "red blood cell"],
    "ffp_trans": ["plasma", "ffp"],
    "platelets_trans": ["platelet"],
    "colloid_bolus": ["colloid"],
    "crystalloid_bolus": ["crystalloid"],
}


def rename_stay_key(df: DataFrame) -> DataFrame:
    """Rename `patientunitstayid` to `stay_id`, the join key used by both sources."""
    return df.withColumnRenamed("patientunitstayid", "stay_id")


def clip_to_bins(intervals: DataFrame, stays: DataFrame, bin_hours: int) -> DataFrame:
    """Add `start_bin` and `end_bin`, clipped to the stay, and drop intervals that cover no bin."""
    clipped = (
        join_stays(intervals, stays.select("stay_id", "unitdischargeoffset"))
        .dropna(subset=["start_offset", "end_offset", "unitdischargeoffset"])
        .withColumn("start_bin", offset_bin("greatest(start_offset, 0)", bin_hours))
        .withColumn(
            "end_bin", offset_bin("least(end_offset, unitdischargeoffset)", bin_hours)
        )
    )
    return clipped.filter("start_bin <= end_bin").drop("unitdischargeoffset")


def match_drug_orders(treatments: DataFrame, rules: RuleBook) -> DataFrame:
    """Return one row per uncancelled order and treatment whose keywords match the drug name.

    Antibiotic intervals start at the first dose. All other drugs start at the order time.
    """
    orders = rename_stay_key(treatments).filter("drugordercancelled = 'No'")
    keywords = rules.of_kind("drug").codes_by_target()
    return filter_keywords(orders, "drugname", "treatment", keywords).selectExpr(
        "stay_id",
        "treatment",
        "if(treatment = 'antibiotic', drugstartoffset, drugorderoffset) AS start_offset",
        "drugstopoffset AS end_offset",
    )


def get_vent_episodes(treatments: DataFrame) -> DataFrame:
    """Deduplicate ventilation episodes. Each respiratory check repeats one (zeros if unknown)."""
    return (
        rename_stay_key(treatments)
        .filter("priorventstartoffset > 0 OR priorventendoffset > 0")
        .select("stay_id", "priorventstartoffset", "priorventendoffset")
        .toDF("stay_id", "start_offset", "end_offset")
        .distinct()
    )


def drug_intervals(
    treatments: DataFrame, stays: DataFrame, rules: RuleBook, bin_hours: int
) -> DataFrame:
    """Return the distinct bin ranges of antibiotic, vasoactive and heparin orders."""
    orders = clip_to_bins(match_drug_orders(treatments, rules), stays, bin_hours)
    return orders.select("stay_id", "treatment", "start_bin", "end_bin").distinct()


def vent_intervals(
    treatments: DataFrame, stays: DataFrame, bin_hours: int
) -> DataFrame:
    """Return ventilation episodes with their bin ranges."""
    return clip_to_bins(get_vent_episodes(treatments), stays, bin_hours)


def fluid_spans(treatments: DataFrame, stays: DataFrame, bin_hours: int) -> DataFrame:
    """Return the bin range from the first to last fluid-balance entry per stay and treatment."""
    fluid_events = rename_stay_key(treatments).filter("intakeoutputoffset IS NOT NULL")
    matched = filter_keywords(fluid_events, "cellpath", "treatment", FLUID_KEYWORDS)
    spans = aggregate_event_spans(
        matched, ["stay_id", "treatment"], "intakeoutputoffset"
    ).withColumnsRenamed({"first": "start_offset", "last": "end_offset"})
    return clip_to_bins(spans, stays, bin_hours).select(
        "stay_id", "treatment", "start_bin", "end_bin", "n_entries"
    )
