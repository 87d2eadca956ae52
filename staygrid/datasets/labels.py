"""Stay eligibility and labels for each prediction task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from staygrid.config import TaskSpec
from staygrid.functions.categories import recode
from staygrid.layout import PEEP_VARIABLES, VASOPRESSORS
from staygrid.operators.cleaning import mask_outliers
from staygrid.sources.adapter import Adapter

# The start of each treatment marks the onset of the mapped outcome.
TREATMENT_OUTCOMES = {"vent": "arf", **dict.fromkeys(VASOPRESSORS, "shock")}


def build_source_labels(source: Adapter, tasks: Sequence[TaskSpec]) -> DataFrame:
    """Label a source's cohort, reading only the data required for the tasks' outcomes."""
    outcomes = {task.outcome for task in tasks}
    stays_df = source.demographics()
    if outcomes != {"hosp_mort"}:
        peep_df = None
        if "arf" in outcomes:
            peep_df = mask_outliers(source.bins_of(PEEP_VARIABLES), source.bounds)
        stays_df = stays_df.join(
            find_first_onsets(source.intervals(), peep_df), "stay_id", "left"
        )
    return label_stays(stays_df, tasks)


def find_first_onsets(intervals_df: DataFrame, peep_df: DataFrame | None) -> DataFrame:
    """Return each stay's first bin of respiratory failure (`arf_onset`) and shock (`shock_onset`).

    `peep_df` contains bins with a positive end-expiratory pressure (PEEP) reading, which also
    indicates mechanical ventilation.
    """
    events_df = intervals_df.filter("start_bin <= end_bin").select(
        "stay_id",
        col("start_bin").alias("bin"),
        recode(col("treatment"), TREATMENT_OUTCOMES).alias("outcome"),
    )
    if peep_df is not None:
        events_df = events_df.unionByName(
            peep_df.selectExpr("stay_id", "bin", "'arf' AS outcome")
        )
    return events_df.groupBy("stay_id").agg(
        expr("min(if(outcome = 'arf', bin, NULL)) AS arf_onset"),
        expr("min(if(outcome = 'shock', bin, NULL)) AS shock_onset"),
    )


def label_stays(stays_df: DataFrame, tasks: Sequence[TaskSpec]) -> DataFrame:
    """Return (task, stay_id, label, onset_bin) for every task that a stay is eligible for.

    Mortality requires a known outcome and a stay that lasts through the task's horizon. The other
    outcomes exclude stays with an onset before the horizon, when it is too late to predict.
    """

    def build_label_sql(task: TaskSpec) -> str:
        if task.outcome == "hosp_mort":
            label = f"if(max_bin + 1 >= {task.horizon}, mort_hosp, NULL)"
            onset = "int(NULL)"
        else:
            onset = f"{task.outcome}_onset"
            label = f"CASE WHEN {onset} IS NULL THEN 0 WHEN {onset} >= {task.horizon} THEN 1 END"
        return f"struct('{task.name}' AS task, {label} AS label, {onset} AS onset_bin)"

    return (
        stays_df.selectExpr(
            "stay_id", f"inline(array({', '.join(map(build_label_sql, tasks))}))"
        )
        .filter("label IS NOT NULL")
        .select("task", "stay_id", "label", "onset_bin")
    )


def compute_class_balance(labels_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute class counts and balanced class weights for each group."""
    n_classes_sql = "(sign(n_positive) + sign(n_negative))"
    return (
        labels_df.groupBy(*group_cols)
        .agg(
            expr("count(*) AS n_total"),
            expr("count_if(label = 1) AS n_positive"),
            expr("count_if(label = 0) AS n_negative"),
        )
        .selectExpr(
            "*",
            "100D * n_positive / n_total AS pct_positive",
            f"try_divide(n_total, {n_classes_sql} * n_positive) AS weight_positive",
            f"try_divide(n_total, {n_classes_sql} * n_negative) AS weight_negative",
        )
    )
