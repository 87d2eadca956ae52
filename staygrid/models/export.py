"""Export test set predictions for downstream analysis."""

from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame

from staygrid.datasets.compiled import TaskData
from staygrid.datasets.labels import compute_class_balance
from staygrid.evaluation.curves import ranking_metrics
from staygrid.evaluation.predictions import TASK_AND_MODEL, prediction_table
from staygrid.evaluation.thresholds import classification_metrics
from staygrid.models.saved import Models, score_all
from staygrid.models.training import filter_test_stays
from staygrid.plans.verification import require_same_stays
from staygrid.session import checkpoint, run_concurrently
from staygrid.storage.tables import write_report

DEMOGRAPHIC_COLUMNS = ("subject_id", "hadm_id", "age", "gender", "race")


class PredictionExport(NamedTuple):
    """All labelled stays with their test scores, the test metrics, and the underlying scored rows."""

    predictions: DataFrame
    metrics: DataFrame
    cases: DataFrame


def export_predictions(data: TaskData, models: Models) -> PredictionExport:
    """Score the test stays and write their predictions, metrics and class balance as CSV."""
    spark = data.workspace.spark
    labels_df = data.labels()
    test_labels_df = filter_test_stays(labels_df)
    cases = score_all(models, filter_test_stays(data.vectors()))
    validate_stays = partial(
        require_same_stays,
        {"the test split": test_labels_df, "the compiled data": cases},
    )
    metrics_df, _ = run_concurrently(
        spark, call, [partial(_compute_test_metrics, cases), validate_stays]
    )

    task_names = [task.name for task in data.tasks]
    model_names = list(dict.fromkeys(name for _, name in models))
    predictions_df = prediction_table(
        labels_df, cases, _get_stay_attributes(data), task_names, model_names
    )
    reports = {
        "test_predictions": filter_test_stays(predictions_df)
        .drop("split")
        .orderBy("stay_id"),
        "test_metrics": metrics_df,
        "test_population_summary": compute_class_balance(
            test_labels_df, ["task"]
        ).selectExpr(
            "task",
            "n_total",
            "n_positive",
            "n_negative",
            "round(pct_positive, 2) AS pct_positive",
        ),
    }
    run_concurrently(
        spark, lambda name: write_report(reports[name], data.reports / name), reports
    )
    return PredictionExport(predictions_df, metrics_df, cases)


def _compute_test_metrics(cases: DataFrame) -> DataFrame:
    return checkpoint(
        ranking_metrics(cases, TASK_AND_MODEL)
        .join(classification_metrics(cases, TASK_AND_MODEL), list(TASK_AND_MODEL))
        .select(*TASK_AND_MODEL, "auc", "ap", "precision", "recall", "log_loss")
    )


def _get_stay_attributes(data: TaskData) -> DataFrame:
    stays_df = data.source.stays()
    demographics_df = stays_df.select(
        "stay_id", *(name for name in DEMOGRAPHIC_COLUMNS if name in stays_df.columns)
    )
    return demographics_df.join(
        data.source.split().select("stay_id", "split"), "stay_id"
    )
