"""Cross-validate, refit and evaluate the baseline models."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import product
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from staygrid.config import TaskSpec
from staygrid.datasets.compiled import TaskData
from staygrid.evaluation.curves import ranking_metrics
from staygrid.evaluation.predictions import TASK_AND_MODEL
from staygrid.models.baselines import (
    DEFAULT_MODEL_SPECS,
    ModelSpec,
    cross_validate,
    cross_validate_apart,
    summarise_fold_auc,
)
from staygrid.models.export import export_predictions
from staygrid.models.fitted import Classifier
from staygrid.models.saved import Models, model_names
from staygrid.models.training import (
    TrainingSet,
    filter_test_stays,
    filter_training_stays,
)
from staygrid.operators.sets import union_by_name
from staygrid.session import checkpoint, run_concurrently
from staygrid.storage.tables import write_report

# Sentinel for test stays, which are not assigned to a fold.
_NO_FOLD = -1

_TASK_COUNT_EXPRS = (
    "count(*) AS n_stays",
    "count_if(label = 1) AS n_positive",
    "count_if(split <> 'test') AS n_training",
)


class BenchmarkResult(NamedTuple):
    """Metrics per task and model, with the underlying scores.

    `scores` holds out-of-sample scores as (task, model, stay_id, fold, score). Test stays have a
    null fold. A stay is omitted if there were no other stays to train its model on.
    """

    results: DataFrame
    scores: DataFrame


def run_benchmark(
    data: TaskData, specs: Mapping[str, ModelSpec] = DEFAULT_MODEL_SPECS
) -> BenchmarkResult:
    """Cross-validate, refit, save and evaluate each model on each task of the compiled data.

    Also write the results as CSV and JSON, and export the test predictions.
    """
    spark = data.workspace.spark
    key_cols = list(TASK_AND_MODEL)
    held_out_df, models = _cross_validate_and_save(data, specs)
    jobs = (
        lambda: checkpoint(summarise_fold_auc(held_out_df, key_cols)),
        lambda: export_predictions(data, models),
    )
    cv_metrics_df, test_export = run_concurrently(spark, call, jobs)
    counts_df = data.labels().groupBy("task").agg(*map(expr, _TASK_COUNT_EXPRS))
    results_df = checkpoint(
        model_names(spark, models)
        .join(counts_df, "task", "left")
        .fillna(0)
        .join(cv_metrics_df, key_cols, "left")
        .join(test_export.metrics.select(*key_cols, "auc", "ap"), key_cols, "left")
        .withColumns(
            {f"test_{m}": expr(f"if(n_training > 0, {m}, NULL)") for m in ("auc", "ap")}
        )
        .drop("n_training", "auc", "ap")
    )
    for file_format in ("csv", "json"):
        write_report(results_df, data.reports / f"benchmark_{file_format}", file_format)
    scores_df = (
        union_by_name([held_out_df, test_export.cases])
        .join(broadcast(counts_df), "task")
        .filter("n_training > if(fold IS NULL, 0, 1)")
        .selectExpr(*key_cols, "stay_id", "int(fold) AS fold", "score")
    )
    return BenchmarkResult(results_df, scores_df)


def add_model_scores(
    stays_df: DataFrame, scores_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Add a `<model>_prob` column for each named model, joining on task and stay_id."""
    prob_cols = (
        expr(f"max(if(model = '{name}', score, NULL)) AS {name}_prob") for name in names
    )
    return stays_df.join(
        scores_df.groupBy("task", "stay_id").agg(*prob_cols),
        ["task", "stay_id"],
        "left",
    )


def compute_out_of_sample_scores(vectors_df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return an out-of-sample score for every stay in a task, with the AUC of its fold.

    Test stays have a null fold and are scored by the model refitted on all folds. Out-of-fold and
    test scores share one column, so both use the spec's own solver.
    """
    training = TrainingSet(filter_training_stays(vectors_df))
    held_out_df, model = _cross_validate_and_fit(training, spec, cross_validate_apart)
    test_scores_df = checkpoint(model.score(filter_test_stays(vectors_df))).withColumn(
        "fold", lit(_NO_FOLD)
    )
    scores_df = union_by_name([held_out_df, test_scores_df])
    return scores_df.join(
        broadcast(ranking_metrics(scores_df, ["fold"])), "fold"
    ).selectExpr(
        "stay_id",
        "int(label) AS label",
        f"int(nullif(fold, {_NO_FOLD})) AS fold",
        "score AS prob",
        "auc AS group_auc",
    )


def _cross_validate_and_fit(
    training: TrainingSet, spec: ModelSpec, cv_fn: Callable = cross_validate
) -> tuple[DataFrame, Classifier]:
    jobs = [partial(cv_fn, training, [spec]), partial(spec.fit, training)]
    return tuple(run_concurrently(training.spark, call, jobs))


def _cross_validate_and_save(
    data: TaskData, specs: Mapping[str, ModelSpec]
) -> tuple[DataFrame, Models]:
    spark = data.workspace.spark
    model_keys = list(product(data.tasks, specs))
    train_dfs = [filter_training_stays(data.vectors(task)) for task in data.tasks]
    training_sets = dict(
        zip(data.tasks, run_concurrently(spark, TrainingSet, train_dfs))
    )

    def train_and_save(model_key: tuple[TaskSpec, str]) -> tuple[DataFrame, Classifier]:
        task, name = model_key
        held_out_df, model = _cross_validate_and_fit(training_sets[task], specs[name])
        model.save(data.model_folder(task, name))
        return (
            held_out_df.withColumns({"task": lit(task.name), "model": lit(name)}),
            model,
        )

    score_dfs, models = zip(*run_concurrently(spark, train_and_save, model_keys))
    return union_by_name(score_dfs), dict(zip(model_keys, models))
