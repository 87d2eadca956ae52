"""Modelling queries over the tables in `data_dir`. Each compiles any missing data first.

`config` selects the source, cohort and feature preprocessing; `task` selects the prediction target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from operator import call

from pyspark.sql import DataFrame, SparkSession

from staygrid.config import (
    ARF_6H,
    BASELINES,
    BENCHMARK_TASKS,
    LEAK_FREE_CONFIG,
    MORTALITY_24H,
    MORTALITY_48H,
    SHOCK_2H,
    SHOCK_6H,
    DEFAULT_CONFIG,
    ExtractConfig,
    TaskSpec,
)
from staygrid.datasets.compiled import TaskData
from staygrid.models.baselines import DEFAULT_MODEL_SPECS
from staygrid.models.benchmark import (
    run_benchmark,
    add_model_scores,
    compute_out_of_sample_scores,
)
from staygrid.models.export import export_predictions
from staygrid.models.fitted import load_model
from staygrid.models.inspection import build_coefficient_table, rank_features
from staygrid.models.logistic import LogisticSpec
from staygrid.models.package import load_packages, package_baselines, score_packages
from staygrid.models.training import N_FOLDS, TrainingSet, filter_training_stays
from staygrid.models.tuning import (
    build_forest_search,
    build_logistic_search,
    tune,
    build_tuning_report,
)
from staygrid.operators.sampling import assign_folds
from staygrid.plans.extract import extract
from staygrid.plans.panel import read_hourly_rows
from staygrid.session import run_concurrently
from staygrid.storage.tables import write_table
from staygrid.workspace import Workspace

NETWORK_SEPSIS = ExtractConfig(
    source="network", patient_group="sepsis_3", normalise_by="own"
)
LONG_WINDOW_TASKS = (MORTALITY_48H, TaskSpec("arf", 12, 6), TaskSpec("shock", 12, 6))


def _compile_task_data(
    spark: SparkSession, data_dir: str, tasks: Sequence[TaskSpec], config: ExtractConfig
) -> TaskData:
    return TaskData(Workspace.open(spark, data_dir), tasks, config).compile()


def _fit_and_score(data: TaskData, task: TaskSpec, model_name: str) -> DataFrame:
    vectors_df = data.vectors(task)
    folder = data.model_folder(task, model_name)
    DEFAULT_MODEL_SPECS[model_name].fit(
        TrainingSet(filter_training_stays(vectors_df))
    ).save(folder)
    scores_df = load_model(folder).score(vectors_df)
    return scores_df.selectExpr("stay_id", "label", "split", "score AS prob")


def mortality_logistic_model(
    spark: SparkSession,
    data_dir: str,
    task: TaskSpec = MORTALITY_24H,
    config: ExtractConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit and save the logistic baseline; score every eligible stay with the reloaded model."""
    return _fit_and_score(
        _compile_task_data(spark, data_dir, [task], config), task, "lr"
    )


def shock_forest_model(
    spark: SparkSession,
    data_dir: str,
    task: TaskSpec = SHOCK_6H,
    config: ExtractConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit and save the forest baseline; score every eligible stay with the reloaded model."""
    return _fit_and_score(
        _compile_task_data(spark, data_dir, [task], config), task, "rf"
    )


def elastic_net_coefficients(
    spark: SparkSession,
    data_dir: str,
    task: TaskSpec = SHOCK_2H,
    config: ExtractConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit an elastic net to convergence on all of a task's stays and return its coefficients."""
    training = TrainingSet(
        _compile_task_data(spark, data_dir, [task], config).vectors(task)
    )
    return build_coefficient_table(
        spark, LogisticSpec(c=0.1, l1_ratio=0.5).fit(training), task
    )


def cross_validated_scores(
    spark: SparkSession,
    data_dir: str,
    task: TaskSpec = ARF_6H,
    config: ExtractConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return a held-out logistic regression score for every stay, along with each fold's AUC."""
    vectors_df = _compile_task_data(spark, data_dir, [task], config).vectors(task)
    return compute_out_of_sample_scores(vectors_df, DEFAULT_MODEL_SPECS["lr"])


def tune_logistic_model(
    spark: SparkSession,
    data_dir: str,
    task: TaskSpec = SHOCK_2H,
    config: ExtractConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compare 15 elastic nets by cross-validated AUC and evaluate the best on the test split."""
    data = _compile_task_data(spark, data_dir, [task], config)
    return build_tuning_report(
        data.vectors(task), tune(data, task, build_logistic_search())
    )


def tune_forest_model(
    spark: SparkSession,
    data_dir: str,
    task: TaskSpec = SHOCK_2H,
    config: ExtractConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compare 15 random forests by cross-validated AUC and evaluate the best on the test split."""
    data = _compile_task_data(spark, data_dir, [task], config)
    return build_tuning_report(
        data.vectors(task), tune(data, task, build_forest_search())
    )


def benchmark_baselines(
    spark: SparkSession,
    data_dir: str,
    tasks: Sequence[TaskSpec] = BENCHMARK_TASKS,
    config: ExtractConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Cross-validate, save and test both baselines on the five tasks."""
    return run_benchmark(_compile_task_data(spark, data_dir, tasks, config)).results


def leak_free_benchmark(
    spark: SparkSession,
    data_dir: str,
    tasks: Sequence[TaskSpec] = BENCHMARK_TASKS,
    config: ExtractConfig = LEAK_FREE_CONFIG,
) -> DataFrame:
    """Run the benchmark with features imputed from earlier hours only, as in real-time use."""
    return benchmark_baselines(spark, data_dir, tasks, config)


def chosen_cohort_benchmark(
    spark: SparkSession,
    data_dir: str,
    tasks: Sequence[TaskSpec] = LONG_WINDOW_TASKS,
    config: ExtractConfig = NETWORK_SEPSIS,
) -> DataFrame:
    """Benchmark a custom cohort and tasks, and return each stay's out-of-sample scores."""
    data = _compile_task_data(spark, data_dir, tasks, config)
    stays_df = assign_folds(data.vectors().drop("features"), N_FOLDS)
    return add_model_scores(stays_df, run_benchmark(data).scores, BASELINES)


def portable_model_scores(
    spark: SparkSession,
    data_dir: str,
    tasks: Sequence[TaskSpec] = BENCHMARK_TASKS,
    config: ExtractConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Package the centre's baselines and score the network's raw tables using only the packages.

    The network runs in a separate workspace that contains none of the centre's artefacts.
    """
    centre_ws = Workspace.open(spark, data_dir)
    packages_dir = centre_ws.output / "packages"
    network_ws = _create_network_workspace(centre_ws)
    raw_config = replace(config, source="network", exit_point="raw")

    def package_centre_models() -> None:
        package_baselines(
            TaskData(centre_ws, tasks, replace(config, source="centre")), packages_dir
        )

    def extract_network_labels() -> DataFrame:
        extract(network_ws, raw_config, keep_output=True)
        return TaskData(network_ws, tasks, raw_config).labels()

    _, labels_df = run_concurrently(
        spark, call, [package_centre_models, extract_network_labels]
    )
    scores_df = score_packages(
        load_packages(packages_dir),
        read_hourly_rows(network_ws, raw_config),
        raw_config.source,
    )
    return write_table(
        add_model_scores(labels_df, scores_df, BASELINES),
        network_ws.output / "package_scores",
    )


def _create_network_workspace(centre_ws: Workspace) -> Workspace:
    """Return a workspace with the same source tables but separate output and cache directories."""
    site_dir = centre_ws.output / "network_site"
    return replace(centre_ws, output=site_dir / "output", cache=site_dir / "cache")
