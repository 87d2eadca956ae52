"""End-to-end tests of model studies, checked against each other and brute-force results."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from staygrid import Workspace
from staygrid.__main__ import main
from staygrid.config import LEAK_FREE_CONFIG, SHOCK_2H, DEFAULT_CONFIG, TaskSpec
from staygrid.datasets.compiled import TaskData
from staygrid.datasets.queries import balanced_resample
from staygrid.models import queries
from staygrid.models.benchmark import run_benchmark
from staygrid.storage.tables import read_table
from tests import ward
from tests.support import pairwise_auc, read_report, collect_sorted, write_sources

KEY_COLUMNS = ["task", "model"]


@pytest.fixture(scope="module")
def results(spark, messy_dir):
    rows = queries.benchmark_baselines(spark, messy_dir).collect()
    return {(row.task, row.model): row for row in rows}


def test_benchmark_requires_compiled_data(ward_workspace):
    with pytest.raises(FileNotFoundError, match="compile it first"):
        run_benchmark(TaskData(ward_workspace))


def test_model_can_be_fitted_in_empty_workspace(spark, tmp_path):
    scores_df = queries.mortality_logistic_model(
        spark, write_sources(tmp_path, ward.TABLES)
    )
    assert collect_sorted(scores_df, "stay_id", "label") == [(3, 0), (9, 1)]


def test_every_baseline_beats_chance_on_held_out_folds(results):
    assert len(results) == 10
    assert all(row.cv_auc_mean > 0.6 for row in results.values())


@pytest.mark.parametrize("name", ["benchmark_csv", "benchmark_json"])
def test_saved_reports_match_benchmark_results(spark, messy_dir, results, name):
    report = read_report(Workspace.open(spark, messy_dir).reports / name)
    assert len(report) == len(results)
    for row in report.to_dict("records"):
        assert row == pytest.approx(results[row["task"], row["model"]].asDict())


def test_resampling_preserves_training_size_and_excludes_test_stays(spark, messy_dir):
    for _, stays_pdf in balanced_resample(spark, messy_dir).toPandas().groupby("task"):
        train_mask = stays_pdf.split != "test"
        assert (
            stays_pdf.draws[train_mask].sum() == train_mask.sum()
            and not stays_pdf.draws[~train_mask].any()
        )


@pytest.mark.parametrize(
    "query", [queries.tune_logistic_model, queries.tune_forest_model]
)
def test_tuning_cross_validates_all_candidates_and_tests_only_the_best(
    spark, messy_dir, query
):
    report = query(spark, messy_dir).toPandas()
    assert (
        report.candidate.tolist() == list(range(1, 16)) and report.cv_auc.notna().all()
    )
    assert report.is_best.tolist() == (report.index == report.cv_auc.idxmax()).tolist()
    assert report.test_auc.notna().equals(report.is_best)


@pytest.mark.parametrize(
    "config, leaks", [(LEAK_FREE_CONFIG, False), (DEFAULT_CONFIG, True)]
)
def test_leak_free_features_ignore_future_readings_of_test_stays(
    spark, tmp_path, config, leaks
):
    def compile_vectors(folder, future_pulses):
        pulses = [
            ward.chart_row(stay_id, ward.PULSE, ward.time_at(hours=hour), value)
            for stay_id in (1, 3, 9)
            for hour, value in (
                (1, 60.0 + stay_id),
                (20, future_pulses.get(stay_id, 80.0)),
            )
        ]
        data_dir = write_sources(folder, ward.TABLES | {"chartevents": pulses})
        data = TaskData(Workspace.open(spark, data_dir), [SHOCK_2H], config).compile()
        return collect_sorted(data.vectors(), "split", "stay_id", "features")

    before = compile_vectors(tmp_path / "before", {})
    (test_stay_id,) = (stay_id for split, stay_id, _ in before if split == "test")
    assert (
        compile_vectors(tmp_path / "after", {test_stay_id: 200.0}) != before
    ) == leaks


def test_custom_cohort_scores_match_benchmark_report(spark, messy_dir, tmp_path):
    task = TaskSpec("shock", 12, 6)
    args = ["--task", task.name, "--age-min", "30", "--save", str(tmp_path / "scores")]
    main(["run", "chosen_cohort_benchmark", messy_dir, *args])
    scores_pdf = pd.read_parquet(tmp_path / "scores")
    patients_pdf = pd.read_parquet(f"{messy_dir}/unit_patient.parquet").set_index(
        "patientunitstayid"
    )
    assert (
        scores_pdf.stay_id.is_unique
        and patients_pdf.sepsis3[scores_pdf.stay_id].eq(True).all()
    )
    assert not patients_pdf.age[scores_pdf.stay_id].isin(map(str, range(30))).any()
    assert scores_pdf.fold.isna().equals(scores_pdf.split == "test")

    config = replace(queries.NETWORK_SEPSIS, age_min=30)
    data = TaskData(Workspace.open(spark, messy_dir), [task], config)
    folds = [
        fold for _, fold in scores_pdf.groupby("fold") if fold.label.nunique() == 2
    ]
    for row in read_report(data.reports / "benchmark_json").itertuples():
        assert scores_pdf[f"{row.model}_prob"].between(0, 1).all()
        aucs = [pairwise_auc(fold.label, fold[f"{row.model}_prob"]) for fold in folds]
        assert (row.cv_auc_mean, row.cv_auc_std) == pytest.approx(
            (np.mean(aucs), np.std(aucs))
        )
