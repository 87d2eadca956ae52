import numpy as np
import pytest
from staygrid.evaluation import bootstrap
from staygrid.evaluation.bootstrap import (
    bootstrap_ci,
    draw_resamples,
    mean_roc_band,
    t_quantile,
)
from staygrid.evaluation.thresholds import classification_metrics
from tests.support import frame, pairwise_auc, collect_sorted, write_sources

CASES_SCHEMA = "task string, stay_id long, label int, score double"
TASK = "arf_2h_gap4h"


def test_precision_and_recall_match_known_confusion_matrix(spark):
    case_counts = {(1, 0.5): 532, (0, 1.0): 1765, (0, 0.2): 6184, (1, 0.0): 255}
    rows = [("a", 0, *case) for case, n in case_counts.items() for _ in range(n)]
    metrics = classification_metrics(frame(spark, CASES_SCHEMA, rows), ["task"]).first()
    assert (metrics.precision, metrics.recall) == pytest.approx(
        (0.231606, 0.675985), abs=1e-6
    )
    assert np.isfinite(metrics.log_loss)


def test_t_quantiles_match_reference_values():
    assert [t_quantile(0.975, dof) for dof in (30, 1000)] == [2.0423, 1.9623]


def interpolate_tpr(labels, scores):
    thresholds = np.unique(scores)[::-1, None]
    fpr, tpr = (
        np.append(0, (scores[labels == c] >= thresholds).mean(axis=1)) for c in (0, 1)
    )
    return np.interp(np.arange(101) / 100 + 1e-12, fpr, tpr)


def test_resampling_matches_numpy_bootstrap(spark):
    rng = np.random.default_rng(1)
    labels = (rng.random(600) < 0.3).astype(int)
    scores = np.round(rng.random(600) * 0.7 + 0.3 * labels, 1)
    rows = [
        ("a", i, *case) for i, case in enumerate(zip(labels.tolist(), scores.tolist()))
    ]
    cases_df = frame(spark, CASES_SCHEMA, [*rows, ("one class", 1, 0, 0.5)])
    resamples = draw_resamples(cases_df, ["task"], repeats=500, size=200)
    sample_indices = rng.integers(600, size=(2000, 200))

    intervals = {row.task: row for row in bootstrap_ci(resamples).collect()}
    aucs = [pairwise_auc(labels[idx], scores[idx]) for idx in sample_indices]
    assert intervals["a"].n_cases == 600 and intervals["one class"].auc_mean is None
    assert intervals["a"].auc_mean == pytest.approx(
        np.mean(aucs), abs=0.2 * np.std(aucs)
    )
    assert intervals["a"].auc_std == pytest.approx(np.std(aucs), rel=0.15)

    columns = ("fpr_pct", "tpr_mean", "band_low", "band_high")
    band = np.array(collect_sorted(mean_roc_band(resamples), *columns))
    curves = np.array(
        [interpolate_tpr(labels[idx], scores[idx]) for idx in sample_indices]
    )
    assert band[:, 0].tolist() == list(range(101))
    assert (np.diff(band[:, 1]) >= 0).all() and band[-1, 1] == 1
    np.testing.assert_allclose(band[:, 1], curves.mean(axis=0), atol=0.01)
    expected_bounds = np.quantile(curves, [0.025, 0.975], axis=0)
    np.testing.assert_allclose(band[:, 2:].T, expected_bounds, atol=0.03)


@pytest.fixture(scope="module")
def scored_dir(spark, tmp_path_factory):
    cases = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)] * 50
    rows = [
        {
            "stay_id": i,
            f"{TASK}_gt": label,
            f"{TASK}_lr_prob": score,
            f"{TASK}_rf_prob": 1 - score,
        }
        for i, (label, score) in enumerate(cases)
    ]
    return write_sources(tmp_path_factory.mktemp("scored"), {"saved_predictions": rows})


@pytest.mark.parametrize("summary", [bootstrap_ci, mean_roc_band])
def test_resampling_uses_sort_merge_join_above_broadcast_threshold(
    spark, monkeypatch, capsys, summary
):
    cases_df = frame(
        spark, CASES_SCHEMA, [("a", i, i % 2, i % 7 / 7) for i in range(60)]
    )
    expected = collect_sorted(
        summary(draw_resamples(cases_df, ["task"], repeats=30, size=40))
    )
    monkeypatch.setattr(bootstrap, "BROADCAST_CASES", 0)
    resamples = draw_resamples(cases_df, ["task"], repeats=30, size=40)
    resamples.counts.explain()
    assert "SortMergeJoin [case_number" in capsys.readouterr().out
    assert collect_sorted(summary(resamples)) == [
        pytest.approx(row) for row in expected
    ]
