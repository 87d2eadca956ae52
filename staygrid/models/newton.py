"""Batched cross-validation of logistic regression candidates using Newton's method.

Spark ML runs hundreds of jobs per fit. Newton's method converges in about ten iterations, and here
the fits share each pass over the data: every partition computes partial sums of the loss, gradient
and Hessian for each fit, the sums are shuffled by fit, and the reducer solves for the next step.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import batched, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from staygrid.models.fitted import ConstantModel
from staygrid.models.logistic import (
    GAIN_TOLERANCE,
    NEGLIGIBLE_LOSS,
    LogisticSpec,
    NotConvergedError,
    compute_feature_moments,
)
from staygrid.models.training import FoldedStays, TrainingSet

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HELD_OUT_SCHEMA = "candidate int, fold int, stay_id long, label int, score double"

# The Hessian grows quadratically with the feature count, so wider vectors fall back to Spark ML.
MAX_INPUTS = 1500

# Per-task memory budget for Hessians, which limits how many fits share a pass.
CURVATURE_BYTES = 128 * 1024 * 1024

# Keeps the step finite when features are collinear, without changing the optimum.
_DAMPING = 1e-9

_MAX_SIGN_CHANGES = 200


class _FoldProblem(NamedTuple):
    """The held-out fold, class weights and per-coefficient L1 and L2 penalties of one fit."""

    fold: int
    weights: np.ndarray
    l1: np.ndarray
    l2: np.ndarray


class _FitState:
    """Optimiser state for one fit, over the standardised non-constant features, intercept last."""

    def __init__(
        self, spec: LogisticSpec, fold: int, class_counts: np.ndarray, std: np.ndarray
    ):
        inv_std = np.append(1 / std[std > 0], 0)
        penalty = 1 / (spec.c * int(class_counts.sum()))
        l1 = spec.l1_ratio * penalty * inv_std
        l2 = (1 - spec.l1_ratio) * penalty * inv_std**2
        self.recipe = spec
        self.problem = _FoldProblem(fold, 0.5 / class_counts, l1, l2)
        self.point = self.trial = np.zeros_like(inv_std)
        self.objective = np.inf
        self.n_steps = 0
        self.finished = False

    def advance(self, objective: float, gain: float, step: np.ndarray) -> None:
        """Accept the trial point and try `step` next, or backtrack by half if it is worse."""
        if objective <= self.objective:
            self.point, self.trial, self.objective = (
                self.trial,
                self.trial + step,
                objective,
            )
            tolerance = min(self.recipe.tolerance, GAIN_TOLERANCE)
            self.finished = gain <= tolerance * max(objective, NEGLIGIBLE_LOSS)
        else:
            self.trial = (self.point + self.trial) / 2
        self.n_steps += 1
        if not self.finished and self.n_steps >= self.recipe.max_iterations:
            raise NotConvergedError(
                f"{self.recipe} stopped after {self.n_steps} iterations, where a step could "
                f"still lower the objective by {gain / max(objective, NEGLIGIBLE_LOSS):.2%}"
            )


def compute_held_out_scores(
    training: TrainingSet, specs: Sequence[LogisticSpec]
) -> DataFrame:
    """Return each stay's out-of-fold score for every spec, as HELD_OUT_SCHEMA rows."""
    stays = training.laid_out(training.count_partitions())
    mean, std = compute_feature_moments(stays.weighted([1, 1], None))
    class_counts = {fold: stays.class_sizes(fold) for fold in stays.folds}
    fit_keys = list(product(stays.folds, range(len(specs))))
    fits = {
        (fold, idx): _FitState(specs[idx], fold, class_counts[fold], std)
        for fold, idx in fit_keys
        if class_counts[fold].all()
    }
    fits_per_pass = max(1, CURVATURE_BYTES // (8 * (np.count_nonzero(std) + 1) ** 2))
    for group in batched(fits.values(), fits_per_pass):
        while active_fits := [fit for fit in group if not fit.finished]:
            for idx, objective, gain, step in _compute_newton_steps(
                stays, mean, std, active_fits
            ).collect():
                active_fits[idx].advance(objective, gain, np.array(step))
    coefs = {key: fit.trial for key, fit in fits.items()}
    fallback_scores = {
        fold: ConstantModel.of(counts).probability
        for fold, counts in class_counts.items()
    }

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = _build_design_matrix(batch, mean, std)
            folds = batch["fold"].to_numpy()
            for fold, idx in fit_keys:
                rows = batch.select(["fold", "stay_id", "label"]).filter(folds == fold)
                if (fold, idx) in coefs:
                    # Unlike a matrix product, a row-wise sum scores identical rows identically.
                    scores = _sigmoid(
                        (inputs[folds == fold] * coefs[fold, idx]).sum(axis=1)
                    )
                else:
                    scores = np.full(len(rows), fallback_scores[fold])
                rows = rows.add_column(
                    0, "candidate", pa.array(np.full(len(rows), idx, np.int32))
                )
                yield rows.append_column("score", pa.array(scores))

    features_df = stays.rows.selectExpr(
        "fold", "bigint(stay_id)", "int(label)", "features"
    )
    return features_df.mapInArrow(score_partition, HELD_OUT_SCHEMA)


def _compute_newton_steps(
    stays: FoldedStays,
    mean: np.ndarray,
    std: np.ndarray,
    active_fits: Sequence[_FitState],
) -> DataFrame:
    """Compute each fit's objective, step and predicted gain at its trial point in one pass."""
    problems = [fit.problem for fit in active_fits]
    points = [fit.trial for fit in active_fits]
    n_coefs = len(points[0])

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(problems))
        gradients = np.zeros((len(problems), n_coefs))
        hessians = np.zeros((len(problems), n_coefs, n_coefs))
        for batch in batches:
            inputs = _build_design_matrix(batch, mean, std)
            folds = batch["fold"].to_numpy()
            labels = batch["label"].to_numpy()
            for idx, problem in enumerate(problems):
                if idx == 0 or problem.fold != problems[idx - 1].fold:
                    x = inputs[folds != problem.fold]
                    y = labels[folds != problem.fold]
                    weighted_x = np.empty_like(x)
                log_odds = x @ points[idx]
                weights = problem.weights[y]
                probs = _sigmoid(log_odds)
                np.multiply(
                    x, np.sqrt(weights * probs * (1 - probs))[:, None], out=weighted_x
                )
                losses[idx] += weights @ np.logaddexp(0, (1 - 2 * y) * log_odds)
                gradients[idx] += (weights * (probs - y)) @ x
                hessians[idx] += weighted_x.T @ weighted_x
        upper = np.triu_indices(n_coefs)
        for idx in range(len(problems)):
            sums = np.r_[losses[idx], gradients[idx], hessians[idx][upper]]
            yield pa.record_batch({"fit": [idx], "sums": [sums.tobytes()]})

    def solve_step(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        idx = key[0].as_py()
        problem, point = problems[idx], points[idx]
        sums = sum(
            np.frombuffer(value.as_buffer())
            for batch in batches
            for value in batch["sums"]
        )
        hessian = np.zeros((n_coefs, n_coefs))
        upper = np.triu_indices(n_coefs)
        hessian[upper] = hessian.T[upper] = sums[1 + n_coefs :]
        hessian += np.diag(problem.l2 + _DAMPING)
        step, gain = _solve_proximal_step(
            point, sums[1 : 1 + n_coefs] + problem.l2 * point, hessian, problem.l1
        )
        objective = sums[0] + problem.l1 @ abs(point) + problem.l2 @ point**2 / 2
        yield pa.record_batch(
            {"fit": [idx], "objective": [objective], "gain": [gain], "step": [step]}
        )

    n_partitions = min(
        len(problems), stays.rows.sparkSession.sparkContext.defaultParallelism
    )
    return (
        stays.rows.mapInArrow(compute_partial_sums, "fit long, sums binary")
        .repartition(n_partitions, "fit")
        .groupBy("fit")
        .applyInArrow(
            solve_step, "fit long, objective double, gain double, step array<double>"
        )
    )


def _solve_proximal_step(
    point: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the step that minimises an L1-penalised quadratic, and the resulting decrease.

    Uses an active-set method. The penalty is linear while no coefficient changes sign, so one
    linear solve gives the minimum. Coefficients that would cross zero are clipped to zero, and
    the system is solved again for the rest.
    """

    def compute_gain(candidate: np.ndarray) -> float:
        step = candidate - point
        return -(
            gradient @ step
            + step @ hessian @ step / 2
            + l1 @ (abs(candidate) - abs(point))
        )

    best, gain = point, 0.0
    for _ in range(_MAX_SIGN_CHANGES if l1.any() else 1):
        smooth_gradient = gradient + hessian @ (best - point)
        at_zero = (best == 0) & (l1 > 0)
        signs = np.where(at_zero, -np.sign(smooth_gradient), np.sign(best)) * (l1 > 0)
        active = ~at_zero | (abs(smooth_gradient) > l1)
        while True:
            direction, rhs = np.zeros_like(best), -(smooth_gradient + l1 * signs)
            direction[active] = np.linalg.solve(
                hessian[np.ix_(active, active)], rhs[active]
            )
            wrong_sign = at_zero & (direction * signs < 0)
            if not wrong_sign.any():
                break
            active &= ~wrong_sign
        trials = (best + direction / 2**halvings for halvings in range(50))
        clipped = (np.where(trial * signs < 0, 0, trial) for trial in trials)
        improved = next(
            (trial for trial in clipped if compute_gain(trial) > gain * (1 + 1e-12)),
            None,
        )
        if improved is None:
            break
        best, gain = improved, compute_gain(improved)
    return best - point, gain


def _build_design_matrix(
    batch: pa.RecordBatch, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Standardise the non-constant features and append a column of ones for the intercept."""
    non_constant = std > 0
    values = (
        batch["features"].flatten().to_numpy().reshape(len(batch), len(non_constant))
    )
    if not np.isfinite(values).all():
        raise ValueError("Features must not be NaN or infinite")
    inputs = np.ones((len(batch), non_constant.sum() + 1))
    inputs[:, :-1] = (values.compress(non_constant, axis=1) - mean[non_constant]) / std[
        non_constant
    ]
    return inputs


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
