"""Seeded random hyperparameter search. Unlike a sequential search, fits can run concurrently."""

import math
import random
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, lit

from staygrid.config import TaskSpec
from staygrid.datasets.compiled import TaskData
from staygrid.evaluation.curves import ranking_metrics
from staygrid.functions.constants import literal_struct_array
from staygrid.models.baselines import ModelSpec, cross_validate, summarise_fold_auc
from staygrid.models.fitted import Classifier, load_model
from staygrid.models.forest import ForestSpec
from staygrid.models.logistic import LogisticSpec
from staygrid.models.training import (
    TrainingSet,
    filter_test_stays,
    filter_training_stays,
)
from staygrid.operators.sets import merge_summaries
from staygrid.session import checkpoint
from staygrid.storage.location import Location
from staygrid.storage.tables import latest_version, commit_version, settings_key

N_CANDIDATES = 15


@dataclass(frozen=True)
class SearchSpace:
    """Candidate specs, the number of folds, and the hyperparameters to report with their types."""

    candidates: Sequence[ModelSpec]
    n_folds: int
    settings: dict[str, str]


@dataclass(frozen=True)
class TuningResult:
    """Each candidate's mean held-out AUC, and the best candidate refitted on all training stays."""

    search: SearchSpace
    cv_aucs: list[float | None]
    best: int
    model: Classifier
    saw_both_classes: bool

    def test_cases(self, vectors_df: DataFrame) -> DataFrame:
        """Score the stays, or return no rows if single-class training made the model trivial."""
        return checkpoint(
            self.model.score(vectors_df.filter(lit(self.saw_both_classes)))
        )


def build_logistic_search(
    n_candidates: int = N_CANDIDATES, seed: int = 0
) -> SearchSpace:
    """Sample elastic net candidates, with `c` log-uniform between 0.01 and 5."""
    rng = random.Random(seed)
    candidates = [
        LogisticSpec(
            c=math.exp(rng.uniform(math.log(0.01), math.log(5))), l1_ratio=rng.random()
        )
        for _ in range(n_candidates)
    ]
    return SearchSpace(candidates, 5, {"c": "double", "l1_ratio": "double"})


def build_forest_search(n_candidates: int = N_CANDIDATES, seed: int = 0) -> SearchSpace:
    """Sample random forests, varying tree count, depth, leaf size and feature and row fractions."""
    rng = random.Random(seed)

    def sample_candidate() -> ForestSpec:
        min_leaf = rng.randint(1, 11)
        return ForestSpec(
            n_trees=rng.randint(50, 200),
            max_depth=rng.randint(3, 30),
            min_split=rng.randint(2, min(2 * min_leaf, 11)),
            min_leaf=min_leaf,
            feature_share=math.exp(rng.uniform(math.log(0.2), 0)),
            sample_share=rng.uniform(0.2, 1),
        )

    param_types = dict.fromkeys(
        ("n_trees", "max_depth", "min_split", "min_leaf"), "int"
    )
    param_types |= dict.fromkeys(("feature_share", "sample_share"), "double")
    return SearchSpace(
        [sample_candidate() for _ in range(n_candidates)], 2, param_types
    )


def tune(data: TaskData, task: TaskSpec, search: SearchSpace) -> TuningResult:
    """Select the candidate with the highest cross-validated AUC, taking the first on a tie.

    The result is cached alongside the data, so an identical search is not run again.
    """

    def run_search(version_dir: Location) -> dict:
        training = TrainingSet(
            filter_training_stays(data.vectors(task)), search.n_folds
        )
        summary_df = summarise_fold_auc(
            cross_validate(training, search.candidates), ["candidate"]
        )
        # Round so that floating-point summation order cannot break a tie.
        auc_by_candidate = dict(
            summary_df.select("candidate", F.round("cv_auc_mean", 12)).collect()
        )
        aucs = [auc_by_candidate.get(idx) for idx in range(len(search.candidates))]
        best_idx = max(
            range(len(aucs)), key=lambda idx: -1 if aucs[idx] is None else aucs[idx]
        )
        search.candidates[best_idx].fit(training).save(version_dir)
        return {
            "cv_aucs": aucs,
            "best": best_idx,
            "saw_both_classes": all(training.class_sizes()),
        }

    folder = data.model_folder(task, f"search-{settings_key(asdict(search))}")
    version = latest_version(folder) or commit_version(folder, run_search)
    return TuningResult(search, model=load_model(version.files), **version.record)


def build_tuning_report(vectors_df: DataFrame, result: TuningResult) -> DataFrame:
    """Return one row per candidate with hyperparameters and CV AUC, plus test AUC for the best."""
    param_types = result.search.settings
    candidates = literal_struct_array(
        (
            (
                idx + 1,
                *(getattr(spec, name) for name in param_types),
                auc,
                idx == result.best,
            )
            for idx, (spec, auc) in enumerate(
                zip(result.search.candidates, result.cv_aucs)
            )
        ),
        candidate="int",
        **param_types,
        cv_auc="double",
        is_best="boolean",
    )
    test_metrics_df = ranking_metrics(
        result.test_cases(filter_test_stays(vectors_df)), ["split"]
    )
    return (
        merge_summaries(
            vectors_df.selectExpr("count(*) AS n_stays"), test_metrics_df.select("auc")
        )
        .select("*", inline(candidates))
        .withColumn("test_auc", expr("if(is_best, auc, NULL)"))
        .select("candidate", "n_stays", *param_types, "cv_auc", "is_best", "test_auc")
    )
