"""Portable baseline models, each packaged as a PipelineModel that scores raw hourly rows.

A package contains the outlier bounds for both sources, the normalisation statistics, the feature
order and variable merges, the width and number of observed bins, and the classifier. It depends on
no table, stage or rule from the original study, and each stay is scored from its own rows only.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from staygrid.datasets.compiled import TaskData
from staygrid.functions.constants import isin_literals
from staygrid.layout import FEATURES, VARIABLES
from staygrid.models.saved import Models, fit_missing, load_models
from staygrid.models.transformers import (
    SparseCellEncoder,
    OutlierFilter,
    BaseTransformer,
    Standardiser,
    WindowAssembler,
)
from staygrid.operators.merges import resolve_merge_targets
from staygrid.operators.sets import union_by_name
from staygrid.plans.stages import ADAPTERS
from staygrid.session import coalesce_to_core_count, run_concurrently
from staygrid.sources.adapter import Adapter
from staygrid.storage.location import Location
from staygrid.storage.scratch import save_step
from staygrid.storage.tables import require_latest_version, commit_version

# Packages keyed by (task name, model name).
Packages = Mapping[tuple[str, str], PipelineModel]


def build_packages(data: TaskData, models: Models) -> Packages:
    """Build a pipeline for each model, prepending the preprocessing used on its training data."""
    config = data.source.config
    bounds = {
        name: adapter_cls(data.workspace.sources, replace(config, source=name)).bounds
        for name, adapter_cls in ADAPTERS.items()
    }
    statistics = {
        row.variable: (row.mean, row.std) for row in data.statistics().collect()
    }
    merges = _get_active_merges(data.source)

    def build_preprocessing(n_observed_bins: int) -> list[BaseTransformer]:
        return [
            SparseCellEncoder(
                features=FEATURES, bin_hours=config.bin_hours, merges=merges
            ),
            OutlierFilter(bounds=bounds, source=config.source),
            Standardiser(statistics=statistics),
            WindowAssembler(
                features=FEATURES,
                observed=n_observed_bins,
                leading_gaps=config.leading_gaps,
            ),
        ]

    return {
        (task.name, name): PipelineModel(
            [*build_preprocessing(task.observed), *model.stages()]
        )
        for (task, name), model in models.items()
    }


def _get_active_merges(adapter: Adapter) -> list[tuple[str, str]]:
    """Return (variable, final target) pairs for the merged variables.

    Both names are among the 82 measured variables, however long the chain of merges between them.
    """
    if not adapter.config.variable_merges:
        return []
    targets_df = resolve_merge_targets(adapter.user_tables["variable_merges"])
    measured_rows = targets_df.filter(isin_literals("variable", VARIABLES)).collect()
    return sorted((row.variable, row.target) for row in measured_rows)


def package_baselines(data: TaskData, folder: Location) -> Location:
    """Compile the data, fit any missing baselines, and save all baselines as packages."""
    fit_missing(data.compile())
    return save_packages(build_packages(data, load_models(data)), folder)


def save_packages(packages: Packages, folder: Location) -> Location:
    """Save a new version of the packages. Each TASK/MODEL folder is self-contained and portable."""

    def write_version(version_dir: Location) -> dict:
        def save_package(key: tuple[str, str]) -> None:
            packages[key].save((version_dir / "/".join(key)).path)

        run_concurrently(folder.spark, save_package, packages)
        return {"packages": list(packages)}

    return commit_version(folder, write_version).files


def load_packages(folder: Location) -> Packages:
    version = require_latest_version(folder)
    keys = [tuple(key) for key in version.record["packages"]]
    paths = ((version.files / "/".join(key)).path for key in keys)
    return dict(zip(keys, run_concurrently(folder.spark, PipelineModel.load, paths)))


def with_source_bounds(package: PipelineModel, source: str) -> PipelineModel:
    """Return a copy of the package that uses the outlier bounds of `source`."""
    stages = (
        (
            stage.copy({stage.source: source})
            if isinstance(stage, OutlierFilter)
            else stage
        )
        for stage in package.stages
    )
    return PipelineModel(list(stages))


def score_packages(packages: Packages, hourly_df: DataFrame, source: str) -> DataFrame:
    """Return (task, model, stay_id, score) for every stay in a source's raw hourly rows.

    The scores match each package's own `transform`, but leading stages shared by several packages
    run only once. The wide input is therefore scanned once, regardless of the number of packages.
    """
    return _score_from_stage(packages, hourly_df, source, first_stage=0)


def score_cells(packages: Packages, cells_df: DataFrame, source: str) -> DataFrame:
    """Like `score_packages`, but for input already in SparseCellEncoder's output format."""
    return _score_from_stage(packages, cells_df, source, first_stage=1)


def _score_from_stage(
    packages: Packages, df: DataFrame, source: str, first_stage: int
) -> DataFrame:
    stages = {
        key: with_source_bounds(package, source).stages[first_stage:]
        for key, package in packages.items()
    }
    results = _transform_all(df, stages)
    # Score each package in its own job. In a shared job, every task would deserialise them all.
    score_dfs = (
        coalesce_to_core_count(result_df.select("stay_id", "score"))
        for result_df in results.values()
    )
    saved_dfs = run_concurrently(df.sparkSession, save_step, score_dfs)
    return union_by_name(
        scores_df.select(
            lit(task).alias("task"), lit(model).alias("model"), "stay_id", "score"
        )
        for (task, model), scores_df in zip(results, saved_dfs)
    )


def _transform_all(
    df: DataFrame, pipelines: Mapping[tuple, Sequence[Transformer]]
) -> dict:
    """Run every pipeline, materialising the output of shared stages where pipelines diverge."""

    def run_branch(branch: dict) -> dict:
        result_df = df
        while len(_group_by_first_stage(branch)) == 1 and all(branch.values()):
            result_df = next(iter(branch.values()))[0].transform(result_df)
            branch = {key: stages[1:] for key, stages in branch.items()}
        if not any(branch.values()):
            return dict.fromkeys(branch, result_df)
        return _transform_all(save_step(result_df), branch)

    results = run_concurrently(
        df.sparkSession, run_branch, _group_by_first_stage(pipelines)
    )
    return {key: result_df for branch in results for key, result_df in branch.items()}


def _group_by_first_stage(
    pipelines: Mapping[tuple, Sequence[Transformer]],
) -> list[dict]:
    """Group pipelines that start with the same stage."""
    groups = defaultdict(dict)
    for key, stages in pipelines.items():
        groups[tuple(map(_get_stage_key, stages[:1]))][key] = stages
    return list(groups.values())


def _get_stage_key(stage: Transformer) -> tuple:
    has_settings = isinstance(stage, BaseTransformer)
    return type(stage), (
        json.dumps(stage.settings, sort_keys=True) if has_settings else id(stage)
    )
