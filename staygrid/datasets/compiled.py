"""Materialised design matrices for model training and testing."""

from collections.abc import Sequence
from operator import call

from pyspark.sql import DataFrame

from staygrid.config import BENCHMARK_TASKS, DEFAULT_CONFIG, ExtractConfig, TaskSpec
from staygrid.datasets.design import build_design_matrix
from staygrid.datasets.labels import build_source_labels
from staygrid.operators.sampling import add_fold_order
from staygrid.plans.stages import open_source
from staygrid.plans.statistics import get_statistics_folder, resolve_statistics
from staygrid.session import run_concurrently
from staygrid.sources.adapter import Adapter
from staygrid.storage.location import Location
from staygrid.storage.tables import StageStore, latest_version, settings_key
from staygrid.workspace import Workspace


class TaskData:
    """Labels and feature vectors for a set of tasks, given one source and configuration."""

    def __init__(
        self,
        workspace: Workspace,
        tasks: Sequence[TaskSpec] = BENCHMARK_TASKS,
        config: ExtractConfig = DEFAULT_CONFIG,
    ):
        self.workspace = workspace
        self.tasks = tuple(tasks)
        self.source: Adapter = open_source(workspace, config)
        folder = workspace.output / self.source.name / "tasks"
        self._store = StageStore(folder, self.source.settings)
        self._key = settings_key({"tasks": [task.name for task in tasks]})

    @property
    def reports(self) -> Location:
        """The report directory. Each non-default study gets its own subdirectory."""
        if (self.source.config, self.tasks) == (DEFAULT_CONFIG, BENCHMARK_TASKS):
            return self.workspace.reports
        return (
            self.workspace.reports
            / "studies"
            / f"{self._store.folder.name}-{self._key}"
        )

    def model_folder(self, task: TaskSpec, model: str) -> Location:
        """Return the directory for a model fitted on this data."""
        return self._store.folder / "models" / self._scale_key() / task.name / model

    def labels(self) -> DataFrame:
        """Return (task, stay_id, label, split) for eligible stays, materialised on first use."""

        def build_labels() -> DataFrame:
            self.source.save("stays")
            labels_df = build_source_labels(self.source, self.tasks).join(
                self.source.split(), "stay_id"
            )
            return labels_df.select("task", "stay_id", "label", "split")

        return self._store.materialize(f"labels-{self._key}", build_labels)

    def statistics(self) -> DataFrame:
        """Return the normalisation statistics, fitting and saving them first if needed."""
        self.source.save("stays")
        self.source.save("bins", "intervals")
        return resolve_statistics(self.workspace, self.source).table()

    def compile(self) -> "TaskData":
        """Build and save the feature vectors if they do not already exist."""
        self.save_stages()
        stats_df, labels_df = run_concurrently(
            self.workspace.spark, call, [self.statistics, self.labels]
        )
        self._store.materialize(
            self._vectors_name(),
            lambda: build_design_matrix(
                self.source, stats_df, add_fold_order(labels_df, ["task"]), self.tasks
            ),
            partition_by=["task"],
        )
        return self

    def vectors(self, task: TaskSpec | None = None) -> DataFrame:
        """Read the compiled (stay_id, label, split, deal, features, task) for one or all tasks."""
        vectors_df = self._store.find(self._vectors_name())
        if vectors_df is None:
            raise FileNotFoundError(
                f"No compiled data for these tasks in {self._store.folder.path}; compile it first"
            )
        return (
            vectors_df
            if task is None
            else vectors_df.filter(vectors_df["task"] == task.name)
        )

    def save_stages(self) -> None:
        """Materialise the source stages that the feature vectors depend on."""
        self.source.save("stays")
        self.source.save("bins", "intervals", "split")

    def _vectors_name(self) -> str:
        return f"vectors-{self._key}-{self._scale_key()}"

    def _scale_key(self) -> str:
        """Return a cache key for the statistics, so stale vectors and models are not reused."""
        stats_version = latest_version(
            get_statistics_folder(self.workspace, self.source.config)
        )
        return settings_key(stats_version.record["settings"] if stats_version else {})
