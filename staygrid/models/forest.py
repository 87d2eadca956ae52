"""Class-balanced random forests, trained and scored with Spark ML."""

from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import cache
from threading import Lock, Semaphore

from pyspark.ml.classification import RandomForestClassifier

from staygrid.models.fitted import Classifier, ConstantModel, ForestModel
from staygrid.models.training import BASE_PARTITIONS, TrainingSet

MIN_PARTITIONS = 4

# Per-task memory for split statistics. Below Spark's default because many fits run concurrently.
_TASK_MEGABYTES = 64

# Extra large fits allowed beyond those that saturate the cores, since each idles between passes.
MAX_CONCURRENT_FORESTS = 2

_places = cache(Semaphore)
_finding_places = Lock()


@dataclass(frozen=True)
class ForestSpec:
    """Random forest settings. Without `feature_share`, each split tries sqrt(n_features) features.

    A fully grown forest has about 16 nodes per training stay and must fit in one process's memory,
    so training uses a random sample of at most `max_stays` stays. Scoring has no such limit.

    Training runs in `partitions` tasks, derived from the sample size by default. Spark ML seeds
    bootstrap sampling per partition, so results are reproducible for a fixed partition count.
    """

    n_trees: int = 100
    max_depth: int = 30
    min_split: int = 2
    min_leaf: int = 1
    feature_share: float | None = None
    sample_share: float = 1.0
    seed: int = 0
    max_stays: int = 50_000
    partitions: int | None = None

    def __post_init__(self):
        # Spark ML has no min_split, but a node needs at least 2 * min_leaf samples to split.
        if self.min_split > 2 * self.min_leaf:
            raise ValueError("min_split can be at most twice min_leaf")

    def fit(self, training: TrainingSet, holdout_fold: int | None = None) -> Classifier:
        """Fit a random forest, falling back to a constant model if either class is missing."""
        default_partitions = max(
            training.count_partitions(self.max_stays), MIN_PARTITIONS
        )
        sample = training.laid_out(
            self.partitions or default_partitions, self.max_stays
        )
        class_counts = sample.class_sizes(holdout_fold)
        if not class_counts.all():
            return ConstantModel.of(class_counts)
        # Integer weights sum exactly in any order, which keeps tie-breaking deterministic.
        weighted_df = sample.weighted(class_counts[::-1], holdout_fold)
        estimator = RandomForestClassifier(
            weightCol="weight",
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy=(
                f"{self.feature_share:f}" if self.feature_share else "sqrt"
            ),
            subsamplingRate=self.sample_share,
            seed=self.seed,
            maxMemoryInMB=_TASK_MEGABYTES,
            # Avoid sending the partially built trees to every task on every pass.
            cacheNodeIds=True,
        )
        with _limit_concurrent_fits(training, default_partitions):
            return ForestModel(estimator.fit(weighted_df))


def _limit_concurrent_fits(
    training: TrainingSet, n_partitions: int
) -> AbstractContextManager:
    """Return a context manager that limits concurrent fits of large forests across threads.

    Each fit holds a binned copy of its training data on the executors and all node statistics on
    the driver. Once the cores are saturated, additional fits only consume more memory.
    """
    if n_partitions <= MIN_PARTITIONS:
        return nullcontext()
    n_cores = training.spark.sparkContext.defaultParallelism
    with _finding_places:
        return _places(n_cores // BASE_PARTITIONS + MAX_CONCURRENT_FORESTS)
