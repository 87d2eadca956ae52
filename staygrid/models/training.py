"""Training data for one task, assigned to folds and partitioned once for reuse across fits."""

import math
from collections.abc import Sequence
from threading import Lock

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size, zeroifnull

from staygrid.operators.sampling import SPLITS, assign_folds
from staygrid.session import checkpoint

N_FOLDS = 5

# As the data grows, add small partitions up to BASE_PARTITIONS, then let each partition grow by
# up to PARTITION_GROWTH_FACTOR before adding more.
CELLS_PER_PARTITION = 2_000_000
BASE_PARTITIONS = 8
PARTITION_GROWTH_FACTOR = 8


def filter_training_stays(vectors_df: DataFrame) -> DataFrame:
    """Return the train and dev stays, which are used for fitting."""
    return vectors_df.filter("split <> 'test'")


def filter_test_stays(vectors_df: DataFrame) -> DataFrame:
    """Return the test stays, which must never be used for fitting."""
    return vectors_df.filter("split = 'test'")


def filter_by_split(vectors_df: DataFrame, split: str) -> DataFrame:
    """Return the stays in `split`, or every stay if `split` is 'all'."""
    if split not in (*SPLITS, "all"):
        raise ValueError(
            f"Unknown split {split!r}; choose one of {', '.join(SPLITS)} or all"
        )
    return vectors_df if split == "all" else vectors_df.filter(col("split") == split)


class FoldedStays:
    """A (stay_id, label, fold, features) DataFrame with its class counts per fold."""

    def __init__(self, df: DataFrame, n_folds: int):
        self.rows = df
        self._sizes = np.zeros((n_folds, 2), np.int64)
        for fold, label, count in df.groupBy("fold", "label").count().collect():
            self._sizes[fold, label] = count
        self.n_stays = int(self._sizes.sum())
        self.folds = np.flatnonzero(self._sizes.sum(axis=1)).tolist()

    def class_sizes(self, held_out_fold: int | None = None) -> np.ndarray:
        """Return the negative and positive counts, optionally excluding one fold."""
        return self._sizes.sum(axis=0) - (
            0 if held_out_fold is None else self._sizes[held_out_fold]
        )

    def weighted(
        self, class_weights: Sequence[float], held_out_fold: int | None
    ) -> DataFrame:
        """Return (label, weight, features) rows for Spark ML, optionally excluding one fold."""
        weight = expr(f"if(label = 1, {class_weights[1]}D, {class_weights[0]}D)").alias(
            "weight"
        )
        train_df = self.rows.filter(~col("fold").eqNullSafe(held_out_fold))
        return train_df.select(
            "label", weight, array_to_vector("features").alias("features")
        )


class TrainingSet(FoldedStays):
    """Compiled feature vectors assigned to cross-validation folds."""

    def __init__(
        self,
        vectors_df: DataFrame,
        n_folds: int = N_FOLDS,
        cells_per_partition: int = CELLS_PER_PARTITION,
    ):
        self.spark = vectors_df.sparkSession
        self._vectors, self._n_folds = vectors_df, n_folds
        super().__init__(self._in_folds(vectors_df), n_folds)
        self.n_inputs = (
            vectors_df.select(size("features")).first()[0] if self.n_stays else 0
        )
        self._cells_per_partition = cells_per_partition
        self._samples: dict[tuple[int, int], FoldedStays] = {}
        self._sampling = Lock()

    def count_partitions(self, max_stays: float = math.inf) -> int:
        """Return the partition count for a sample, based on data size and never on cluster size."""
        n_cells = min(max_stays, self.n_stays) * self.n_inputs
        uncapped_count = max(1, math.ceil(n_cells / self._cells_per_partition))
        return max(
            min(uncapped_count, BASE_PARTITIONS),
            uncapped_count // PARTITION_GROWTH_FACTOR,
        )

    def laid_out(self, n_partitions: int, max_stays: float = math.inf) -> FoldedStays:
        """Return the stays repartitioned and sorted by stay_id, checkpointed for reuse.

        `max_stays` limits the result to the first stays in the random order given by `deal`.
        """
        key = n_partitions, max_stays
        with self._sampling:
            if key not in self._samples:
                sample_df = self._in_folds(
                    self._vectors.filter(zeroifnull("deal") < max_stays)
                )
                partitioned_df = sample_df.repartition(
                    n_partitions, "stay_id"
                ).sortWithinPartitions("stay_id")
                self._samples[key] = FoldedStays(
                    checkpoint(partitioned_df), self._n_folds
                )
        return self._samples[key]

    def _in_folds(self, vectors_df: DataFrame) -> DataFrame:
        folds_df = assign_folds(vectors_df, self._n_folds)
        return folds_df.selectExpr(
            "stay_id", "label", "nvl(fold, 0) AS fold", "features"
        )
