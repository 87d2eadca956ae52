"""Reproducible random splits, folds and resamples.

All randomness comes from hashing a seed and the stay id, so results do not depend on row order,
cluster size or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, floor, when, zeroifnull

from staygrid.operators.ranking import add_shuffled_rank

SPLITS = ("train", "dev", "test")
SPLIT_SEED = 41
FOLD_SEED = 42


def split_stays(
    stays: DataFrame,
    train_fraction: float = 0.7,
    dev_fraction: float = 0.1,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Return (stay_id, split, n_stays). Train and dev get their exact fractions, rounded down."""
    position = col("position")
    size = col("group_size")
    n_train = floor(size * train_fraction)
    n_dev = floor(size * dev_fraction)
    split = when(position < n_train, "train").when(position < n_train + n_dev, "dev")
    return add_shuffled_rank(stays.select("stay_id"), [], "stay_id", seed).select(
        "stay_id", split.otherwise("test").alias("split"), size.alias("n_stays")
    )


def add_fold_order(
    df: DataFrame, group_cols: Sequence[str], seed: int = FOLD_SEED
) -> DataFrame:
    """Add `deal`, the stay's pseudo-random rank among its group's train and dev stays.

    It is null for test stays. Folds are assigned round-robin: with k folds, as `deal` modulo k.
    """
    flagged = df.withColumn("_fitted", expr("split <> 'test'"))
    ranked = add_shuffled_rank(flagged, [*group_cols, "_fitted"], "stay_id", seed)
    return ranked.select(*df.columns, expr("if(_fitted, position, NULL) AS deal"))


def assign_folds(ranked: DataFrame, n_folds: int) -> DataFrame:
    """Replace `deal` with `fold`. Folds are not stratified and differ in size by at most one."""
    return ranked.withColumn("fold", expr(f"int(deal % {n_folds})")).drop("deal")


def balanced_resample(
    df: DataFrame, group_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Add `draws`, the stay's count in a class-balanced resample of its group, with replacement.

    Each stay generates one draw, which picks a class and then a position within that class. The
    draws therefore sum to the group size and are distributed as evenly as the stays. The number
    of groups must be small, such as one per prediction task.
    """
    class_counts = (
        df.groupBy(*group_cols, "label")
        .count()
        .groupBy(*group_cols)
        .agg(expr("sort_array(collect_list(struct(label, count))) AS classes"))
    )
    hash_args = ", ".join([str(seed), *group_cols, "stay_id"])
    draws = (
        df.select(*group_cols, "stay_id")
        .join(broadcast(class_counts), list(group_cols))
        .withColumn(
            "drawn",
            expr(f"classes[pmod(xxhash64('class', {hash_args}), size(classes))]"),
        )
        .withColumn(
            "position", expr(f"pmod(xxhash64('stay', {hash_args}), drawn.count)")
        )
        .select(*group_cols, "drawn.label", "position")
        .groupBy(*group_cols, "label", "position")
        .agg(count("*").alias("draws"))
    )
    return (
        add_shuffled_rank(df, [*group_cols, "label"], "stay_id", seed)
        .join(draws, [*group_cols, "label", "position"], "left")
        .select(*df.columns, zeroifnull("draws").alias("draws"))
    )
