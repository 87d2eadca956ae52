"""Input size estimation and size-based repartitioning for DataFrames."""

import math

from pyspark.sql import DataFrame

# Plan nodes with known rather than estimated sizes: files, catalog tables and numeric ranges.
_STORED_RELATION_NODES = (
    "LogicalRelation",
    "HiveTableRelation",
    "DataSourceV2ScanRelation",
    "Range",
)

# Compressed readings expand roughly 10x in an aggregation's hash table.
STORED_BYTES_PER_TASK = 8 * 1024 * 1024

# A catalog table without statistics reports the maximum possible size.
_MAX_PLAUSIBLE_TASKS = 1 << 24


def estimate_input_bytes(df: DataFrame) -> float:
    """Return the total input size of `df`, or infinity if any input is not a stored relation.

    Sizes come from the files or from catalog statistics, after partition pruning.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        (
            int(str(leaf.stats().sizeInBytes()))
            if leaf.nodeName() in _STORED_RELATION_NODES
            else math.inf
        )
        for leaf in map(leaves.apply, range(leaves.size()))
    )


def repartition_by_input_size(df: DataFrame, *keys: str, held: int = 1) -> DataFrame:
    """Repartition by `keys`, deriving the partition count from the input size.

    Use this before an aggregation that barely reduces the row count and so would hold every row
    in memory. `held` is the number of copies that downstream steps keep, and multiplies the
    partition count. Returns `df` unchanged if its size is unknown or too small to fill a task on
    every core.
    """
    n_tasks = (
        math.inf
        if df.isStreaming
        else held * estimate_input_bytes(df) / STORED_BYTES_PER_TASK
    )
    if (
        not df.sparkSession.sparkContext.defaultParallelism
        < n_tasks
        < _MAX_PLAUSIBLE_TASKS
    ):
        return df
    return df.repartition(math.ceil(n_tasks), *keys)
