"""Running totals and ranks for groups that are too large for one task.

A window over a whole group would put that group in a single task. Instead, each group is split into
ordered blocks: one window runs within each block, and a second runs over the per-block aggregates
to compute each block's offset from the preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    least,
    lit,
    md5,
    row_number,
    substring,
    zeroifnull,
)

# The first three hex digits of a hash give 4,096 evenly sized blocks.
HASH_BLOCK_DIGITS = 3


def _cumulative_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str], frame_end: int
):
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `running_X`, the inclusive cumulative sum, and `total_X` for each value column X.

    `block` must be non-decreasing along `order_by`, and the group keys must not be null.
    """
    with_block = df.withColumn("_block", block)
    keys = [*group_cols, "_block"]
    earlier_blocks = _cumulative_window(group_cols, ["_block"], -1)
    all_blocks = _cumulative_window(group_cols, ["_block"], Window.unboundedFollowing)
    block_offsets = (
        with_block.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *keys,
            *(
                F.sum(name).over(earlier_blocks).alias(f"running_{name}")
                for name in value_cols
            ),
            *(
                F.sum(name).over(all_blocks).alias(f"total_{name}")
                for name in value_cols
            ),
        )
    )
    block_window = _cumulative_window(keys, order_by, Window.currentRow)
    local_sums = {f"_own_{name}": F.sum(name).over(block_window) for name in value_cols}
    running_sums = {
        f"running_{name}": zeroifnull(f"running_{name}") + col(f"_own_{name}")
        for name in value_cols
    }
    return (
        with_block.withColumns(local_sums)
        .join(block_offsets, keys)
        .withColumns(running_sums)
        .drop("_block", *local_sums)
    )


def compute_running_min(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    inclusive: bool,
) -> DataFrame:
    """Replace each value with the minimum over earlier rows, and the current row if `inclusive`."""
    with_block = df.withColumn("_block", block)
    keys = [*group_cols, "_block"]
    earlier_blocks = _cumulative_window(group_cols, ["_block"], -1)
    prefix_mins = (
        with_block.groupBy(*keys)
        .agg(*(F.min(name).alias(name) for name in value_cols))
        .select(
            *keys,
            *(
                F.min(name).over(earlier_blocks).alias(f"_{name}")
                for name in value_cols
            ),
        )
    )
    block_window = _cumulative_window(
        keys, order_by, Window.currentRow if inclusive else -1
    )
    return (
        with_block.withColumns(
            {name: F.min(name).over(block_window) for name in value_cols}
        )
        .join(prefix_mins, keys)
        .withColumns({name: least(name, f"_{name}") for name in value_cols})
        .select(*df.columns)
    )


def add_shuffled_rank(
    df: DataFrame, group_cols: Sequence[str], key: str, seed: int
) -> DataFrame:
    """Add `position`, a zero-based pseudo-random rank within each group, and `group_size`.

    Rows are ordered by md5('seed:key'). The order depends only on the seed and the group's keys,
    so it is stable across retries and repartitioning, and any SQL engine can reproduce it.
    """
    hashed = df.withColumns(
        {"_hash": md5(concat(lit(f"{seed}:"), col(key).cast("string"))), "row": lit(1)}
    )
    block = substring("_hash", 1, HASH_BLOCK_DIGITS)
    return add_running_totals(
        hashed, group_cols, block, ["_hash", key], ["row"]
    ).select(
        *df.columns,
        (col("running_row") - 1).alias("position"),
        col("total_row").alias("group_size"),
    )


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return each group's top k rows with their rank as `place`. Spark limits to k pre-shuffle."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)
