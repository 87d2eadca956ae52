"""Merge variables according to user-supplied pairs, which may chain and branch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from staygrid.operators.aggregates import bin_mean_count
from staygrid.operators.joins import join_lookup
from staygrid.storage.scratch import save_step

PAIR_COLUMNS = {"variable": "string", "merged_into": "string"}

# Initial recursion depth limit. It is quadrupled until every chain ends before the limit.
FIRST_HOPS = 8

# DISTINCT avoids a row explosion when many paths of equal length connect the same two variables.
_MERGE_CHAINS_SQL = """
WITH RECURSIVE walks (variable, target, hops) MAX RECURSION LEVEL {levels} AS (
    SELECT variable, merged_into, 1 FROM {pairs}
    UNION ALL
    SELECT DISTINCT walks.variable, step.merged_into, hops + 1
    FROM walks JOIN {pairs} AS step ON step.variable = walks.target
    WHERE hops < {hops} AND walks.target <> walks.variable
)
SELECT * FROM walks LIMIT ALL
"""


class MergeError(ValueError):
    """Raised when the merge pairs cannot be applied."""


def resolve_merge_targets(pairs: DataFrame) -> DataFrame:
    """Return (variable, target) rows mapping each merged variable to all its terminal variables.

    Names are compared exactly. Pair order and duplicate pairs do not affect the result. Raises
    `MergeError` if the pairs contain a cycle or a null name.
    """
    pairs = save_step(pairs.select(*PAIR_COLUMNS).distinct())
    if invalid_pair := pairs.filter("variable IS NULL OR merged_into IS NULL").first():
        raise MergeError(f"A merge pair lacks a name: {invalid_pair.asDict()}")
    max_hops = FIRST_HOPS
    while True:
        paths = save_step(
            pairs.sparkSession.sql(
                _MERGE_CHAINS_SQL, pairs=pairs, hops=max_hops, levels=max_hops + 1
            )
        )
        check_exprs = (
            "min(if(variable = target, variable, NULL))",
            "nvl(max(hops), 0)",
        )
        cycle_variable, depth = paths.selectExpr(*check_exprs).first()
        if cycle_variable is not None:
            raise MergeError(f"The merge pairs form a cycle through {cycle_variable}")
        if depth < max_hops:
            non_terminals = pairs.selectExpr("variable AS target")
            return save_step(
                paths.drop("hops").join(non_terminals, "target", "left_anti").distinct()
            )
        max_hops *= 4


def get_terminal_variables(pairs: DataFrame) -> DataFrame:
    """Return each `variable` that is a merge target and is not itself merged into another."""
    return pairs.selectExpr("merged_into AS variable").subtract(
        pairs.select("variable")
    )


def aggregate_merged_variables(partial_aggs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Apply the merges before `bin_mean_count`, so that they need no separate shuffle.

    A merged variable is replaced by its terminal variables, and its readings count once in each.
    """
    joined = join_lookup(
        partial_aggs, resolve_merge_targets(pairs), ["variable"], "left"
    )
    return bin_mean_count(joined.withColumn("variable", coalesce("target", "variable")))
