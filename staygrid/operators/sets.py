"""Union DataFrames and compare their ids."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, bool_or, lit, size, when


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(_union_pair, allow_missing=True), dfs)


def union_tagged(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, prepending `tag_col` with each input's name."""
    tagged = (df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items())
    return reduce(partial(_union_pair, allow_missing=False), tagged)


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """The distinct rows of all frames."""
    return union_by_name(dfs).distinct()


def apply_cumulative_filters(
    df: DataFrame, conditions: Mapping[str, Column]
) -> dict[str, DataFrame]:
    """Apply the named conditions in order and return the rows remaining after each one."""
    filtered = {}
    for name, cond in conditions.items():
        filtered[name] = df = df.filter(cond)
    return filtered


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge one-row summaries with different columns into a single row."""
    unioned = union_by_name(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def find_mismatched_ids(dfs: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return ids missing from at least one input. `found_in` lists the inputs that contain them."""
    ids = union_tagged("frame", {name: df.select(key) for name, df in dfs.items()})
    presence_exprs = (when(bool_or(ids["frame"] == name), name) for name in sorted(dfs))
    membership = ids.groupBy(key).agg(
        array_compact(array(*presence_exprs)).alias("found_in")
    )
    return membership.filter(size("found_in") < len(dfs))


def _union_pair(upper: DataFrame, lower: DataFrame, allow_missing: bool) -> DataFrame:
    return upper.unionByName(lower, allowMissingColumns=allow_missing)
