"""Aggregations over readings. All use partial aggregation before the shuffle to limit key skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from staygrid.functions.constants import isin_literals
from staygrid.functions.numbers import flush_to_zero, nan_to_null


def _pivot(
    readings: DataFrame,
    keys: Sequence[str],
    variables: Sequence[str],
    agg_template: str,
) -> DataFrame:
    """Pivot to one column per variable using `agg_template`, where {0} is the variable's value.

    Unlike Spark's pivot, this is a single aggregation, and it shuffles one row per key.
    """
    slot_cases = " ".join(
        f"WHEN '{name}' THEN {slot}" for slot, name in enumerate(variables)
    )
    agg_exprs = (
        expr(agg_template.format(f"if(slot = {slot}, value, NULL)") + f" AS {name}")
        for slot, name in enumerate(variables)
    )
    return (
        readings.filter(isin_literals("variable", variables))
        .withColumn("slot", expr(f"CASE variable {slot_cases} END"))
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def pivot_avg(
    readings: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Pivot to one mean column per variable, with a row for each key that has any of them."""
    return _pivot(readings, keys, variables, "avg({0})")


def tally_variables(
    readings: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Compute the sum (`total`) and count (`n`) per key for variables that are charted together."""
    wide_df = _pivot(
        readings, keys, variables, "struct(sum({0}) AS total, count({0}) AS n)"
    )
    tallies = unpivot_readings(wide_df, keys, variables).select(
        *keys, "variable", "value.*"
    )
    return tallies.filter("n > 0")


def tally_readings(
    entries: DataFrame, keys: Sequence[str], kind: str, variables: Sequence[str]
) -> DataFrame:
    """Compute the sum (`total`) and count (`n`) per key and variable from entries of mixed kinds.

    Entries of the given `kind` are charted together: they are averaged into one reading per key
    and variable, and flagged as `averaged`. All `variables` of that kind share one shuffled row
    per key. Every other entry counts as a separate reading.
    """
    slot_cases = " ".join(
        f"WHEN '{name}' THEN {slot}" for slot, name in enumerate(variables)
    )
    mean_exprs = (
        expr(f"avg(if(slot = {slot}, value, NULL)) AS {name}")
        for slot, name in enumerate(variables)
    )
    tally_structs = ", ".join(
        f"('{name}' AS variable, {name} AS total, 1L AS n)" for name in variables
    )
    return (
        entries.withColumns(
            {
                "slot": expr(
                    f"if(kind = '{kind}', CASE variable {slot_cases} END, NULL)"
                ),
                "variable": expr(f"if(kind = '{kind}', NULL, variable)"),
            }
        )
        .groupBy(*keys, "variable")
        .agg(*mean_exprs, F.sum("value").alias("total"), count("value").alias("n"))
        .selectExpr(
            *keys,
            "variable IS NULL AS averaged",
            f"inline(if(variable IS NULL, array({tally_structs}), array((variable, total, n))))",
        )
        .filter("total IS NOT NULL")
    )


def to_tallies(readings: DataFrame) -> DataFrame:
    """Convert readings to the (`total`, `n`) format of `tally_readings`, each with a count of 1."""
    return readings.withColumnRenamed("value", "total").withColumn("n", lit(1))


def unpivot_readings(
    wide_df: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Unpivot the variable columns into (keys, variable, value) rows, dropping null values."""
    long_df = wide_df.unpivot(list(keys), list(variables), "variable", "value")
    return long_df.filter(col("value").isNotNull())


def duplicate_aliased_readings(
    readings: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Duplicate each reading of a variable in `aliases` under the name it maps to."""
    variable = col("variable")
    pairs = (
        when(variable == name, lit([name, alias])) for name, alias in aliases.items()
    )
    return readings.withColumn("variable", explode(coalesce(*pairs, array(variable))))


def bin_mean_count(tallies: DataFrame) -> DataFrame:
    """Merge partial sums and counts into a `mean` and count (`n`) per stay, bin and variable."""
    return tallies.groupBy("stay_id", "bin", "variable").agg(
        flush_to_zero(F.sum("total") / F.sum("n")).alias("mean"), F.sum("n").alias("n")
    )


def bin_last(df: DataFrame, time_col: str, columns: Sequence[str]) -> DataFrame:
    """Return each column's latest non-null value per stay and bin, taking the maximum on ties."""
    latest_exprs = (
        F.max(when(col(name).isNotNull(), struct(time_col, name)))[name].alias(name)
        for name in columns
    )
    return df.groupBy("stay_id", "bin").agg(*latest_exprs)


def aggregate_event_spans(
    events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Aggregate point events into one interval per key, from the `first` to the `last` event."""
    return events.groupBy(*keys).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        count(time_col).alias("n_entries"),
    )


def aggregate_value_ranges(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the `lowest` and `highest` value per key. Results can be merged across batches."""
    value = nan_to_null(value_col)
    return df.groupBy(*keys).agg(
        F.min(value).alias("lowest"), F.max(value).alias("highest")
    )


def drop_conflicts(ranges: DataFrame, value_col: str) -> DataFrame:
    """Filter the output of `aggregate_value_ranges` to keys with exactly one distinct value."""
    consistent = ranges.filter(col("lowest") == col("highest"))
    return consistent.withColumnRenamed("lowest", value_col).drop("highest")


def get_latest_revision(
    df: DataFrame, keys: Sequence[str], revision_col: str, value_col: str
) -> DataFrame:
    """Return the latest revision's value per key. Rows of one revision must have the same value."""
    return df.groupBy(*keys).agg(max_by(value_col, revision_col).alias(value_col))
