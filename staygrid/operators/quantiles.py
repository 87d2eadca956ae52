"""Exact quantiles for groups of any size.

Spark's exact percentile holds all of a group's distinct values in one task's memory. Here a first
pass brackets each quantile using a sketch with a guaranteed error bound. A second pass snaps every
value outside the brackets to a bracket edge. This preserves the requested order statistics and
leaves only a small fraction of the distinct values to count and sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    broadcast,
    col,
    count,
    expr,
    percentile_approx,
    stddev_samp,
    when,
)

from staygrid.functions.numbers import flush_to_zero, nan_to_null

SKETCH_ACCURACY = 10_000


def describe(
    df: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return n_rows and the n, mean, std, min, max and quantiles of `value` for each group.

    The number of groups must be small, since their summaries are broadcast.

    Nulls and NaN are skipped. Quantile q lies at position q * (n - 1), interpolated linearly.
    `accuracy` affects only the cost: about 6 / accuracy of a group is sorted for each quantile.
    """
    values = df.select(*group_cols, nan_to_null("value").alias("value"))
    margin = 3 / accuracy
    brackets = [
        (max(q - margin, 0.0), min(q + margin, 1.0)) for q in sorted(quantiles.values())
    ]
    edges = [edge for bracket in brackets for edge in bracket]
    stats = {
        "n_rows": count("*"),
        "n": count("value"),
        "mean": flush_to_zero(avg("value")),
        "std": flush_to_zero(stddev_samp("value")),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
    }
    summary = values.groupBy(*group_cols).agg(
        percentile_approx("value", edges, accuracy).alias("edges"),
        *(stat.alias(name) for name, stat in stats.items()),
    )
    passthrough = [any_value(name).alias(name) for name in stats]
    # In a small group the margin is less than one rank, so its values are not snapped.
    is_small = col("n") <= 2 * accuracy
    snapped_value = when(is_small, col("value")).otherwise(
        _snap_to_brackets(len(quantiles))
    )
    return (
        values.join(broadcast(summary), list(group_cols))
        .groupBy(*group_cols, snapped_value.alias("value"))
        .agg(count("value").alias("copies"), *passthrough)
        .withColumn(
            "reach",
            F.sum("copies").over(Window.partitionBy(*group_cols).orderBy("value")),
        )
        .groupBy(*group_cols)
        .agg(
            *passthrough,
            *(_interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
        )
        .select(
            *group_cols,
            "n_rows",
            "n",
            "mean",
            "std",
            "min_value",
            *quantiles,
            "max_value",
        )
    )


def _snap_to_brackets(n_brackets: int) -> Column:
    """Snap values outside the brackets to the preceding upper edge, or else to the lowest edge."""
    when_clauses = " ".join(
        f"WHEN value >= edges[{2 * i}] THEN least(value, edges[{2 * i + 1}])"
        for i in reversed(range(n_brackets))
    )
    return expr(f"CASE {when_clauses} WHEN value IS NOT NULL THEN edges[0] END")


def _interpolate_quantile(quantile: float) -> Column:
    position = f"({quantile}D * (n - 1))"
    lower = f"min(if(reach > floor({position}), value, NULL))"
    upper = f"min(if(reach > ceil({position}), value, NULL))"
    interpolated = f"{lower} + ({upper} - {lower}) * any_value({position} % 1)"
    return flush_to_zero(expr(f"if({upper} = {lower}, {lower}, {interpolated})"))
