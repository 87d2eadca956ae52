"""Statistics for binary outcomes: prevalence, rates by group, yearly trends and correlations."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, year

from staygrid.functions.numbers import flush_to_zero


def compute_prevalence(stays: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Compute the percentage of stays where each flag is 1, including nulls in the denominator."""
    count_structs = ", ".join(
        f"struct('{c}' AS outcome, count_if({c} = 1) AS n_with)" for c in flags
    )
    return (
        stays.selectExpr("count(*) AS n_stays", f"array({count_structs}) AS tallies")
        .selectExpr("n_stays", "inline(tallies)")
        .selectExpr(
            "outcome", "n_stays", "n_with", "try_divide(100D * n_with, n_stays) AS pct"
        )
    )


def compute_rate_by_group(
    df: DataFrame, dimensions: Mapping[str, Column], flag: str
) -> DataFrame:
    """Compute the flag's non-null count `n` and positive rate `pct` per dimension and group."""
    return (
        df.withColumns(dict(dimensions))
        .unpivot([flag], list(dimensions), "dimension", "group_name")
        .dropna(subset="group_name")
        .groupBy("dimension", "group_name")
        .agg(count(flag).alias("n"), (100 * avg(flag)).alias("pct"))
    )


def compute_yearly_trend(
    stays: DataFrame, time_col: str, flags: Sequence[str]
) -> DataFrame:
    """Aggregate by calendar `year`, returning n_stays plus n_FLAG and FLAG_pct for each flag."""
    return (
        stays.dropna(subset=time_col)
        .groupBy(year(time_col).alias("year"))
        .agg(
            expr("count(*) AS n_stays"),
            *(expr(f"count_if({name} = 1) AS n_{name}") for name in flags),
            *(
                expr(f"100D * count_if({name} = 1) / count(*) AS {name}_pct")
                for name in flags
            ),
        )
    )


def compute_correlation_matrix(stays: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered flag pair over stays where both are non-null.

    Stays are pre-aggregated by flag combination, so only a few rows are exploded into pairs.
    """
    pair_structs = ", ".join(
        f"struct('{a}' AS outcome_a, '{b}' AS outcome_b, double({a}) AS x, double({b}) AS y)"
        for a, b in product(flags, repeat=2)
    )
    # A zero-count placeholder row keeps every pair in the result when the input is empty.
    placeholder = stays.sparkSession.range(1, numPartitions=1).selectExpr("0L AS count")
    combinations = (
        stays.groupBy(*flags).count().unionByName(placeholder, allowMissingColumns=True)
    )

    def scaled_cov(u: str, v: str) -> str:
        return f"(sum(n) * sum(n * {u} * {v}) - sum(n * {u}) * sum(n * {v}))"

    pearson = f"try_divide({scaled_cov('x', 'y')}, sqrt({scaled_cov('x', 'x')} * {scaled_cov('y', 'y')}))"
    return (
        combinations.selectExpr("count", f"inline(array({pair_structs}))")
        .withColumn("n", expr("if(x IS NULL OR y IS NULL, 0, count)"))
        .groupBy("outcome_a", "outcome_b")
        .agg(F.sum("n").alias("n"), flush_to_zero(expr(pearson)).alias("correlation"))
    )
