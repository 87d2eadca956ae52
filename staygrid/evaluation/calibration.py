"""Probability calibration metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from staygrid.functions.numbers import flush_to_zero


def reliability_curve(
    predictions_df: DataFrame, group_cols: Sequence[str], n_buckets: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate in equal-width score buckets.

    A score of 1 falls in the last bucket. Each row also includes its group's expected calibration
    error (`calibration_error`) and Brier score (`brier`).
    """
    bucket = expr(f"int(least(floor({n_buckets}D * score), {n_buckets - 1})) AS bucket")
    group_window = Window.partitionBy(*group_cols)
    error_exprs = {
        "calibration_error": "n * abs(mean_score - observed_rate)",
        "brier": "squared_error",
    }
    group_metrics = {
        name: flush_to_zero(
            F.sum(expr(error_sql)).over(group_window) / F.sum("n").over(group_window)
        )
        for name, error_sql in error_exprs.items()
    }
    return (
        predictions_df.groupBy(*group_cols, bucket)
        .agg(
            count("*").alias("n"),
            F.sum("label").alias("n_positive"),
            flush_to_zero(avg("score")).alias("mean_score"),
            avg("label").alias("observed_rate"),
            expr("sum((score - label) * (score - label)) AS squared_error"),
        )
        .withColumns(group_metrics)
        .drop("squared_error")
    )
