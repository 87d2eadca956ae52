"""Outlier removal, normalisation and gap filling of binned values.

`binned` is the sparse table (stay_id, bin, variable, mean, n). Computations use it instead of
the wide table, where most cells are empty.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    posexplode,
    sequence,
    stddev_samp,
    when,
)

from staygrid.functions.constants import create_lookup_table
from staygrid.functions.numbers import EPSILON, flush_to_zero
from staygrid.storage.sizes import repartition_by_input_size

Bounds = Mapping[str, tuple[float | None, float | None]]


def flag_outliers(binned: DataFrame, bounds: Bounds) -> DataFrame:
    """Add `is_outlier`, true if the mean is strictly outside its variable's (low, high) bounds."""
    rows = ((name, *limits) for name, limits in bounds.items())
    schema = {"variable": "string", "low": "double", "high": "double"}
    bounds_df = create_lookup_table(binned.sparkSession, rows, **schema)
    out_of_bounds = (col("mean") < col("low")) | (col("mean") > col("high"))
    return binned.join(broadcast(bounds_df), "variable", "left").select(
        *binned.columns, coalesce(out_of_bounds, lit(False)).alias("is_outlier")
    )


def mask_outliers(binned: DataFrame, bounds: Bounds) -> DataFrame:
    """Drop outlier rows so that their bins are treated as missing."""
    return flag_outliers(binned, bounds).filter(~col("is_outlier")).drop("is_outlier")


def fit_stats(binned: DataFrame, bounds: Bounds, variables: Sequence[str]) -> DataFrame:
    """Compute each variable's outlier count, and its inlier count, mean and sample stddev."""
    inlier_value = when(~col("is_outlier"), col("mean"))
    stats = (
        flag_outliers(binned, bounds)
        .groupBy("variable")
        .agg(
            count(inlier_value).alias("n_bins"),
            count_if("is_outlier").alias("n_outliers"),
            flush_to_zero(avg(inlier_value)).alias("mean"),
            flush_to_zero(stddev_samp(inlier_value)).alias("std"),
        )
    )
    variables_df = create_lookup_table(
        binned.sparkSession, zip(variables), variable="string"
    )
    return variables_df.join(stats, "variable", "left").fillna(
        0, ["n_bins", "n_outliers"]
    )


def zscore(binned: DataFrame, stats: DataFrame) -> DataFrame:
    """Convert means to z-scores using `fit_stats` output, or to 0 if `std` is null or near zero."""
    scaling_params = stats.select(
        "variable", col("mean").alias("_centre"), col("std").alias("_spread")
    )
    score = (col("mean") - col("_centre")) / col("_spread")
    safe_score = when(col("_spread") >= EPSILON, flush_to_zero(score)).otherwise(0.0)
    joined = binned.join(broadcast(scaling_params), "variable", "left")
    return joined.withColumn("mean", safe_score).select(*binned.columns)


def forward_fill(binned: DataFrame, stays: DataFrame) -> DataFrame:
    """Forward-fill in long format: one row per stay, variable and bin from the first observation.

    `value` is the latest mean and `bins_since` is the number of bins since it was observed.
    """
    next_observed_bin = lead("bin").over(
        Window.partitionBy("stay_id", "variable").orderBy("bin")
    )
    return (
        repartition_by_input_size(binned, "stay_id")
        .join(stays.select("stay_id", "max_bin"), "stay_id")
        .withColumn("until", coalesce(next_observed_bin - 1, "max_bin"))
        .select(
            "stay_id",
            "variable",
            col("mean").alias("value"),
            posexplode(sequence("bin", "until")).alias("bins_since", "bin"),
        )
    )
