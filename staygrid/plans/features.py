"""Build a matrix of all 200 features per stay directly from the binned readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, least, lit

from staygrid.layout import TREATMENTS
from staygrid.operators.cleaning import mask_outliers
from staygrid.operators.intervals import add_flag_matrices
from staygrid.plans.vitals import add_imputed_matrix
from staygrid.sources.adapter import Adapter


def truncate_stays(stays: DataFrame, n_bins: int) -> DataFrame:
    """Cap `max_bin` so that only the first `n_bins` bins of each stay are built."""
    return stays.withColumn("max_bin", least("max_bin", lit(n_bins - 1)))


def add_feature_matrices(
    source: Adapter,
    binned_df: DataFrame,
    stats: DataFrame,
    stays: DataFrame,
    intervals: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """Add a `matrix` column with one series per feature, matching a full extraction's values.

    If `buckets` is set, the result is partitioned by stay into that many partitions.
    """
    stays_with_flags = add_flag_matrices(intervals, stays, TREATMENTS)
    cultures = source.culture_bins() if source.uses_cultures else None
    cleaned_df = mask_outliers(binned_df, source.bounds)
    leading_gaps = source.config.leading_gaps
    imputed_df = add_imputed_matrix(
        cleaned_df, cultures, stays_with_flags, stats, leading_gaps, buckets
    )
    return imputed_df.withColumn("matrix", concat("matrix", "flags")).drop("flags")
