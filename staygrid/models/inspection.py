"""Baseline feature importances and coefficients. Inputs are ordered by feature, then by bin."""

from collections.abc import Mapping
from itertools import batched, product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from staygrid.config import TaskSpec
from staygrid.functions.constants import create_lookup_table
from staygrid.layout import FEATURES
from staygrid.models.fitted import Classifier, LogisticModel


def rank_features(
    spark: SparkSession, models: Mapping[str, Classifier], task: TaskSpec
) -> DataFrame:
    """Return importances `by_bin`, their total and its rank (`place`) per model and feature."""
    rows = (
        (name, feature, bin_importances, sum(bin_importances))
        for name, model in models.items()
        for feature, bin_importances in zip(
            FEATURES,
            batched(model.importances(len(FEATURES) * task.observed), task.observed),
        )
    )
    importances_df = create_lookup_table(
        spark,
        rows,
        model="string",
        feature="string",
        by_bin="array<double>",
        importance="double",
    )
    rank_window = Window.partitionBy("model").orderBy(desc("importance"), "feature")
    return importances_df.withColumn("place", row_number().over(rank_window))


def build_coefficient_table(
    spark: SparkSession, model: Classifier, task: TaskSpec
) -> DataFrame:
    """Return coefficients by feature and bin (intercept in bin -1); null for non-logistic models."""
    feature_bins = [*product(FEATURES, range(task.observed)), ("intercept", -1)]
    is_logistic = isinstance(model, LogisticModel)
    values = (
        [*model.coefficients, model.intercept]
        if is_logistic
        else [None] * len(feature_bins)
    )
    rows = (
        (*feature_bin, value)
        for feature_bin, value in zip(feature_bins, values, strict=True)
    )
    return create_lookup_table(
        spark, rows, feature="string", bin="int", coefficient="double"
    )
