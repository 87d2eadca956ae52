"""Classification metrics that treat scores at or above a threshold as positive predictions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    nvl,
    try_divide,
    when,
)

from staygrid.evaluation.curves import cumulative_counts
from staygrid.functions.numbers import ratio_or_zero

DEFAULT_THRESHOLD = 0.5
ALERT_PERCENTS = tuple(range(5, 55, 5))

# Clip scores away from 0 and 1 so log loss stays finite for confident misclassifications.
LOG_LOSS_CLIP = 1e-15


def classification_metrics(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute class counts, precision, recall, accuracy and log loss for each group."""
    is_positive = col("label") == 1
    is_flagged = col("score") >= threshold
    clipped_score = least(greatest("score", lit(LOG_LOSS_CLIP)), lit(1 - LOG_LOSS_CLIP))
    true_positives = count_if(is_positive & is_flagged)
    return predictions_df.groupBy(*group_cols).agg(
        count("*").alias("n_total"),
        count_if(is_positive).alias("n_positive"),
        count_if(~is_positive).alias("n_negative"),
        ratio_or_zero(true_positives, count_if(is_flagged)).alias("precision"),
        ratio_or_zero(true_positives, count_if(is_positive)).alias("recall"),
        (count_if(is_positive == is_flagged) / count("*")).alias("accuracy"),
        avg(-log(when(is_positive, clipped_score).otherwise(1 - clipped_score))).alias(
            "log_loss"
        ),
    )


def confusion_matrix(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return all four (label, predicted) cells with their counts and share of the true class."""

    def build_cell(label: int, predicted: int) -> Column:
        count_sql = f"count_if(label = {label} AND predicted = {predicted})"
        share_sql = f"try_divide({count_sql}, count_if(label = {label}))"
        keys_sql = f"{label} AS label, {predicted} AS predicted"
        return expr(f"struct({keys_sql}, {count_sql} AS n, {share_sql} AS share)")

    cells = array(
        *(build_cell(label, predicted) for label in (0, 1) for predicted in (0, 1))
    )
    classified_df = predictions_df.withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )
    return (
        classified_df.groupBy(*group_cols)
        .agg(cells.alias("cells"))
        .select(*group_cols, inline("cells"))
    )


def threshold_sweep(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    threshold_pcts: Sequence[int] = ALERT_PERCENTS,
) -> DataFrame:
    """Compute the flagged count, precision and recall at each threshold in a single pass."""
    threshold_exprs = (
        f"struct({percent} AS threshold_pct, count_if(score >= {percent / 100}D) AS n_flagged,"
        f" count_if(score >= {percent / 100}D AND label = 1) AS hits)"
        for percent in threshold_pcts
    )
    return (
        predictions_df.groupBy(*group_cols)
        .agg(
            expr(f"array({', '.join(threshold_exprs)}) AS steps"),
            expr("sum(label) AS positives"),
        )
        .select(*group_cols, "positives", inline("steps"))
        .withColumn("precision", ratio_or_zero(col("hits"), col("n_flagged")))
        .withColumn("recall", ratio_or_zero(col("hits"), col("positives")))
        .drop("hits", "positives")
    )


def pivot_threshold_sweep(
    sweep_df: DataFrame,
    model: str,
    metric: str,
    threshold_pcts: Sequence[int] = ALERT_PERCENTS,
) -> DataFrame:
    """Pivot one model's precision or recall, with tasks as rows and thresholds as columns."""
    pivot_exprs = (
        expr(
            f"max(if(threshold_pct = {percent}, `{metric}`, NULL)) AS `{percent / 100:.2f}`"
        )
        for percent in threshold_pcts
    )
    model_df = sweep_df.filter(col("model") == model).coalesce(1)
    return model_df.groupBy("task").agg(*pivot_exprs).sortWithinPartitions("task")


def find_best_thresholds(
    predictions_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Find the threshold that maximises F2 for each group with at least one positive case.

    F2 weights a false negative four times as much as a false positive. Ties go to the highest
    threshold. `default_f2` is the F2 at the default threshold, for comparison.
    """
    confusion_df = cumulative_counts(predictions_df, group_cols).selectExpr(
        *group_cols,
        "score AS threshold",
        "running_positives AS tp",
        "running_negatives AS fp",
        "total_positives - running_positives AS fn",
        "total_negatives - running_negatives AS tn",
    )
    default_f2_sql = (
        f"min_by(f2, threshold) FILTER (WHERE threshold >= {DEFAULT_THRESHOLD}D)"
    )
    return (
        confusion_df.filter("tp + fn > 0")
        .withColumn("f2", expr("5 * tp / (5 * tp + 4 * fn + fp)"))
        .groupBy(*group_cols)
        .agg(
            expr("max(struct(f2, threshold, tp, fp, fn, tn)) AS best"),
            expr(f"nvl({default_f2_sql}, 0D) AS default_f2"),
        )
        .select(*group_cols, "best.*", "default_f2")
        .withColumns(
            {"precision": expr("tp / (tp + fp)"), "recall": expr("tp / (tp + fn)")}
        )
        .select(*confusion_df.columns, "precision", "recall", "f2", "default_f2")
    )


def subgroup_metrics(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    attributes: Mapping[str, Column],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute calibration and disparate impact for each value (`subgroup`) of each `attribute`.

    `impact_ratio` is a subgroup's flagged rate divided by the highest rate for that attribute.
    """
    is_flagged = (col("score") >= threshold).cast("int")
    max_flagged_rate = F.max("flagged_rate").over(
        Window.partitionBy(*group_cols, "attribute")
    )
    subgroup_exprs = {
        name: nvl(value, lit("missing")) for name, value in attributes.items()
    }
    return (
        predictions_df.withColumns(subgroup_exprs)
        .unpivot(
            [*group_cols, "label", "score"], list(attributes), "attribute", "subgroup"
        )
        .groupBy(*group_cols, "attribute", "subgroup")
        .agg(
            count("*").alias("n"),
            avg("label").alias("observed_rate"),
            avg("score").alias("mean_score"),
            avg(is_flagged).alias("flagged_rate"),
            avg(when(col("label") == 1, is_flagged)).alias("recall"),
        )
        .withColumn("impact_ratio", try_divide("flagged_rate", max_flagged_rate))
    )
