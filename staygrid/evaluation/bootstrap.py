"""Bootstrap confidence intervals and ROC bands.

Cases are scored once and indexed. Each draw hashes to a case index, so sampling is an equi-join.
Metrics are computed independently for each fixed-size resample.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, explode, expr, sequence

from staygrid.evaluation.curves import curve_areas, score_counts
from staygrid.functions.constants import create_lookup_table
from staygrid.operators.ranking import add_shuffled_rank
from staygrid.session import checkpoint

BROADCAST_CASES = 2_000_000
GRID_STEPS = 100


@dataclass(frozen=True)
class Resamples:
    """Bootstrap resamples: one `populations` row per group and cumulative `counts` per resample."""

    groups: tuple[str, ...]
    repeats: int
    populations: DataFrame
    counts: DataFrame


def draw_resamples(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    repeats: int = 1000,
    size: int = 1000,
    seed: int = 0,
) -> Resamples:
    """Draw `repeats` resamples of `size` cases per group, with replacement. Assumes few groups."""
    scores_df = predictions_df.select(*group_cols, "stay_id", "label", "score")
    ranked_df = add_shuffled_rank(scores_df, group_cols, "stay_id", seed)
    ranked_df = checkpoint(ranked_df.drop("stay_id"))
    group_sizes = sorted(
        map(tuple, ranked_df.select(*group_cols, "group_size").distinct().collect())
    )
    populations_df = create_lookup_table(
        predictions_df.sparkSession,
        ((*row, group_number) for group_number, row in enumerate(group_sizes)),
        **{name: dtype for name, dtype in ranked_df.dtypes if name in group_cols},
        n_cases="bigint",
        group_number="bigint",
    )
    indexed_df = ranked_df.join(broadcast(populations_df), list(group_cols)).selectExpr(
        f"position * {len(group_sizes)} + group_number AS case_number", "label", "score"
    )
    # The draws are exploded from a single row, so without a join hint Spark underestimates their
    # size and collects millions of rows to broadcast them.
    can_broadcast = sum(row[-1] for row in group_sizes) <= BROADCAST_CASES
    indexed_df = indexed_df.hint("broadcast" if can_broadcast else "merge")

    position_sql = "pmod(xxhash64(stream, draw), n_cases)"
    sampled_df = (
        populations_df.selectExpr("*", f"explode(sequence(0, {repeats - 1})) AS repeat")
        .selectExpr(
            "group_number",
            "n_cases",
            f"group_number * {repeats} + repeat AS resample",
            f"xxhash64({seed}, {', '.join(group_cols)}, repeat) AS stream",
        )
        .repartition(
            predictions_df.sparkSession.sparkContext.defaultParallelism, "resample"
        )
        .selectExpr("*", f"explode(sequence(1, {size})) AS draw")
        .selectExpr(
            "resample",
            f"{position_sql} * {len(group_sizes)} + group_number AS case_number",
        )
        .join(indexed_df, "case_number")
    )
    return Resamples(
        tuple(group_cols), repeats, populations_df, _cumulative_counts(sampled_df)
    )


def _cumulative_counts(sampled_df: DataFrame) -> DataFrame:
    """Compute running and total class counts. Each resample fits in one window partition."""
    score_window = Window.partitionBy("resample").orderBy(desc("score"))
    running_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return score_counts(sampled_df, ["resample"]).withColumns(
        {
            "running_positives": F.sum("positives").over(running_window),
            "running_negatives": F.sum("negatives").over(running_window),
            "total_positives": F.sum("positives").over(total_window),
            "total_negatives": F.sum("negatives").over(total_window),
        }
    )


def t_quantile(probability: float, dof: int) -> float:
    """Approximate a Student's t quantile using the Cornish-Fisher expansion.

    Accurate to four decimal places for 20 or more degrees of freedom.
    """
    z = NormalDist().inv_cdf(probability)
    terms = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    )
    return round(sum(term / dof**power for power, term in enumerate(terms)), 4)


def bootstrap_ci(resamples: Resamples) -> DataFrame:
    """Compute the mean, standard deviation and 95% confidence interval of AUC and AP.

    Only resamples containing both classes are included.
    """
    t_critical = t_quantile(0.975, resamples.repeats)
    agg_exprs = (
        expr(expression)
        for metric in ("auc", "ap")
        for expression in (
            f"avg({metric}) AS {metric}_mean",
            f"stddev_pop({metric}) AS {metric}_std",
            f"avg({metric}) - {t_critical}D * stddev_pop({metric}) AS {metric}_low",
            f"avg({metric}) + {t_critical}D * stddev_pop({metric}) AS {metric}_high",
        )
    )
    metrics_df = _join_group_columns(
        curve_areas(resamples.counts, ["resample"]).drop("n_cases"), resamples
    )
    return metrics_df.groupBy(*resamples.groups, "n_cases").agg(*agg_exprs)


def mean_roc_band(resamples: Resamples) -> DataFrame:
    """Compute the mean ROC curve at 1% steps of the false positive rate.

    The band covers the central 95% of the curves; ci_low and ci_high give the confidence interval
    of their mean.
    """
    # Each score's ROC segment covers the grid points in [left, right), which selects the highest
    # TPR at a vertical step. The last segment also includes its right endpoint.
    grid_start = (
        f"ceil({GRID_STEPS} * (running_negatives - negatives) / total_negatives)"
    )
    grid_stop = f"ceil({GRID_STEPS} * running_negatives / total_negatives)"
    remaining_fraction = (
        f"(running_negatives - fpr_pct * total_negatives / {GRID_STEPS}) / negatives"
    )
    interpolated_tpr = (
        f"(running_positives - positives * {remaining_fraction}) / total_positives"
    )
    points_df = (
        resamples.counts.filter("negatives > 0 AND total_positives > 0")
        .withColumn("first", expr(f"int({grid_start})"))
        .withColumn(
            "last", expr(f"int({grid_stop}) - int(running_negatives < total_negatives)")
        )
        .filter("first <= last")
        .withColumn("fpr_pct", explode(sequence("first", "last")))
        .selectExpr(
            "resample",
            "fpr_pct",
            f"if(fpr_pct = {GRID_STEPS}, 1D, {interpolated_tpr}) AS tpr",
        )
    )
    # Sum the TPR values in sorted order so the mean curve stays monotonic despite rounding error.
    return (
        _join_group_columns(points_df, resamples)
        .groupBy(*resamples.groups, "fpr_pct")
        .agg(
            expr("sort_array(collect_list(tpr)) AS heights"),
            expr("1.96D * stddev_samp(tpr) / sqrt(count(*)) AS margin"),
        )
        .withColumn(
            "tpr_mean", expr("aggregate(heights, 0D, (a, b) -> a + b) / size(heights)")
        )
        .selectExpr(
            *resamples.groups,
            "fpr_pct",
            "tpr_mean",
            "heights[int(0.025D * size(heights))] AS band_low",
            "heights[int(0.975D * size(heights))] AS band_high",
            "tpr_mean - margin AS ci_low",
            "tpr_mean + margin AS ci_high",
        )
    )


def _join_group_columns(df: DataFrame, resamples: Resamples) -> DataFrame:
    keyed_df = df.withColumn("group_number", expr(f"resample DIV {resamples.repeats}"))
    return keyed_df.join(broadcast(resamples.populations), "group_number")
