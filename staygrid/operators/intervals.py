"""Rasterize intervals onto the time grid.

`intervals` has stay_id, treatment, start_bin and end_bin, with both bounds inclusive. Coverage is
stored as bitmasks, 64 bins per word, until after the shuffle. Even a long interval therefore takes
only a few rows, and any number of overlapping intervals are merged on the map side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, sequence, struct


def _build_coverage_bitmasks(
    intervals: DataFrame, treatments: Sequence[str]
) -> DataFrame:
    """Return (stay_id, word, bits), where `bits` holds one 64-bit coverage mask per treatment."""
    start_mask = "-1L << greatest(start_bin - 64 * word, 0)"
    end_mask = "-1L >>> greatest(64 * word + 63 - end_bin, 0)"
    merged_masks = ", ".join(
        f"bit_or(if(treatment = '{name}', bits, 0L))" for name in treatments
    )
    return (
        intervals.filter("start_bin <= end_bin AND end_bin >= 0")
        .withColumn(
            "word", expr("explode(sequence(greatest(start_bin, 0) >> 6, end_bin >> 6))")
        )
        .withColumn("bits", expr(f"({start_mask}) & ({end_mask})"))
        .groupBy("stay_id", "word")
        .agg(expr(f"array({merged_masks}) AS bits"))
    )


def rasterize_intervals(
    intervals: DataFrame,
    stays: DataFrame,
    treatments: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Return one row per stay and bin, with a 0/1 column for each treatment.

    `stays` must have stay_id and max_bin; its other columns are copied onto each row. If `buckets`
    is set, the result is partitioned by stay_id into that many partitions.
    """
    stay_cols = [name for name in stays.columns if name != "max_bin"]
    flags = (
        f"int(nvl(getbit(bits[{i}], bin & 63), 0)) AS {name}"
        for i, name in enumerate(treatments)
    )
    words = stays.withColumn("word", expr("explode(sequence(0, max_bin >> 6))")).join(
        _build_coverage_bitmasks(intervals, treatments).hint("merge"),
        ["stay_id", "word"],
        "left",
    )
    if buckets:
        words = words.repartition(buckets, "stay_id")
    bins = expr("explode(sequence(64 * word, least(64 * word + 63, max_bin)))")
    return words.withColumn("bin", bins).selectExpr(*stay_cols, "bin", *flags)


def add_flag_matrices(
    intervals: DataFrame, stays: DataFrame, treatments: Sequence[str]
) -> DataFrame:
    """Add `flags` to each stay: a 0/1 series over its bins for each treatment."""
    words = (
        _build_coverage_bitmasks(intervals, treatments)
        .groupBy("stay_id")
        .agg(expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
    )
    flag_sql = "double(nvl(getbit(words[bin >> 6][at], bin & 63), 0))"
    series_sql = f"transform(sequence(0, max_bin), bin -> {flag_sql})"
    flags = expr(f"transform(sequence(0, {len(treatments) - 1}), at -> {series_sql})")
    joined = stays.join(words.hint("merge"), "stay_id", "left")
    return joined.withColumn("flags", flags).drop("words")


def rasterize_labels(
    intervals: DataFrame, priority_col: str, label_cols: Sequence[str]
) -> DataFrame:
    """Return one row per covered stay and bin, with the labels of the interval that covers it.

    Overlaps resolve to the lowest `priority_col`, then to the smallest labels, nulls first.
    """
    return (
        intervals.filter("start_bin <= end_bin")
        .groupBy("stay_id", "start_bin", "end_bin")
        .agg(F.min(struct(priority_col, *label_cols)).alias("winner"))
        .withColumn("bin", explode(sequence("start_bin", "end_bin")))
        .groupBy("stay_id", "bin")
        .agg(F.min("winner").alias("winner"))
        .select("stay_id", "bin", *(f"winner.{name}" for name in label_cols))
    )
