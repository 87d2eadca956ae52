"""Build one feature-by-bin matrix per stay as input for sequence models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from staygrid.functions.series import pad_or_truncate
from staygrid.layout import TREATMENTS, VITAL_COLUMNS
from staygrid.operators.grid import stack_bins
from staygrid.operators.sampling import split_stays
from staygrid.plans.extract import Extract
from staygrid.sources.tables import require_columns

PADDING_VALUE = -3.0


def build_stay_tensors(extract: Extract) -> DataFrame:
    """Return each stay's split, n_bins, mort_hosp and 200-by-n_bins `tensor` from saved tables.

    Tables written before the split step are assigned the same split as a full extraction.
    """
    require_columns(extract.vital, VITAL_COLUMNS, "The vital table")
    require_columns(extract.intervention, TREATMENTS, "The intervention table")
    static_df = extract.static.withColumnRenamed("hosp_mort", "mort_hosp")
    if "split" not in static_df.columns:
        static_df = static_df.join(split_stays(static_df), "stay_id")
    stays_df = static_df.select("stay_id", "split", "max_bin", "mort_hosp")
    stays_df = stack_bins(extract.intervention, stays_df, TREATMENTS, "flags")
    stays_df = stack_bins(extract.vital, stays_df, VITAL_COLUMNS, "vitals")
    return stays_df.selectExpr(
        "stay_id",
        "split",
        "max_bin + 1 AS n_bins",
        "mort_hosp",
        "concat(vitals, flags) AS tensor",
    )


def pad_sequences(stays_df: DataFrame, matrix_col: str, length: int) -> DataFrame:
    """Replace `matrix_col` with `padded` (exactly `length` bins), `n_valid` and `pad_mask`."""
    padded = pad_or_truncate(
        col(matrix_col), lit(length), lit(PADDING_VALUE).cast("float")
    )
    mask_sql = f"concat(array_repeat(0, n_valid), array_repeat(1, {length} - n_valid))"
    return (
        stays_df.withColumn("n_valid", expr(f"least(size({matrix_col}[0]), {length})"))
        .withColumns(
            {"padded": padded.cast("array<array<float>>"), "pad_mask": expr(mask_sql)}
        )
        .drop(matrix_col)
    )
