"""Verify that an extraction's three tables contain the same stays without rescanning them.

Counts and checksums are observed at write time and saved with each table. The tables are only read
if these metrics differ, to identify the mismatched stays. The same metrics can later detect missing
or duplicated files, for example after a folder is copied.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct

from staygrid.operators.sets import find_mismatched_ids, union_tagged
from staygrid.storage.tables import Version

MAX_REPORTED_STAYS = 20

_COMPARED_METRICS = ("n_stays", "stay_checksum", "bin_checksum", "grid_checksum")
_BIN_SUM_EXPR = "(max_bin * (max_bin + 1L) div 2)"


class StayMismatchError(ValueError):
    """Raised when tables that should contain the same stays and bins do not match."""


def build_stay_metrics(hourly: bool) -> list[Column]:
    """Build aggregates for n_rows, n_stays and checksums of stay IDs, stay lengths and bins."""
    is_first_row, n_bins = ("bin = 0", "1") if hourly else ("true", "(max_bin + 1)")
    bin_sum = "bin" if hourly else _BIN_SUM_EXPR
    # The weight is never zero. It is small and signed so billions of stays do not overflow the sum.
    weight = "bigint((hash(stay_id) >> 16) | 1)"
    return [
        expr("count(*) AS n_rows"),
        expr(f"count_if({is_first_row}) AS n_stays"),
        expr(
            f"nvl(bit_xor(if({is_first_row}, xxhash64(stay_id), 0)), 0) AS stay_checksum"
        ),
        expr(f"nvl(sum(bigint(hash(stay_id)) * {n_bins}), 0) AS bin_checksum"),
        expr(f"nvl(sum({weight} * {bin_sum}), 0) AS grid_checksum"),
    ]


def verify_written(versions: Mapping[str, Version]) -> None:
    """Raise `StayMismatchError` if the tables' recorded metrics reveal mismatched stays or bins."""
    table_metrics = (version.record["metrics"] for version in versions.values())
    if (
        len({tuple(map(metrics.get, _COMPARED_METRICS)) for metrics in table_metrics})
        > 1
    ):
        tables = {name: version.table() for name, version in versions.items()}
        require_same_stays(tables)
        require_same_stays(
            {name: _describe_stay_bins(df) for name, df in tables.items()}
        )
        require_same_stays(
            {name: _describe_stay_bin_sums(df) for name, df in tables.items()}
        )


def check_table_integrity(versions: Mapping[str, Version]) -> DataFrame:
    """Report each table's current and recorded row and stay counts, with an `intact` flag.

    A table is intact if all counts and checksums match those recorded at write time. Only the key
    columns are read and each task emits a single row, so this is much cheaper than a full scan.
    Other columns are not checked.
    """

    def compare_metrics(version: Version) -> DataFrame:
        df = version.table()
        recorded_metrics = version.record["metrics"]
        is_intact = struct(*recorded_metrics) == struct(
            *(lit(v).alias(k) for k, v in recorded_metrics.items())
        )
        return df.agg(*build_stay_metrics(hourly="bin" in df.columns)).select(
            "n_rows",
            "n_stays",
            lit(recorded_metrics["n_rows"]).cast("long").alias("rows_written"),
            lit(recorded_metrics["n_stays"]).cast("long").alias("stays_written"),
            is_intact.alias("intact"),
        )

    return union_tagged(
        "table_name",
        {name: compare_metrics(version) for name, version in versions.items()},
    )


def require_same_stays(tables: Mapping[str, DataFrame]) -> None:
    mismatched_df = find_mismatched_ids(tables, "stay_id")
    if examples := mismatched_df.orderBy("stay_id").take(MAX_REPORTED_STAYS):
        messages = [
            f"{row.stay_id} is only in {', '.join(row.found_in)}" for row in examples
        ]
        if len(messages) == MAX_REPORTED_STAYS:
            messages.append(f"{mismatched_df.count()} differences in all")
        raise StayMismatchError(
            f"{', '.join(tables)} hold different stays: {'; '.join(messages)}"
        )


def _describe_stay_bins(df: DataFrame) -> DataFrame:
    agg_sql = "count(*), min(bin)" if "bin" in df.columns else "sum(max_bin + 1), 0"
    return _format_stay_descriptions(df, "with %d bins from bin %d", agg_sql)


def _describe_stay_bin_sums(df: DataFrame) -> DataFrame:
    agg_sql = "sum(bin)" if "bin" in df.columns else f"sum({_BIN_SUM_EXPR})"
    return _format_stay_descriptions(df, "with bins that add up to %d", agg_sql)


def _format_stay_descriptions(df: DataFrame, template: str, agg_sql: str) -> DataFrame:
    description = expr(f"format_string('%d {template}', stay_id, {agg_sql}) AS text")
    return df.groupBy("stay_id").agg(description).selectExpr("text AS stay_id")
