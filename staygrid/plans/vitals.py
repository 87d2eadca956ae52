"""Build the 184 measurement columns for each stay from binned readings and cultures.

`stays` must have stay_id and max_bin; other columns are passed through. Lowering max_bin truncates
a stay without changing the values of the remaining bins. If `buckets` is set, the result is
partitioned by stay into that many partitions.
"""

from pyspark.sql import DataFrame

from staygrid.layout import CULTURE_FINDINGS, VITAL_BLOCKS, VITAL_TYPES
from staygrid.operators.aggregates import unpivot_readings
from staygrid.operators.cleaning import zscore
from staygrid.operators.dense import SeriesSpec
from staygrid.operators.grid import add_stay_matrices, build_time_grid

_PRESENCE_SERIES = ("one", "zero")


def build_raw_rows(
    binned_df: DataFrame,
    cultures: DataFrame | None,
    stays: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """Build one row per bin with unscaled means and counts (null and 0 for empty bins)."""
    value_spec = ("mean", "null")
    series = _series(
        {"_mean": value_spec, "_count": ("n", "zero"), "_last": value_spec}
    )
    return build_time_grid(
        _union_cultures(binned_df, cultures), stays, series, VITAL_TYPES, buckets
    )


def build_imputed_rows(
    binned_df: DataFrame,
    cultures: DataFrame | None,
    stays: DataFrame,
    stats: DataFrame,
    leading_gaps: str = "stay_mean",
    buckets: int | None = None,
) -> DataFrame:
    """Build one row per bin with standardised, imputed means and 0/1 presence masks as counts.

    Empty bins are forward-filled within each stay. Bins before the first value are filled with the
    stay's mean, or 0 if `leading_gaps` is 'zero'. Culture findings are never forward-filled.
    """
    cells = _union_cultures(zscore(binned_df, stats), cultures)
    return build_time_grid(
        cells, stays, _build_imputed_series(leading_gaps), VITAL_TYPES, buckets
    )


def add_imputed_matrix(
    binned_df: DataFrame,
    cultures: DataFrame | None,
    stays: DataFrame,
    stats: DataFrame,
    leading_gaps: str = "stay_mean",
    buckets: int | None = None,
) -> DataFrame:
    """Add a `matrix` column with one series per measurement column of `build_imputed_rows`."""
    cells = _union_cultures(zscore(binned_df, stats), cultures)
    return add_stay_matrices(cells, stays, _build_imputed_series(leading_gaps), buckets)


def _build_imputed_series(leading_gaps: str) -> list[SeriesSpec]:
    fill_strategy = "imputed" if leading_gaps == "stay_mean" else "held"
    return _series({"_mean": ("mean", fill_strategy), "_last": ("mean", "zero")})


def _series(specs_by_suffix: dict[str, tuple[str, str]]) -> list[SeriesSpec]:
    """Build a `SeriesSpec` for each column based on its suffix, defaulting to a presence mask."""
    return [
        SeriesSpec(name, *specs_by_suffix.get(suffix, _PRESENCE_SERIES))
        for names, suffixes in VITAL_BLOCKS
        for name in names
        for suffix in suffixes
    ]


def _union_cultures(binned_df: DataFrame, cultures: DataFrame | None) -> DataFrame:
    return (
        binned_df
        if cultures is None
        else binned_df.unionByName(cultures_to_cells(cultures))
    )


def cultures_to_cells(cultures: DataFrame) -> DataFrame:
    """Unpivot cultures to binned values: one row per known finding, plus a one-hot site row."""
    findings = unpivot_readings(cultures, ["stay_id", "bin"], CULTURE_FINDINGS)
    one_hot_sites = cultures.selectExpr(
        "stay_id", "bin", "site AS variable", "1 AS value"
    )
    return findings.unionByName(one_hot_sites).selectExpr(
        "stay_id", "bin", "variable", "double(value) AS mean", "1L AS n"
    )
