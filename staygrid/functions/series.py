"""Expressions for time series (arrays with one element per bin) and matrices (arrays of series).

A series is built from `cells`, a sparse array of a variable's (bin, mean, n) sorted by bin, or null
if it was never measured. Each cell expands into one run, so logic is evaluated per reading rather
than per bin. The builders take and return SQL strings, which nest easily in lambda expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    concat,
    flatten,
    lit,
    size,
    transform,
    when,
)

from staygrid.functions.numbers import EPSILON


def densify(cells: str, n_bins: str, value: str, blank: str) -> str:
    """Fill measured bins with `value`, a SQL expression over `cell`, and the rest with `blank`."""
    run_length = _run_length(cells, n_bins)
    fill_value = f"double({blank})"
    measured = f"array_repeat(double({value}), least({run_length}, 1))"
    return _expand_runs(
        cells,
        n_bins,
        fill_value,
        f"concat({measured}, array_repeat({fill_value}, {run_length} - 1))",
    )


def forward_fill(cells: str, n_bins: str, lead_in: str = "0D") -> str:
    """Forward-fill bin means with no gap limit, using `lead_in` before the first measurement."""
    run_sql = f"array_repeat(cell.mean, {_run_length(cells, n_bins)})"
    return _expand_runs(cells, n_bins, lead_in, run_sql)


def impute(cells: str, n_bins: str) -> str:
    """Forward-fill, imputing leading gaps with the mean of all measured bins (0 if none)."""
    mean_sql = f"aggregate({cells}.mean, 0D, (total, one) -> total + one) / array_size({cells})"
    return forward_fill(
        cells, n_bins, f"if(abs({mean_sql}) >= {EPSILON}, {mean_sql}, 0D)"
    )


def _run_length(cells: str, n_bins: str) -> str:
    """Return SQL for the bin count up to the next cell or series end; non-positive past the end."""
    return f"(least(get({cells}, at + 1).bin, {n_bins}) - cell.bin)"


def _expand_runs(cells: str, n_bins: str, lead_in: str, run_sql: str) -> str:
    leading_fill = f"array_repeat({lead_in}, least({cells}[0].bin, {n_bins}))"
    runs = f"flatten(transform({cells}, (cell, at) -> {run_sql}))"
    return f"if({cells} IS NULL, array_repeat({lead_in}, {n_bins}), concat({leading_fill}, {runs}))"


def pad_or_truncate(matrix: Column, length: Column, pad_value: Column) -> Column:
    """Right-pad or truncate each series to `length` bins."""

    def resize_series(series: Column) -> Column:
        pad_length = length - size(series)
        padded = concat(series, array_repeat(pad_value, pad_length))
        truncated = F.slice(series, 1, length)
        return (
            when(pad_length > 0, padded)
            .when(pad_length < 0, truncated)
            .otherwise(series)
        )

    return transform(matrix, resize_series)


def flatten_window(matrix: Column, length: Column) -> Column:
    """Flatten the first `length` bins into a zero-padded vector.

    Element f * length + b holds feature f in bin b.
    """
    return flatten(pad_or_truncate(matrix, length, lit(0.0)))
