"""Build the time grid: every bin of every stay, from 0 to the stay's max_bin inclusive.

Most grid cells are empty, so readings are shuffled in sparse form, aggregated into one row per
stay, and only then densified. Building the grid never shuffles dense data.

Grouping by stay is safe under skew. Regardless of its raw row count, a stay has at most one binned
value per variable and bin, and the cohort's length-of-stay limit bounds its bin count.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
)

from staygrid.functions.constants import create_lookup_table
from staygrid.operators.dense import (
    COLUMNS_PER_MASK,
    SeriesSpec,
    Stays,
    pack_rows,
    get_source_variables,
)

# Add small buckets up to BASE_BUCKETS, then grow them to FULL_BUCKET_STAYS before adding more. A
# task sorts its whole bucket on write, at 1.5 KB per row, so a full bucket must fit in task memory.
STAYS_PER_SMALL_BUCKET = 200
BASE_BUCKETS = 8
FULL_BUCKET_STAYS = 2_500

_SPARK_MAX_BUCKETS = 100_000


def choose_bucket_count(stays: DataFrame) -> int:
    """Return the bucket count for these stays' hourly tables, independent of cluster size."""
    n_stays = stays.count()
    min_buckets = min(n_stays // STAYS_PER_SMALL_BUCKET + 2, BASE_BUCKETS)
    return min(max(min_buckets, n_stays // FULL_BUCKET_STAYS), _SPARK_MAX_BUCKETS)


def _collect_sorted_cells(
    binned: DataFrame, variables: Sequence[str], buckets: int | None
) -> DataFrame:
    """Collect sorted (slot, bin, mean, n) `cells` per stay, where slot is the variable index."""
    slots = create_lookup_table(
        binned.sparkSession, enumerate(variables), slot="int", variable="string"
    )
    cells = binned.join(broadcast(slots), "variable")
    if buckets:
        cells = cells.repartition(buckets, "stay_id")
    sorted_cells = expr("sort_array(collect_list(struct(slot, bin, mean, n))) AS cells")
    return cells.groupBy("stay_id").agg(sorted_cells)


def collect_cells_by_slot(
    binned: DataFrame, variables: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Return (stay_id, cells), mapping each measured variable's index to its (bin, mean, n)."""
    # Sort each stay's cells once, then slice the array wherever the variable changes.
    starts = "filter(sequence(0, size(cells) - 1), i -> i = 0 OR cells[i].slot > cells[i - 1].slot)"
    slice_sql = "slice(cells, start + 1, nvl(get(starts, k + 1), size(cells)) - start)"
    by_slot = f"map_from_entries(transform(starts, (start, k) -> (cells[start].slot, {slice_sql})))"
    return (
        _collect_sorted_cells(binned, variables, buckets)
        .withColumn("starts", expr(starts))
        .selectExpr("stay_id", f"{by_slot} AS cells")
    )


def add_stay_cells(
    binned: DataFrame,
    stays: DataFrame,
    variables: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Add `cells` to each stay: its sorted (slot, bin, mean, n) structs, or null if it has none."""
    stay_cells = _collect_sorted_cells(binned, variables, buckets)
    if buckets:
        stays = stays.repartition(buckets, "stay_id")
    return stays.join(stay_cells.hint("merge"), "stay_id", "left")


def build_time_grid(
    binned: DataFrame,
    stays: DataFrame,
    series: Sequence[SeriesSpec],
    columns: Mapping[str, str],
    buckets: int | None = None,
) -> DataFrame:
    """Return one row per stay and bin, with the stay's attributes and a column for each series.

    `columns` gives the name and type of each series. A stay of exactly 24 hours has 25 rows.

    Spark reads Arrow data cell by cell and most cells are empty, so only populated cells are passed
    back. Rows are expanded to their full width in the final projection.
    """
    stay_cells = add_stay_cells(binned, stays, get_source_variables(series), buckets)
    stay_schema = stay_cells.drop("cells", "max_bin").schema
    mask_indices = range(math.ceil(len(series) / COLUMNS_PER_MASK))
    packed_ddl = (f"_mask{i} long, _values{i} array<double>" for i in mask_indices)
    schema = StructType(
        [*stay_schema, *StructType.fromDDL(", ".join(["bin int", *packed_ddl]))]
    )

    def expand_to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in Stays.split(batches):
            stay_arrays = (
                chunk.rows.select(stay_schema.names).take(chunk.owners).columns
            )
            bin_arrays = [pa.array(chunk.bins), *chunk.filled_cells(series)]
            yield pa.record_batch([*stay_arrays, *bin_arrays], names=schema.names)

    packed_df = stay_cells.mapInArrow(expand_to_bins, schema)
    cell_exprs = (
        f"{_filled_column_expr(i, spec, kind)} AS {name}"
        for i, (spec, (name, kind)) in enumerate(
            zip(series, columns.items(), strict=True)
        )
    )
    return packed_df.selectExpr(
        *(f"`{name}`" for name in stay_schema.names), "bin", *cell_exprs
    )


def _filled_column_expr(position: int, spec: SeriesSpec, kind: str) -> str:
    """Return the SQL expression that unpacks one column from `Stays.filled_cells` output."""
    mask_index, bit = divmod(position, COLUMNS_PER_MASK)
    value = (
        f"get(_values{mask_index}, bit_count(_mask{mask_index} & {(1 << bit) - 1}L))"
    )
    default = "NULL" if spec.gaps == "null" else 0
    return f"if(_mask{mask_index} & {1 << bit}L = 0L, CAST({default} AS {kind}), CAST({value} AS {kind}))"


def add_stay_matrices(
    binned: DataFrame,
    stays: DataFrame,
    series: Sequence[SeriesSpec],
    buckets: int | None = None,
) -> DataFrame:
    """Add `matrix` to each stay: the `build_time_grid` values as one array per series."""
    stay_cells = add_stay_cells(binned, stays, get_source_variables(series), buckets)
    return _add_matrix_column(
        stay_cells,
        "cells",
        "matrix",
        DoubleType(),
        lambda chunk: chunk.matrices(series),
    )


def _add_matrix_column(
    stays: DataFrame,
    input_col: str,
    name: str,
    kind: DataType,
    build: Callable[[Stays], pa.Array],
) -> DataFrame:
    def append_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in Stays.split(batches):
            yield chunk.rows.drop_columns(input_col).append_column(name, build(chunk))

    matrix_field = StructField(name, ArrayType(ArrayType(kind)))
    return stays.mapInArrow(
        append_matrix, StructType([*stays.drop(input_col).schema, matrix_field])
    )


def stack_bins(
    hourly: DataFrame, stays: DataFrame, columns: Sequence[str], name: str
) -> DataFrame:
    """Invert `build_time_grid`: add `name` to each stay, holding one float32 series per column.

    Null cells and missing bins become 0. Duplicate rows for a bin resolve to the smallest row. Rows
    are packed by stay on the map side, so wide rows are neither sorted nor shuffled.
    """
    cell_exprs = (f"nvl(float({column}), 0F) AS {column}" for column in columns)
    packed_ddl = f"stay_id {dict(hourly.dtypes)['stay_id']}, bins binary, cells binary"
    packed_df = (
        hourly.dropna(subset=["stay_id", "bin"])
        .selectExpr("stay_id", "int(bin) AS bin", *cell_exprs)
        .mapInArrow(pack_rows, packed_ddl)
        .groupBy("stay_id")
        .agg(expr("collect_list(struct(bins, cells)) AS pieces"))
    )
    joined = stays.join(packed_df.hint("merge"), "stay_id", "left")
    return _add_matrix_column(
        joined, "pieces", name, FloatType(), lambda chunk: chunk.unpack(len(columns))
    )
