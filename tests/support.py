"""Helpers for building small inputs and for comparing results."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staygrid.definitions import get_definition_sql
from staygrid.sources.schemas import SCHEMAS, to_ddl
from staygrid.storage.location import Location
from staygrid.storage.tables import require_latest_version


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def frame(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_sources(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        pq.write_table(
            arrow_table(to_ddl(columns), tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_report(location: Location) -> pd.DataFrame:
    """Read the latest version of a CSV or JSON report with pandas."""
    files = sorted(Path(require_latest_version(location).files.path).glob("part-*"))
    parts = (
        pd.read_csv(file) if file.suffix == ".csv" else pd.read_json(file, lines=True)
        for file in files
        if file.stat().st_size
    )
    return pd.concat(parts, ignore_index=True)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(data_dir, get_definition_sql(name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        while pa.types.is_list(left.type):
            assert left.value_lengths().equals(right.value_lengths()), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        assert left.is_null().equals(right.is_null()), name
        if pa.types.is_floating(left.type):
            tolerance = 1e-6 if pa.types.is_float32(left.type) else 1e-9
            values = (array.drop_null().to_numpy() for array in (left, right))
            np.testing.assert_allclose(
                *values, rtol=tolerance, atol=1e-10, err_msg=name
            )
        else:
            assert left.equals(right), name


def _sort_table(table: pa.Table) -> pa.Table:
    scalars = [field for field in table.schema if not pa.types.is_list(field.type)]
    keys = {f.name: table[f.name] for f in scalars if not pa.types.is_floating(f.type)}
    keys |= {
        f.name: pc.round(table[f.name], 7)
        for f in scalars
        if pa.types.is_floating(f.type)
    }
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
