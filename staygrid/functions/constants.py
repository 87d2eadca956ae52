"""Embed small Python values in a query plan as literals."""

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def sql_literal(value: int | str) -> str:
    """Format an integer or string as a SQL literal.

    Strings with special characters are hex-encoded to avoid escaping.
    """
    if isinstance(value, int):
        return str(value)
    if re.fullmatch(r"[\w .,()+-]*", value, re.ASCII):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def isin_literals(column: str, values: Iterable[int | str]) -> Column:
    """Build an `isin` predicate with one JVM call instead of several per value."""
    literals = ", ".join(map(sql_literal, values))
    return expr(f"`{column}` IN ({literals})" if literals else "false")


def constant(value, data_type: str) -> Column:
    """Encode a nested value as one expression that the optimiser constant-folds into a literal."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_struct_array(rows: Iterable[Sequence], **columns: str) -> Column:
    """Build a literal array of structs; `columns` maps field names to data types."""
    fields_ddl = ", ".join(f"`{name}`: {dtype}" for name, dtype in columns.items())
    return constant(
        [dict(zip(columns, row)) for row in rows], f"array<struct<{fields_ddl}>>"
    )


def create_lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], **columns: str
) -> DataFrame:
    """Create a lookup table from literals, avoiding the Python worker createDataFrame needs."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_struct_array(rows, **columns))
    )
