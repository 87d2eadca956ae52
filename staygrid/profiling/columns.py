"""Generic column profiling: missing values, key cardinality, categorical and numeric statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    isnull,
    substring_index,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from staygrid.functions.constants import constant, create_lookup_table, sql_literal
from staygrid.functions.numbers import nan_to_null, percent
from staygrid.operators.quantiles import describe
from staygrid.operators.ranking import top_k
from staygrid.operators.sets import union_by_name, union_tagged

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and null or NaN count, computed in a single pass."""

    def build_stats_expr(position: int, name: str, dtype: str) -> str:
        nan_clause = f" OR isnan(`{name}`)" if dtype in ("double", "float") else ""
        return f"""struct(
            {sql_literal(name)} AS column_name,
            {position} AS position,
            {sql_literal(dtype)} AS data_type,
            count(*) AS n_rows,
            count_if(`{name}` IS NULL{nan_clause}) AS n_missing
        )"""

    stats_sql = ", ".join(
        build_stats_expr(i, *column) for i, column in enumerate(df.dtypes)
    )
    return (
        df.selectExpr(f"array({stats_sql}) AS tallies")
        .selectExpr("inline(tallies)")
        .withColumn("missing_pct", expr("try_divide(100D * n_missing, n_rows)"))
    )


def preview_columns(df: DataFrame, n_rows: int) -> DataFrame:
    """Return each column's first `n_rows` values as `preview_numbers` (doubles) or `preview_text`.

    Rows are sorted by all scalar columns from left to right, with null and NaN last, so the preview
    is independent of the storage layout. Arrays, maps and structs are serialised as JSON.
    """
    sort_keys, preview_exprs = [], []
    for field in df.schema:
        column = col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            preview_exprs.append(to_json(column, {"ignoreNullFields": False}))
        elif isinstance(field.dataType, DoubleType):
            sort_keys.append(nan_to_null(column))
            preview_exprs.append(sort_keys[-1])
        else:
            sort_keys.append(column)
            text = column.cast("string")
            is_timestamp = isinstance(field.dataType, (TimestampNTZType, TimestampType))
            preview_exprs.append(
                substring_index(text, ".", 1) if is_timestamp else text
            )

    head_df = (
        df.orderBy(*(key.asc_nulls_last() for key in sort_keys))
        .limit(n_rows)
        .select(preview_exprs)
    )
    rows, previews = head_df.collect(), []
    for i, (name, dtype) in enumerate(df.dtypes):
        values = [row[i] for row in rows]
        previews.append(
            (name, None, values) if dtype == "double" else (name, values, None)
        )
    types = {"preview_text": "array<string>", "preview_numbers": "array<double>"}
    return create_lookup_table(df.sparkSession, previews, column_name="string", **types)


def key_granularity(key_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report uniqueness, cardinality and rows per key for every column of each table."""
    key_columns = [
        (table, column) for table, df in key_tables.items() for column in df.columns
    ]
    key_values = union_by_name(
        key_tables[table].selectExpr(f"{i} AS slot", f"`{column}` AS key")
        for i, (table, column) in enumerate(key_columns)
    )
    key_stats = (
        key_values.groupBy("slot", "key")
        .count()
        .groupBy("slot")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(if(key IS NULL, count, 0)) AS n_null"),
            expr("count(key) AS n_keys"),
            expr("max(if(key IS NULL, NULL, count)) AS max_rows"),
        )
    )
    lookup_rows = ((i, *key_column) for i, key_column in enumerate(key_columns))
    lookup_schema = {"slot": "int", "table_name": "string", "key_name": "string"}
    return (
        create_lookup_table(key_values.sparkSession, lookup_rows, **lookup_schema)
        .join(key_stats, "slot", "left")
        .fillna(0, ["n_rows", "n_null", "n_keys"])
        .selectExpr(
            "table_name",
            "key_name",
            "n_rows",
            "n_null",
            "n_keys",
            "n_keys = n_rows AS is_unique",
            "try_divide(n_rows - n_null, n_keys) AS rows_per_key",
            "max_rows",
        )
    )


def compute_count_distribution(df: DataFrame, count_column: str) -> DataFrame:
    """Compute the frequency distribution of `count_column`.

    Each value has its row count (`n`) and the percentage of rows equal to it (`pct`), above it
    (`pct_more`) and at or above it (`pct_at_least`). The unpartitioned window stays small: it runs
    over the distinct counts only, and k distinct counts require about k * k / 2 underlying rows.
    """
    ascending_window = Window.orderBy(count_column)
    full_window = ascending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("n").over(full_window)
    n_above = zeroifnull(
        F.sum("n").over(ascending_window.rowsBetween(1, Window.unboundedFollowing))
    )
    return (
        df.groupBy(count_column)
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "pct": percent(col("n"), total),
                "pct_more": percent(n_above, total),
                "pct_at_least": percent(n_above + col("n"), total),
            }
        )
    )


def categorical_profile(tables: Mapping[str, DataFrame], k: int) -> DataFrame:
    """Return the k most frequent values in every column of each table, with percentages and totals.

    An all-null column produces one row with null place, value, n and pct.
    """
    keys = ["table_name", "column_name"]
    unpivoted_dfs = {
        name: df.unpivot([], None, "column_name", "value")
        for name, df in tables.items()
    }
    values = union_tagged("table_name", unpivoted_dfs)
    counts = values.groupBy(*keys, "value").agg(count("*").alias("n"))
    totals = counts.groupBy(*keys).agg(
        expr("count(value) AS n_distinct"),
        expr("sum(if(value IS NULL, n, 0)) AS n_missing"),
        expr("sum(if(value IS NULL, 0, n)) AS n_present"),
    )
    # Rank nulls last and filter them afterwards so that both uses of `counts` share one scan.
    sort_keys = [isnull("value"), desc("n"), "value"]
    return (
        top_k(counts, keys, sort_keys, k)
        .join(totals, keys)
        .filter("place <= greatest(n_distinct, 1)")
        .selectExpr(
            *keys,
            "if(n_distinct > 0, place, NULL) AS place",
            "value",
            "if(n_distinct > 0, n, NULL) AS n",
            "try_divide(100D * n, n_present) AS pct",
            "n_distinct",
            "n_missing",
            "100D * n_missing / (n_missing + n_present) AS missing_pct",
        )
    )


def numeric_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count, missing percentage, moments and exact quartiles of each numeric column."""
    numeric_columns = {
        name: [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        for name, df in tables.items()
    }
    unpivoted_dfs = {
        name: df.selectExpr(
            *(f"double(`{column}`) AS `{column}`" for column in numeric_columns[name])
        ).unpivot([], None, "column_name", "value")
        for name, df in tables.items()
    }
    keys = ["table_name", "column_name"]
    stats = describe(union_tagged("table_name", unpivoted_dfs), keys, QUARTILES)
    lookup_rows = (
        (table, column)
        for table, columns in numeric_columns.items()
        for column in columns
    )
    return (
        create_lookup_table(
            stats.sparkSession, lookup_rows, **dict.fromkeys(keys, "string")
        )
        .join(stats, keys, "left")
        .selectExpr(
            *keys,
            "nvl(n, 0) AS n",
            "100D * (n_rows - n) / n_rows AS missing_pct",
            *("mean", "std", "min_value", *QUARTILES, "max_value"),
        )
    )


def compute_histogram(
    df: DataFrame, group_columns: Sequence[str], bucket_counts: Mapping[str, int]
) -> DataFrame:
    """Compute counts and densities of `value` in equal-width buckets spanning each group's range.

    `group_columns` must include `measure` and yield few groups, since their ranges are broadcast.
    `bucket_counts` maps each measure to its number of buckets.
    """
    values = df.select(*group_columns, nan_to_null("value").alias("value")).dropna(
        subset="value"
    )
    padding_expr = "if(min(value) = max(value), 0.5D, 0D)"
    ranges = values.groupBy(*group_columns).agg(
        expr(f"min(value) - {padding_expr} AS low"),
        expr(f"max(value) + {padding_expr} AS high"),
        expr("count(*) AS total"),
        constant(dict(bucket_counts), "map<string, int>")[col("measure")].alias("k"),
    )
    bucket = expr(
        "int(least(floor((value - low) * k / (high - low)), k - 1)) AS bucket"
    )
    return (
        values.join(broadcast(ranges), list(group_columns))
        .groupBy(*ranges.columns, bucket)
        .count()
        .groupBy(*ranges.columns)
        .agg(expr("map_from_entries(collect_list(struct(bucket, count))) AS counts"))
        .selectExpr(
            "*", "(high - low) / k AS width", "explode(sequence(0, k - 1)) AS bucket"
        )
        .selectExpr(
            *group_columns,
            "bucket",
            "low + bucket * width AS low_edge",
            "if(bucket = k - 1, high, low + (bucket + 1) * width) AS high_edge",
            "nvl(counts[bucket], 0) AS n",
            "nvl(counts[bucket], 0) / (total * width) AS density",
        )
    )
