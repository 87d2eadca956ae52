"""Column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, sha2, struct, unhex


def stash_columns(input_df: DataFrame, **working_cols: Column) -> DataFrame:
    """Select `working_cols`, nesting the original row in an `input` struct to avoid name clashes."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return input_df.select(struct("*").alias("input"), *aliased_cols)


def restore_columns(stashed_df: DataFrame, **new_cols: Column) -> DataFrame:
    """Restore the stashed columns and append `new_cols`, replacing any with the same name."""
    names = stashed_df.schema["input"].dataType.names
    columns = {name.lower(): col("input")[name].alias(name) for name in names}
    columns |= {name.lower(): column.alias(name) for name, column in new_cols.items()}
    return stashed_df.select(*columns.values())


def all_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite component."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def fingerprint(content: Column) -> Column:
    """Return the SHA-256 digest of a string or binary column, for use in equality comparisons."""
    return unhex(sha2(content, 256))
