"""User-supplied tables for a study, such as merge pairs and code ranges."""

from pyspark.sql import DataFrame, SparkSession

from staygrid.sources.csv_files import scan_csv
from staygrid.sources.named_tables import read_catalog_table
from staygrid.sources.rule_files import scan_rules
from staygrid.sources.schemas import to_ddl
from staygrid.storage.location import Location


def read_user_table(
    spark: SparkSession, path_or_name: str, columns: dict[str, str]
) -> DataFrame:
    """Read the declared columns from a .json array of objects, a CSV path or a catalog table."""
    if path_or_name.endswith(".json"):
        schema = f"array<struct<{to_ddl(columns)}>>"
        return scan_rules(Location(spark, path_or_name), schema).select("value.*")
    if path_or_name.endswith(".csv") or "/" in path_or_name:
        return scan_csv(spark, path_or_name, columns)
    return read_catalog_table(spark, path_or_name, columns)
