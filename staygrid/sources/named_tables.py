"""Source tables resolved by name through the Spark catalog, regardless of storage location."""

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staygrid.session import run_concurrently
from staygrid.sources.schemas import SCHEMAS, to_ddl
from staygrid.sources.tables import (
    ANY_FILE_AGE,
    ParquetSources,
    SourceTables,
    content_fingerprint,
    missing_columns,
    require_columns,
)
from staygrid.storage.location import files_fingerprint


class MissingTableError(LookupError):
    """Raised when a required table is not in the catalog."""


def read_catalog_table(
    spark: SparkSession, name: str, columns: dict[str, str]
) -> DataFrame:
    """Read a catalog table's declared columns, matching columns and nested fields by name."""
    df = _read_full_table(spark, name)
    require_columns(df, columns, name)
    return df.to(StructType.fromDDL(to_ddl(columns)))


def _read_full_table(spark: SparkSession, name: str) -> DataFrame:
    if not spark.catalog.tableExists(name):
        raise MissingTableError(f"The catalog has no table {name}")
    return spark.table(name)


def open_sources(spark: SparkSession, data: str | Mapping[str, str]) -> SourceTables:
    """Open the source tables from a data directory or a mapping to catalog table names."""
    return (
        ParquetSources(spark, data)
        if isinstance(data, str)
        else CatalogSources(spark, data)
    )


class CatalogSources(SourceTables):
    """Reads source tables from the catalog using a name mapping, e.g. chartevents: icu.chart.

    Filters on item and stay IDs enable partition pruning. Broadcast joins are chosen based on
    table statistics, so keep the statistics up to date, as for any Spark job.
    """

    def __init__(self, spark: SparkSession, names: Mapping[str, str]):
        super().__init__(spark)
        if unknown := sorted(names.keys() - SCHEMAS.keys()):
            raise ValueError(
                f"No job reads {', '.join(unknown)}; they read {', '.join(SCHEMAS)}"
            )
        self._names = dict(names)

    def table(self, name: str) -> DataFrame:
        return read_catalog_table(self.spark, self._qualified(name), SCHEMAS[name])

    def has(self, name: str) -> bool:
        return name in self._names and self.spark.catalog.tableExists(self._names[name])

    def stored(self, name: str) -> DataFrame:
        return _read_full_table(self.spark, self._qualified(name))

    def lacking(self, name: str, columns: Sequence[str]) -> list[str]:
        return missing_columns(self.stored(name), columns)

    def stream(self, name: str, **options) -> DataFrame:
        """Stream rows appended to the table. The table must never be overwritten."""
        schema = self.table(name).schema
        reader = self.spark.readStream.options(**ANY_FILE_AGE | options)
        return reader.table(self._qualified(name)).to(schema)

    def fingerprint(self, names: Iterable[str]) -> dict:
        names = list(names)
        return dict(zip(names, run_concurrently(self.spark, self._fingerprint, names)))

    def _fingerprint(self, name: str) -> list:
        """Fingerprint a file-based table by file metadata. Views and other tables need a scan."""
        catalog = self.spark.catalog
        qualified_name = self._qualified(name)
        if catalog.tableExists(qualified_name):
            catalog.refreshTable(qualified_name)
        df = self.table(name)
        table_type = catalog.getTable(qualified_name).tableType
        files = (
            list(map(unquote, df.inputFiles()))
            if table_type in ("MANAGED", "EXTERNAL")
            else []
        )
        return (
            files_fingerprint(self.spark, files) if files else content_fingerprint(df)
        )

    def _qualified(self, name: str) -> str:
        if name not in self._names:
            raise MissingTableError(f"No catalog table was named for {name}")
        return self._names[name]
