"""An interface for reading source tables with declared schemas, and its Parquet implementation."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from staygrid.sources.footers import find_missing_columns
from staygrid.sources.rules import RuleBook
from staygrid.sources.schemas import SCHEMAS, to_ddl
from staygrid.storage.location import Location

# By default, a file stream skips files more than a week older than the newest one.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    present = {name.lower() for name in df.columns}
    return [name for name in required if name.lower() not in present]


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnError(f"{table_name} has no column {', '.join(missing)}")


def content_fingerprint(df: DataFrame) -> list:
    """Return the row count and an order-independent checksum of the rows."""
    checksum = "string(sum(cast(xxhash64(to_json(struct(*))) AS decimal(38, 0))))"
    return list(df.selectExpr("count(*)", checksum).first())


class SourceTables(ABC):
    """Provides access to a study's source tables and concept rules."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._rules: RuleBook | None = None
        self._loading_rules = Lock()

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read the table with its declared schema. Raise if the table or a column is missing."""

    @abstractmethod
    def has(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def stored(self, name: str) -> DataFrame:
        """Read the table as stored, without applying the declared schema."""

    @abstractmethod
    def lacking(self, name: str, columns: Sequence[str]) -> list[str]:
        """Return the given columns that are missing from all or part of the table."""

    @abstractmethod
    def stream(self, name: str, **options) -> DataFrame:
        """Stream the table's files. `options` such as maxFilesPerTrigger set the batch size."""

    def can_grow(self, name: str) -> bool:
        """Return whether changes to the table may be appends that a stream can pick up."""
        return True

    @abstractmethod
    def fingerprint(self, names: Iterable[str]) -> dict:
        """Fingerprint the current table contents so that stale stages are not reused."""

    @property
    def rules(self) -> RuleBook:
        with self._loading_rules:
            if self._rules is None:
                self._rules = RuleBook.load(self.table("concept_rules"))
        return self._rules


class ParquetSources(SourceTables):
    """Reads a data directory where each table is a Parquet file or folder named TABLE.parquet."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark)
        self._folder = Location(spark, data_dir)
        self._opened: dict[str, DataFrame] = {}

    def location(self, name: str) -> Location:
        return self._folder / f"{name}.parquet"

    def has(self, name: str) -> bool:
        return self.location(name).exists()

    def stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name).path)

    def lacking(self, name: str, columns: Sequence[str]) -> list[str]:
        mismatch = find_missing_columns(self.stored(name), columns)
        return mismatch[1] if mismatch else []

    def can_grow(self, name: str) -> bool:
        return self.location(name).is_folder()

    def table(self, name: str) -> DataFrame:
        """Read the table with its declared schema. Raise if any file is missing a column."""
        if name not in self._opened:
            location = self.location(name)
            if not location.exists():
                raise FileNotFoundError(f"No source table at {location.path}")
            df = self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(location.path)
            if mismatch := find_missing_columns(df, list(SCHEMAS[name])):
                raise MissingColumnError(
                    f"{name} has no column {', '.join(mismatch[1])} in {mismatch[0]}"
                )
            self._opened[name] = df
        return self._opened[name]

    def stream(self, name: str, **options) -> DataFrame:
        schema = self.table(name).schema
        location = self.location(name)
        if not location.is_folder():
            # A file stream requires a directory or glob, so pass a single file as a glob.
            location = self._folder / f"{{{location.name}}}"
        reader = self.spark.readStream.schema(schema).options(**ANY_FILE_AGE | options)
        return reader.parquet(location.path)

    def fingerprint(self, names: Iterable[str]) -> dict:
        return {name: self.location(name).fingerprint() for name in names}
