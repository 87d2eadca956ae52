"""Versioned storage that lets interrupted jobs resume and isolates readers from reruns.

Nothing is overwritten or deleted. Each write goes to a new numbered folder and is then committed
by writing a JSON record next to it. Readers use the latest commit record.
"""

import hashlib
import json
import secrets
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import ArrayType, StructType

from staygrid.storage.location import Location

# Readers batch thousands of rows from a row group, which is too many when each row is a matrix.
MATRICES_PER_ROW_GROUP = 256

# A version name is a sequence number plus a random suffix, so concurrent writers do not collide.
_VERSION_GLOB = "v????????-????????"

_REPORT_OPTIONS = {
    "csv": {"header": True, "escape": '"'},
    "json": {"ignoreNullFields": False},
}


def settings_key(settings: dict) -> str:
    """Return a short hash of the settings for use as a folder name."""
    return hashlib.sha256(json.dumps(settings, sort_keys=True).encode()).hexdigest()[
        :16
    ]


@dataclass(frozen=True)
class Version:
    """A committed write: the location of its files and its commit record."""

    files: Location
    record: dict

    def table(self) -> DataFrame:
        schema = StructType.fromJson(self.record["schema"])
        return self.files.spark.read.schema(schema).parquet(self.files.path)

    def in_buckets(self) -> DataFrame:
        """Read a bucketed table so that joins and aggregations on stay_id avoid a shuffle.

        The result excludes the partition columns.
        """
        spark, record = self.files.spark, self.record
        schema = StructType.fromJson(record["schema"]).toNullable()
        data_schema = StructType(
            [field for field in schema if field.name not in record["partition_by"]]
        )
        with _temp_table_name(spark) as name:
            spark.sql(
                f"""CREATE TABLE {name} ({data_schema.toDDL()}) USING parquet
                OPTIONS (recursiveFileLookup true, path {{path}})
                CLUSTERED BY (stay_id) INTO {record["buckets"]} BUCKETS""",
                path=self.files.uri(),
            )
            return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark only tracks bucketing in the catalog."""
    name = f"staygrid_{secrets.token_hex(8)}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def latest_version(folder: Location) -> Version | None:
    """Return the latest committed version in `folder`, or None if there is none."""
    marker = folder.last(f"{_VERSION_GLOB}.json")
    return marker and Version(
        folder / marker.name.removesuffix(".json"), marker.read_json()
    )


def require_latest_version(folder: Location) -> Version:
    version = latest_version(folder)
    if version is None:
        raise FileNotFoundError(f"No finished table in {folder.path}")
    return version


def commit_version(folder: Location, write_fn: Callable[[Location], dict]) -> Version:
    """Write the next version with `write_fn`, then commit it by saving the returned record."""
    previous = folder.last(f"{_VERSION_GLOB}*")
    version_number = int(previous.name[1:9]) + 1 if previous else 1
    name = f"v{version_number:08d}-{secrets.token_hex(4)}"
    record = write_fn(folder / name)
    (folder / f"{name}.json").write_json(record)
    return Version(folder / name, record)


def write_table(
    df: DataFrame,
    folder: Location,
    partition_by: Sequence[str] = (),
    buckets: int | None = None,
    metrics: Sequence[Column] = (),
    **record,
) -> DataFrame:
    """Write `df` as a new Parquet version and return the saved table.

    For an hourly table, set `buckets` to bucket by stay_id and sort by stay_id and bin. The input
    should already be partitioned to match, or every task writes a file per bucket. `metrics` are
    named aggregates that are observed during the write and stored in the commit record.
    """
    observation = Observation()
    observed_df = df.observe(observation, *metrics) if metrics else df
    writer = observed_df.write.format("parquet").partitionBy(list(partition_by))
    if any(isinstance(field.dataType, ArrayType) for field in df.schema):
        writer = writer.option("parquet.block.row.count.limit", MATRICES_PER_ROW_GROUP)

    def write_version(version_dir: Location) -> dict:
        if buckets:
            with _temp_table_name(df.sparkSession) as name:
                bucketed_writer = writer.bucketBy(buckets, "stay_id").sortBy(
                    "stay_id", "bin"
                )
                bucketed_writer.saveAsTable(name, path=version_dir.uri())
        else:
            writer.save(version_dir.path)
        layout = {"partition_by": list(partition_by), "buckets": buckets}
        metric_values = observation.get if metrics else {}
        return {
            **record,
            **layout,
            "metrics": metric_values,
            "schema": df.schema.jsonValue(),
        }

    return commit_version(folder, write_version).table()


def read_table(folder: Location) -> DataFrame:
    """Read the latest committed version of a table saved by `write_table`."""
    return require_latest_version(folder).table()


def write_report(df: DataFrame, folder: Location, file_format: str = "csv") -> Location:
    """Write `df` as CSV with a header or as JSON Lines, and return the output folder."""

    def write_version(version_dir: Location) -> dict:
        df.write.save(version_dir.path, file_format, **_REPORT_OPTIONS[file_format])
        return {"format": file_format}

    return commit_version(folder, write_version).files


class StageStore:
    """A store of named tables built with the same settings.

    The folder name is a hash of the settings, and each table records them, so a table is never
    reused with different settings. With `force`, tables saved by earlier runs are ignored.
    """

    def __init__(self, parent: Location, settings: dict, force: bool = False):
        self.settings = settings
        self.folder = parent / settings_key(settings)
        self.force = force
        self._opened: dict[str, DataFrame] = {}

    def find(self, name: str) -> DataFrame | None:
        """Return the committed table with this name, or None if there is none."""
        if name not in self._opened and not self.force:
            version = latest_version(self.folder / name)
            if version and version.record["settings"] == self.settings:
                self._opened[name] = version.table()
        return self._opened.get(name)

    def save(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Save `df`, passing `options` (partition_by, buckets, metrics) to `write_table`."""
        saved_df = write_table(
            df, self.folder / name, **options, settings=self.settings
        )
        self._opened[name] = saved_df
        return saved_df

    def materialize(
        self, name: str, build_fn: Callable[[], DataFrame], **options
    ) -> DataFrame:
        """Return the committed table with this name, building and saving it first if needed."""
        existing_df = self.find(name)
        return (
            self.save(name, build_fn(), **options)
            if existing_df is None
            else existing_df
        )
