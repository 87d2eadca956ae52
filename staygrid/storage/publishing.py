"""Register saved tables in the Spark catalog so that they can be queried with plain SQL.

Each is an external table over one committed version. Republishing only repoints the name; the
previous version's files remain available to active readers.
"""

import secrets
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from staygrid.storage.tables import Version

_PROPERTY_PREFIX = "staygrid."


def publish_tables(
    spark: SparkSession, versions: Mapping[str, Version], database: str
) -> None:
    """Register the versions in a database, storing their write metrics as table properties.

    Only previously published tables are replaced. Any other name conflict raises before anything
    changes. Partition discovery and computing statistics are slow and may fail, so all tables are
    first created under staging names. Each existing table stays available until it is swapped out
    by a drop followed by a rename.
    """
    versions_by_table = {
        f"{database}.{name}": version for name, version in versions.items()
    }
    for name in versions_by_table:
        if spark.catalog.tableExists(name) and not get_published_properties(
            spark, name
        ):
            raise FileExistsError(
                f"{name} exists and was not published by an extraction"
            )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    staging_names = {
        name: f"{name}_draft_{secrets.token_hex(4)}" for name in versions_by_table
    }
    try:
        for name, staging_name in staging_names.items():
            _create_table(spark, staging_name, versions_by_table[name])
        for name, staging_name in staging_names.items():
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")
    finally:
        for staging_name in staging_names.values():
            spark.sql(f"DROP TABLE IF EXISTS {staging_name}")


def get_published_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the version and write metrics stored in a published table's properties."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {
        key.removeprefix(_PROPERTY_PREFIX): value
        for key, value in rows
        if key.startswith(_PROPERTY_PREFIX)
    }


def _create_table(spark: SparkSession, name: str, version: Version) -> None:
    record = version.record
    metadata = {"version": version.files.name, **record["metrics"]}
    properties = ", ".join(
        f"'{_PROPERTY_PREFIX}{key}' = '{value}'" for key, value in metadata.items()
    )
    clauses = ["USING parquet LOCATION {path}", f"TBLPROPERTIES ({properties})"]
    if record["partition_by"]:
        clauses.append(f"PARTITIONED BY ({', '.join(record['partition_by'])})")
    if record["buckets"]:
        clauses.append(f"CLUSTERED BY (stay_id) INTO {record['buckets']} BUCKETS")
    schema_ddl = StructType.fromJson(record["schema"]).toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) {' '.join(clauses)}",
        path=version.files.uri(),
    )
    if record["partition_by"]:
        spark.catalog.recoverPartitions(name)
    # Without size statistics, Spark assumes a partitioned table is huge and never broadcasts it.
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
