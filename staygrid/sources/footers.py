"""Check Parquet footers for missing columns, which Spark would silently read as nulls."""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from staygrid.storage.location import Location

# Up to this many footers are read on the driver, which is faster than launching a Spark job.
FEW_FILES = 32


def find_missing_columns(
    table: DataFrame, required: Sequence[str]
) -> tuple[str, list[str]] | None:
    """Return (URI, missing columns) for the first file that lacks required columns, or None.

    Checks every file's footer rather than a sample. Partition columns in the path count as present.
    """

    def get_missing_columns(uri: str, file_columns: list[str]) -> list[str]:
        present = {
            name.lower() for name in (*file_columns, *re.findall(r"/([^/=]+)=", uri))
        }
        return [name for name in required if name.lower() not in present]

    def check_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            missing_per_file = [
                get_missing_columns(
                    uri, pq.read_schema(uri.replace("s3a://", "s3://", 1)).names
                )
                for uri in batch["uri"].to_pylist()
            ]
            yield batch.append_column(
                "lacking", pa.array(missing_per_file, pa.list_(pa.string()))
            )

    spark = table.sparkSession
    uris = sorted(table.inputFiles())
    if len(uris) <= FEW_FILES:
        for uri in uris:
            if missing := get_missing_columns(
                uri, Location(spark, unquote(uri)).parquet_columns()
            ):
                return uri, missing
        return None
    return (
        spark.createDataFrame(pa.table({"uri": uris}))
        .repartition(spark.sparkContext.defaultParallelism, "uri")
        .mapInArrow(check_footers, "uri string, lacking array<string>")
        .filter("size(lacking) > 0")
        .orderBy("uri")
        .first()
    )
