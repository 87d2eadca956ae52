"""Intermediate tables in a scratch directory shared by all executors."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from staygrid.session import get_shared_dir
from staygrid.storage.location import Location


def new_scratch_folder(spark: SparkSession) -> Location:
    """An unused folder of this application under spark.checkpoint.dir."""
    app_id = spark.sparkContext.applicationId
    return (
        Location(spark, get_shared_dir(spark)) / "scratch" / app_id / uuid.uuid4().hex
    )


def save_step(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to Parquet and read them back, so the result survives executor loss.

    Unlike a checkpoint, the result supports column pruning and has a known size, which Spark uses
    to decide whether to broadcast it.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
