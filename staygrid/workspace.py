"""Source tables and output and cache locations for a study."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from staygrid.session import get_shared_dir
from staygrid.sources.named_tables import open_sources
from staygrid.sources.tables import SourceTables
from staygrid.storage.location import Location
from staygrid.storage.tables import settings_key

WORKSPACE_SETTING = "spark.staygrid.workspace"


@dataclass(frozen=True)
class Workspace:
    """Source tables, an output directory, and a cache directory for recomputable stages."""

    sources: SourceTables
    output: Location
    cache: Location

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data: str | Mapping[str, str],
        output_dir: str | None = None,
        cache_dir: str | None = None,
    ) -> "Workspace":
        """Open a workspace from a data directory or a mapping of source tables to catalog names.

        Unspecified directories default to paths under spark.staygrid.workspace. If that is unset,
        they default to paths under spark.checkpoint.dir scoped to this Spark application.
        """

        def resolve_dir(path: str | None, name: str) -> Location:
            if path:
                return Location(spark, path)
            return _default_root(spark) / settings_key({"data_dir": data}) / name

        sources = open_sources(spark, data)
        return cls(
            sources, resolve_dir(output_dir, "output"), resolve_dir(cache_dir, "cache")
        )

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    @property
    def reports(self) -> Location:
        return self.output / "reports"

    def new_folder(self, job_name: str) -> Location:
        """Return a unique output directory for a job that must start without existing state."""
        return self.output / job_name / uuid.uuid4().hex


def _default_root(spark: SparkSession) -> Location:
    configured_root = spark.conf.get(WORKSPACE_SETTING, None)
    if configured_root:
        return Location(spark, configured_root)
    return (
        Location(spark, get_shared_dir(spark))
        / "staygrid"
        / spark.sparkContext.applicationId
    )
