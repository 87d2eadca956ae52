"""Merge batches of late-arriving chart entries into an existing table of hourly bins.

Partial aggregates are stored alongside the bins: (stay_id, bin, variable, charttime, total, n).
Vital signs are aggregated per chart time, since a late entry may update a reading rather than add
one. Other readings count individually, so they are aggregated per bin with a null chart time.
"""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from staygrid.centre import readings
from staygrid.centre.adapter import CentreAdapter
from staygrid.operators.aggregates import bin_mean_count, tally_variables
from staygrid.operators.joins import aggregate_stay_events
from staygrid.operators.sets import union_by_name
from staygrid.storage.location import Location
from staygrid.storage.scratch import save_step
from staygrid.storage.tables import require_latest_version, commit_version

LATE_AFTER_HOURS = 2

BIN_KEY = ("stay_id", "bin", "variable")


def is_late_entry() -> Column:
    """Return a predicate for chart rows entered more than two hours after they were observed."""
    return expr(f"(storetime - charttime > INTERVAL {LATE_AFTER_HOURS} HOURS) IS TRUE")


class HourlyBins:
    """The centre's binned readings of all kinds. Each merge writes a new version of the table."""

    def __init__(self, folder: Location, centre: CentreAdapter):
        self.folder = folder
        self.centre = centre

    def read(self) -> DataFrame:
        return self.folder.spark.read.parquet(
            (require_latest_version(self.folder).files / "bins").path
        )

    def start(self, chart_df: DataFrame) -> None:
        """Build the table from scratch using the lab results and the given chart rows."""
        labs_df = self.centre.sources.table("labevents")
        rules = self.centre.rules
        partials_df = self._tally(
            chart_df, readings.lab_results(labs_df, self._stays, rules)
        )

        def write_version(version_dir: Location) -> dict:
            partials_df.write.parquet((version_dir / "tallies").path)
            _bins(self._stored([version_dir.name])).write.parquet(
                (version_dir / "bins").path
            )
            return {"start": version_dir.name, "deliveries": {}}

        commit_version(self.folder, write_version)

    def merge(self, batch_id: str, chart_df: DataFrame) -> None:
        """Merge a batch of chart rows. Retrying a completed or interrupted batch is idempotent."""
        previous_record = require_latest_version(self.folder).record
        if batch_id in previous_record["deliveries"]:
            return

        def write_version(version_dir: Location) -> dict:
            self._tally(chart_df).write.parquet((version_dir / "tallies").path)
            batch_versions = previous_record["deliveries"] | {
                batch_id: version_dir.name
            }
            partials_df = self._stored(
                [previous_record["start"], *batch_versions.values()]
            )
            # Force a sort-merge join: these keys compress so well that Spark would otherwise
            # broadcast many millions of them.
            affected_keys = (
                self._stored([version_dir.name])
                .select(*BIN_KEY)
                .distinct()
                .hint("merge")
            )
            updated_df = _bins(
                partials_df.join(affected_keys, list(BIN_KEY), "left_semi")
            )
            unchanged_df = self.read().join(affected_keys, list(BIN_KEY), "left_anti")
            unchanged_df.unionByName(updated_df).write.parquet(
                (version_dir / "bins").path
            )
            return previous_record | {"deliveries": batch_versions}

        commit_version(self.folder, write_version)

    @cached_property
    def _stays(self) -> DataFrame:
        """The cohort, materialized once to avoid recomputing it for each join."""
        id_columns = ("stay_id", *self.centre.other_ids)
        return save_step(
            self.centre.stays().select(*id_columns, "icu_intime", "icu_outtime")
        )

    def _stored(self, versions: list[str]) -> DataFrame:
        paths = ((self.folder / version / "tallies").path for version in versions)
        return self.folder.spark.read.parquet(*paths)

    def _tally(self, chart_df: DataFrame, *lab_dfs: DataFrame) -> DataFrame:
        stays_df, rules = self._stays, self.centre.rules
        bin_col = readings.chart_bin(self.centre.config.bin_hours)
        entries_df = readings.extract_chart_entries(chart_df, rules.of_kind("vital"))
        agg_fn = partial(tally_variables, variables=readings.VITAL_SIGNS)
        vitals_df = aggregate_stay_events(
            entries_df, stays_df, agg_fn, chart_df
        ).withColumn("bin", bin_col)
        non_vitals_df = (
            union_by_name(
                [readings.chart_readings(chart_df, stays_df, rules), *lab_dfs]
            )
            .withColumn("bin", bin_col)
            .groupBy(*BIN_KEY)
            .agg(F.sum("value").alias("total"), count("value").alias("n"))
        )
        return union_by_name(
            [vitals_df.select(*BIN_KEY, "charttime", "total", "n"), non_vitals_df]
        )


def _bins(partials_df: DataFrame) -> DataFrame:
    readings_df = partials_df.groupBy(*BIN_KEY, "charttime").agg(
        expr("charttime IS NOT NULL AS averaged"),
        expr("sum(total) / if(charttime IS NULL, 1, sum(n)) AS total"),
        expr("if(charttime IS NULL, sum(n), 1) AS n"),
    )
    return bin_mean_count(readings.round_temperatures(readings_df))
