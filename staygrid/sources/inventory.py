"""Pre-extraction checks that the source tables exist and have the required columns."""

from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from staygrid.functions.constants import create_lookup_table
from staygrid.session import run_concurrently
from staygrid.sources.schemas import SCHEMAS
from staygrid.sources.tables import SourceTables
from staygrid.storage.location import Location
from staygrid.storage.tables import write_report

SAMPLE_ROWS = 10


class TableProbe(NamedTuple):
    name: str
    table: str
    columns: Sequence[str]


# Current tables, then legacy tables and columns from an earlier release of the centre's database.
STANDARD_PROBES = (
    *(TableProbe(table, table, list(columns)) for table, columns in SCHEMAS.items()),
    TableProbe("culture", "culture", ["subject_id"]),
    TableProbe("heparin", "heparin", ["subject_id"]),
    TableProbe("old_icustay_detail", "icustay_detail", ["stay_id", "ethnicity"]),
)


def probe_tables(
    sources: SourceTables, probes: Sequence[TableProbe], output_dir: Location
) -> DataFrame:
    """Return one row per probe, including failures. Write the report and samples to a new `output_dir`."""

    def run_probe(probe: TableProbe) -> tuple[str, str, int, str]:
        try:
            sample, error = _sample_table(sources, probe)
        except (PySparkException, Py4JJavaError) as exc:
            sample, error = [], f"Table not readable: {str(exc).splitlines()[0]}"
        if not error:
            (output_dir / "samples" / f"{probe.name}.json").write_text(
                "\n".join(sample)
            )
        return probe.name, "NO" if error else "YES", len(sample), error

    schema = {
        "probe": "string",
        "status": "string",
        "rows_returned": "int",
        "error": "string",
    }
    inventory = create_lookup_table(
        sources.spark, run_concurrently(sources.spark, run_probe, probes), **schema
    )
    write_report(inventory, output_dir / "inventory")
    return inventory


def _sample_table(sources: SourceTables, probe: TableProbe) -> tuple[list[str], str]:
    """Return sample rows as JSON and an error message, which is empty on success."""
    if not sources.has(probe.table):
        return [], "Table not found"
    if missing_columns := sources.lacking(probe.table, probe.columns):
        return [], f"Column not found: {missing_columns[0]}"
    table = sources.stored(probe.table)
    rows = (
        table.select(*probe.columns).selectExpr("to_json(struct(*))").take(SAMPLE_ROWS)
    )
    return [row_json for (row_json,) in rows], ""
