"""Consistency checks across the output tables of an extraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline

from staygrid.layout import COMORBIDITIES, TREATMENTS, VARIABLES
from staygrid.operators.sets import union_tagged
from staygrid.plans.extract import Extract

# Per-table SQL predicate that is true when a row contains data.
_HAS_DATA_CONDITIONS = {
    "vital": f"greatest({', '.join(f'{name}_count' for name in VARIABLES)}) > 0",
    "intervention": f"greatest({', '.join(TREATMENTS)}) > 0",
    "static": f"coalesce({', '.join(COMORBIDITIES)}) IS NOT NULL",
}


def audit_extract(tables: Extract) -> DataFrame:
    """Return per-table counts of rows, stays, missing stays, extra stays and stays without data."""
    flagged = {
        name: table.selectExpr("stay_id", f"{_HAS_DATA_CONDITIONS[name]} AS has_data")
        for name, table in tables._asdict().items()
    }
    per_stay = (
        union_tagged("table_name", flagged)
        .groupBy("stay_id")
        .agg(
            *(expr(f"count_if(table_name = '{t}') AS {t}_rows") for t in flagged),
            *(
                expr(f"count_if(table_name = '{t}' AND has_data) AS {t}_data")
                for t in flagged
            ),
        )
    )
    metrics = (f"""struct(
            '{name}' AS table_name,
            coalesce(sum({name}_rows), 0) AS n_rows,
            count_if({name}_rows > 0) AS n_stays,
            count_if({name}_rows = 0) AS n_absent,
            count_if({name}_rows > 0 AND static_rows = 0) AS n_extra,
            count_if({name}_rows > 0 AND {name}_data = 0) AS n_blank
        )""" for name in flagged)
    return per_stay.agg(array(*map(expr, metrics)).alias("tables")).select(
        inline("tables")
    )
