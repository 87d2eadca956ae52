"""CSV readers for stay ID lists, exported admissions and exported predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, year

from staygrid.functions.times import days_between, parse_timestamp
from staygrid.sources.schemas import SCHEMAS, to_ddl
from staygrid.sources.tables import require_columns

# The columns of an admissions export.
ADMISSION_EXPORT_COLUMNS = tuple("""
    hadm_id subject_id admittime dischtime deathtime edregtime edouttime admission_type
    admission_location discharge_location insurance language marital_status race
    hospital_expire_flag
    """.split())


def scan_csv(
    spark: SparkSession, path: str, columns: dict[str, str], **options
) -> DataFrame:
    """Read `columns`, a mapping of names to types, from CSV with a header.

    Columns are resolved by name, so order and extra columns are ignored; a missing column raises
    an error. Empty or malformed values are read as null without dropping the row.
    """
    options = {"header": True, "escape": '"', **options}
    header = spark.read.options(**options).csv(path)
    require_columns(header, columns, path)
    schema = to_ddl(
        {name: columns.get(name.lower(), "string") for name in header.columns}
    )
    return (
        spark.read.options(**options)
        .csv(path, schema, enforceSchema=False)
        .select(*columns)
    )


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the stay_id column from a user-supplied list of stays."""
    return scan_csv(spark, path, {"stay_id": "bigint"})


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read exported test predictions, with the label and score columns of each task present."""
    names = [name.lower() for name in spark.read.csv(path, header=True).columns]
    numeric_types = {
        name: "double" for name in names if name.endswith(("_gt", "_prob"))
    }
    schema = SCHEMAS["saved_predictions"] | numeric_types
    return scan_csv(
        spark, path, {name: schema[name] for name in names if name in schema}
    )


def load_admissions(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read an admissions export with its declared types and add admit_year and los_days.

    Quoted fields may span lines, so files are read in parallel but are not splittable: export large
    tables as multiple files. Set `line_end` to preserve carriage returns inside quoted fields.
    """
    schema = {name: SCHEMAS["admissions"][name] for name in ADMISSION_EXPORT_COLUMNS}
    timestamp_cols = [
        name for name, dtype in schema.items() if dtype == "timestamp_ntz"
    ]
    options = {"multiLine": True, **({"lineSep": line_end} if line_end else {})}
    string_cols = [name for name, dtype in schema.items() if dtype == "string"]
    return (
        scan_csv(
            spark, path, schema | dict.fromkeys(timestamp_cols, "string"), **options
        )
        .withColumns({name: parse_timestamp(col(name)) for name in timestamp_cols})
        .withColumns({name: nullif(name, lit("")) for name in string_cols})
        .withColumn("admit_year", year("admittime"))
        .withColumn("los_days", days_between("admittime", "dischtime"))
    )
