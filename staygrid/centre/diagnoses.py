"""Diagnoses for the centre's admissions, grouped by user-defined ICD code ranges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, inline

from staygrid.operators.code_index import CodeIndex


def explode_diagnoses(admissions: DataFrame) -> DataFrame:
    """Explode the diagnoses array into (hadm_id, subject_id, icd_code, icd_version) rows."""
    return admissions.select("hadm_id", "subject_id", inline("diagnoses"))


def group_diagnoses(admissions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count diagnoses per admission and matching code range.

    `ranges` must have icd_version, first_code and last_code. Other columns, such as a name, are
    preserved.
    """
    index = CodeIndex.of_table(ranges, on=["icd_version"])
    matched = index.match_codes(explode_diagnoses(admissions), "icd_code")
    grouped = matched.groupBy("hadm_id", "subject_id", *ranges.columns)
    return grouped.agg(count("*").alias("n_diagnoses"))
