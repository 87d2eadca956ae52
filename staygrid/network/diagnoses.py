"""Diagnosis codes for the network source. A record may contain several comma-separated codes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, posexplode, split, struct, trim

from staygrid.network.treatments import rename_stay_key
from staygrid.operators.code_index import CodeIndex
from staygrid.sources.rules import RuleBook


def explode_diagnoses(patients: DataFrame) -> DataFrame:
    """Explode diagnoses into one (stay_id, record, place, icd_code, icd_version) row per code.

    `record` and `place` (the position within the record) are zero-based. Codes are trimmed, and
    empty codes are dropped.
    """
    return (
        rename_stay_key(patients)
        .select("stay_id", posexplode("icd9codes").alias("record", "codes"))
        .select(
            "stay_id",
            "record",
            posexplode(split("codes", ",")).alias("place", "icd_code"),
        )
        .withColumns({"icd_code": trim("icd_code"), "icd_version": lit(9)})
        .filter("icd_code <> ''")
    )


def match_comorbidity_codes(patients: DataFrame, rules: RuleBook) -> DataFrame:
    """Count the matching codes per stay and comorbidity, and how many are first in their record.

    The static table's flags match only the start of a record, so they miss a comorbidity with no
    leading code. A code is counted once even if it matches several of a comorbidity's ranges.
    """
    index = CodeIndex.of_rules(patients.sparkSession, rules.of_kind("comorbidity"))
    return (
        index.match_codes(explode_diagnoses(patients), "icd_code")
        .groupBy("stay_id", col("target").alias("comorbidity"))
        # Each set comes from a single input row, which bounds its size.
        .agg(collect_set(struct("record", "place")).alias("codes"))
        .selectExpr(
            "stay_id",
            "comorbidity",
            "bigint(size(codes)) AS n_codes",
            "bigint(size(filter(codes, code -> code.place = 0))) AS n_leading",
        )
    )
