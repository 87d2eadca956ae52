"""Summary statistics for the centre's hospital admissions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, isnotnull, row_number

from staygrid.functions.times import days_between
from staygrid.operators.quantiles import describe
from staygrid.operators.sets import merge_summaries

_OVERVIEW_COLUMNS = tuple("""
    n_patients n_admissions n_diagnoses n_icd_codes mortality_pct median_los_days mean_anchor_age
    dod_pct first_admit last_admit span_years
    """.split())


def aggregate_patients(admissions: DataFrame) -> DataFrame:
    """Return one row per patient, taking the maximum of attributes repeated on each admission."""
    return admissions.groupBy("subject_id").agg(
        F.max("anchor_age").alias("anchor_age"), F.max("dod").alias("dod")
    )


def get_lengths_of_stay(admissions: DataFrame) -> DataFrame:
    """Return each admission's length of stay in days as a (measure, value) row."""
    los_days = days_between("admittime", "dischtime")
    return admissions.select(los_days.alias("los_days")).unpivot(
        [], None, "measure", "value"
    )


def summarise_dataset(admissions: DataFrame) -> DataFrame:
    """Return one row of entity counts, mortality, length of stay, age and admission date range."""
    admission_stats = admissions.selectExpr(
        "count(*) AS n_admissions",
        "nvl(sum(array_size(diagnoses)), 0) AS n_diagnoses",
        "100 * avg(hospital_expire_flag) AS mortality_pct",
        "min(admittime) AS first_admit",
        "max(admittime) AS last_admit",
        "((max(admittime) - min(admittime)) DIV INTERVAL 1 DAY) / 365 AS span_years",
    )
    patient_stats = aggregate_patients(admissions).selectExpr(
        "count(*) AS n_patients",
        "avg(anchor_age) AS mean_anchor_age",
        "try_divide(100D * count(dod), count(*)) AS dod_pct",
    )
    code_stats = admissions.selectExpr(
        "explode(diagnoses.icd_code) AS code"
    ).selectExpr("count(DISTINCT code) AS n_icd_codes")
    los_stats = describe(
        get_lengths_of_stay(admissions), ["measure"], {"median_los_days": 0.5}
    )
    return merge_summaries(
        admission_stats, patient_stats, code_stats, los_stats
    ).select(*_OVERVIEW_COLUMNS)


def get_top_diagnosis_titles(
    admissions: DataFrame, concept_rules: DataFrame, k: int
) -> DataFrame:
    """Return the k most frequent diagnosis titles and the number of diagnoses without a title."""
    titles = concept_rules.filter("kind = 'title'").selectExpr(
        "code AS icd_code", "icd_version", "target AS long_title"
    )
    title_counts = (
        admissions.select(explode("diagnoses").alias("diagnosis"))
        .groupBy("diagnosis.icd_code", "diagnosis.icd_version")
        .count()
        .join(titles, ["icd_code", "icd_version"], "left")
        .groupBy("long_title")
        .agg(F.sum("count").alias("n"))
    )
    # Keep one extra row for the untitled diagnoses, so the windows process at most k + 1 rows.
    top_titles = title_counts.orderBy(
        isnotnull("long_title"), desc("n"), "long_title"
    ).limit(k + 1)
    return (
        top_titles.withColumn(
            "n_untitled", expr("sum(if(long_title IS NULL, n, 0)) OVER ()")
        )
        .dropna(subset="long_title")
        .withColumn("place", row_number().over(Window.orderBy(desc("n"), "long_title")))
        .filter(col("place") <= k)
        .select("place", "long_title", "n", "n_untitled")
    )
