"""Time grid coverage statistics for treatments, variables and culture columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, inline

from staygrid.functions.constants import constant
from staygrid.layout import CULTURE_FINDINGS, CULTURE_SITES, TREATMENTS, VARIABLES
from staygrid.operators.quantiles import describe
from staygrid.operators.sets import merge_summaries


def intervention_coverage(interventions: DataFrame) -> DataFrame:
    """Compute the count and percentage of bins and stays in which each treatment is active."""
    per_stay = interventions.groupBy("stay_id").agg(
        expr("count(*) AS n_bins"),
        *(expr(f"sum({name}) AS {name}") for name in TREATMENTS),
    )
    coverage_structs = ", ".join(f"""struct(
            '{name}' AS treatment,
            nvl(sum({name}), 0) AS n_bins_on,
            try_divide(100D * sum({name}), sum(n_bins)) AS hours_active_pct,
            count_if({name} > 0) AS n_stays_on,
            try_divide(100D * count_if({name} > 0), count(*)) AS stays_with_any_pct
        )""" for name in TREATMENTS)
    return per_stay.selectExpr(f"array({coverage_structs}) AS shares").select(
        inline("shares")
    )


def vital_coverage(binned: DataFrame, stays: DataFrame) -> DataFrame:
    """Compute each variable's percentage of measured bins and summary statistics of its bin means."""
    stats = describe(
        binned.withColumnRenamed("mean", "value"), ["variable"], {"median": 0.5}
    )
    return (
        stays.selectExpr("sum(max_bin + 1) AS n_bins")
        .withColumn("variable", explode(constant(VARIABLES, "array<string>")))
        .join(stats, "variable", "left")
        .selectExpr(
            "variable",
            "nvl(n, 0) AS n_measured",
            "100D * nvl(n, 0) / n_bins AS measured_pct",
            *("mean", "std", "min_value", "median", "max_value"),
        )
    )


def culture_coverage(cultures: DataFrame, stays: DataFrame) -> DataFrame:
    """Compute the non-null rate and summary statistics of each culture column in the vital table.

    Findings are non-null only in some bins, while a site flag is 0 in every bin without that site.
    All values are 0 or 1, so two counts over the sparse culture bins give every statistic exactly.
    """
    counts = cultures.selectExpr(
        *(f"count({name}) AS {name}_known" for name in CULTURE_FINDINGS),
        *(f"count_if({name} = 1) AS {name}_last" for name in CULTURE_FINDINGS),
        *(f"count_if(site = '{name}') AS {name}" for name in CULTURE_SITES),
    )
    count_columns = {f"{name}_last": f"{name}_known" for name in CULTURE_FINDINGS}
    count_columns |= dict.fromkeys(CULTURE_SITES, "n_bins")
    structs = ", ".join(
        f"('{c}' AS column_name, {n} AS n, {c} AS ones)"
        for c, n in count_columns.items()
    )
    return (
        merge_summaries(counts, stays.selectExpr("nvl(sum(max_bin + 1), 0) AS n_bins"))
        .selectExpr("n_bins", f"inline(array({structs}))")
        .selectExpr(
            "column_name",
            "n AS n_available",
            "ones AS n_on",
            "try_divide(100D * n, n_bins) AS available_pct",
            "try_divide(ones, n) AS mean",
            "if(n > 1, sqrt(ones / n * (n - ones) / (n - 1)), NULL) AS std",
            "if(n > 0, double(ones = n), NULL) AS min_value",
            "if(n > 0, (sign(2 * ones - n) + 1) / 2, NULL) AS median",
            "if(n > 0, double(ones > 0), NULL) AS max_value",
        )
    )
