"""Single-pass approximate statistics for each raw item, used to review the concept rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
)

from staygrid.operators.rules import has_item
from staygrid.sources.rules import RuleBook

ITEM_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 4000

# An HLL sketch with 2 ** 14 registers estimates distinct counts with about 0.8% standard error.
SKETCH_BITS = 14


def estimate_item_quantiles(events: DataFrame) -> DataFrame:
    """Compute the exact count and range and approximate quantiles of each item's finite valuenum."""
    quantiles = percentile_approx(
        "valuenum", list(ITEM_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(F.abs("valuenum") < float("inf"))
        .groupBy("itemid")
        .agg(
            count("*").alias("n"),
            F.min("valuenum").alias("min_value"),
            *(quantiles[i].alias(name) for i, name in enumerate(ITEM_QUANTILES)),
            F.max("valuenum").alias("max_value"),
        )
    )


def estimate_item_coverage(events: DataFrame, rules: RuleBook) -> DataFrame:
    """Return each item's row count, rule usage flag and approximate distinct patient count."""
    active_rules = RuleBook(rule for rule in rules if rule.kind != "unused")
    return events.groupBy("itemid").agg(
        count("*").alias("n_rows"),
        has_item(active_rules).alias("is_used"),
        hll_sketch_estimate(hll_sketch_agg("subject_id", SKETCH_BITS)).alias(
            "n_patients"
        ),
    )
