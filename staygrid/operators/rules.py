"""Apply concept rules to source rows."""

from collections.abc import Collection, Mapping
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, coalesce, explode, expr, lit, when

from staygrid.functions.categories import contains_any
from staygrid.functions.constants import create_lookup_table, isin_literals
from staygrid.sources.rules import RuleBook

_FIELD_TYPES = {
    "itemid": "bigint",
    "code": "string",
    "code2": "string",
    "kind": "string",
    "target": "string",
    "shift": "double",
    "factor": "double",
    "least": "double",
    "greatest": "double",
}
_ADDED_FIELDS = ("kind", "target", "shift", "factor", "least", "greatest")


def has_item(rules: RuleBook) -> Column:
    """Return a predicate for rows whose itemid has a rule. Supports Parquet predicate pushdown."""
    return isin_literals("itemid", rules.values("itemid"))


def match_rules(df: DataFrame, rules: RuleBook, *keys: str) -> DataFrame:
    """Join source rows to rules on `keys`, such as itemid or code, returning one row per match.

    Adds the rule's index as `rule`, its kind, target, shift and factor, and the bounds of its valid
    range as `least` and `greatest`.
    """
    fields = {name: _FIELD_TYPES[name] for name in (*keys, *_ADDED_FIELDS)}
    rule_rows = ((i, *attrgetter(*fields)(rule)) for i, rule in enumerate(rules))
    rules_df = create_lookup_table(df.sparkSession, rule_rows, rule="int", **fields)
    # A join is not pushed down into the scan, but this filter is.
    prefiltered = df.filter(isin_literals(keys[0], rules.values(keys[0])))
    return prefiltered.join(broadcast(rules_df), list(keys))


def filter_by_valid_range(
    df: DataFrame, values_by_kind: Mapping[str, Column], rules: RuleBook, *keys: str
) -> DataFrame:
    """Return one row per source row and matching rule whose valid range contains the row's value.

    `values_by_kind` maps each rule kind to apply to the numeric column it validates. Adds the
    `rule`, its `kind`, its target as `variable`, and `value` converted to that variable's unit.
    The range check applies to the raw value, before unit conversion.
    """
    kinds = [kind for kind in values_by_kind if rules.of_kind(kind)] or list(
        values_by_kind
    )
    # Coalesce null to NaN so that Spark adds no null check, which would parse each string twice.
    value_exprs = {
        f"{kind}_number": coalesce(values_by_kind[kind], lit(float("nan")))
        for kind in kinds
    }
    raw_value = f"{kinds[0]}_number"
    for kind in kinds[1:]:
        raw_value = f"if(kind = '{kind}', {kind}_number, {raw_value})"
    return (
        match_rules(df.withColumns(value_exprs), rules.of_kind(*kinds), *keys)
        .filter(f"{raw_value} >= least AND {raw_value} <= greatest")
        .withColumn("value", expr(f"({raw_value} + shift) * factor"))
        .withColumnRenamed("target", "variable")
        .drop(*value_exprs, "least", "greatest", "shift", "factor")
    )


def label_rows(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per source row and satisfied condition, with its name in `label_col`."""
    labels = array(*(when(cond, name) for name, cond in conditions.items())).cast(
        "array<string>"
    )
    return df.withColumn(label_col, explode(labels)).dropna(subset=[label_col])


def filter_keywords(
    df: DataFrame,
    text_col: str,
    label_col: str,
    keywords: Mapping[str, Collection[str]],
) -> DataFrame:
    """Return one row per source row and keyword group matching `text_col`, named in `label_col`."""
    conditions = {
        name: contains_any(df[text_col], words) for name, words in keywords.items()
    }
    return label_rows(df.dropna(subset=[text_col]), label_col, conditions)
