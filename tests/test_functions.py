import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from staygrid.functions.categories import age_band, contains_any
from staygrid.functions.constants import isin_literals
from staygrid.functions.numbers import parse_numeric, round_mean
from staygrid.functions.series import densify, flatten_window, impute
from staygrid.functions.times import offset_bin, parse_timestamp
from staygrid.sources.rules import Rule
from tests.support import frame

CELLS_SCHEMA = "array<struct<bin: int, mean: double, n: bigint>>"


def apply(spark, expression, kind, values):
    df = frame(spark, f"x {kind}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_parse_numeric_strict(spark):
    texts = ["12", "12.", "-3.5", ".5", "1e3", "-", "+5", " 5", "5\n", "٥"]
    parsed = apply(spark, parse_numeric(col("x"), strict=True), "string", texts)
    assert parsed == [12, 12, -3.5] + [None] * 7


def test_parse_numeric_lenient(spark):
    texts = [
        ".5",
        "\t+1e3\r\n",
        "12.",
        "NaN",
        "1d",
        "12,5",
        "Infinity",
        "",
        "1" * 100_000 + "x",
    ]
    assert (
        apply(spark, parse_numeric(col("x")), "string", texts)
        == [0.5, 1000, 12] + [None] * 6
    )


def test_round_mean_rounds_half_away_from_zero_despite_float_error(spark):
    means = [36.625, 36.62499999999999, -36.62499999999999, 36.6249]
    assert apply(spark, round_mean("x", 2), "double", means) == [
        36.63,
        36.63,
        -36.63,
        36.62,
    ]


def test_offsets_round_down(spark):
    assert apply(spark, offset_bin("x", 1), "int", [-61, -1, 0, 59, 60]) == [
        -2,
        -1,
        0,
        0,
        1,
    ]


def test_parse_timestamp_returns_null_for_keywords_and_invalid_dates(spark):
    texts = ["2021-03-14 02:30:00.000001", "today", "epoch", "2021-02-30", "2021"]
    parsed = apply(spark, parse_timestamp(col("x")), "string", texts)
    assert parsed == [datetime(2021, 3, 14, 2, 30, 0, 1), None, None, None, None]


def test_age_band_upper_bound_is_inclusive(spark):
    bands = apply(
        spark, age_band(col("x")), "double", [0, 30, 30.5, 100, 101, math.nan]
    )
    assert bands == [None, "18-30", "31-50", "81+", None, None]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.text("abé.+( \\B", max_size=3), max_size=5),
    st.lists(st.text("abABéÉ.+( \\", max_size=8), min_size=20, max_size=20),
)
def test_contains_any_matches_substring_search(spark, keywords, texts):
    expected = [any(word in text.lower() for word in keywords) for text in texts]
    assert apply(spark, contains_any(col("x"), keywords), "string", texts) == expected


def test_contains_any_lowercases_without_unicode_case_folding(spark):
    texts = ["HEPARIN", "heparın", "HEPARİN", "vaſopressin"]
    matches = apply(
        spark, contains_any(col("x"), ["heparin", "vasopressin"]), "string", texts
    )
    assert matches == [True, False, False, False]


def test_isin_literals_handles_special_characters(spark):
    values = ["it's", "a\\b", "${spark.app.name}", "é"]
    assert apply(spark, isin_literals("x", values), "string", [*values, "its"]) == [
        True
    ] * 4 + [False]


@pytest.mark.parametrize("n_bins", [1, 2, 5])
def test_impute_forward_fills_and_uses_full_stay_mean_for_leading_gaps(spark, n_bins):
    stays = [[(1, 2.0, 1), (3, 6.0, 9)], None]
    filled = apply(spark, expr(impute("x", str(n_bins))), CELLS_SCHEMA, stays)
    assert filled == [[4, 2, 2, 6, 6][:n_bins], [0] * n_bins]


def test_densify_fills_missing_bins_with_null(spark):
    counts = expr(densify("x", "4", "cell.n", blank="NULL"))
    assert apply(spark, counts, CELLS_SCHEMA, [[(1, 2.0, 7), (9, 6.0, 1)]]) == [
        [None, 7, None, None]
    ]


def test_flatten_window_uses_feature_major_order(spark):
    matrices = [[[1, 2, 3], [4, 5, 6]], [[1], [4]]]
    vectors = apply(
        spark, flatten_window(col("x"), lit(2)), "array<array<double>>", matrices
    )
    assert vectors == [[1, 2, 4, 5], [1, 0, 4, 0]]


@given(st.floats(), st.sampled_from([None, 0.0, 1.0]), st.booleans())
def test_rule_inclusive_bounds_match_configured_range(value, low, low_open):
    rule = Rule("vital", "so2", low=low, low_open=low_open)
    meets_lower_bound = low is None or value > low or (value == low and not low_open)
    assert (rule.least <= value <= rule.greatest) == (
        math.isfinite(value) and meets_lower_bound
    )
