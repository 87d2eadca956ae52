import re
from collections import Counter
from fractions import Fraction
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from staygrid.llm import pfair
from staygrid.llm.mixing import (
    mix_sources,
    schedule_sources,
    compute_temperature_weights,
)
from staygrid.llm.pfair import Tiers
from tests.support import frame, collect_sorted

DOCS_SCHEMA = "doc_id long, source string"


def corpus(spark, **doc_counts):
    return frame(spark, DOCS_SCHEMA, list(enumerate(Counter(doc_counts).elements())))


def table(spark, weights):
    return frame(spark, "source string, weight double", list(weights.items()))


def max_lag(source_order, weights):
    served = Counter()
    total_weight = sum(weights.values())
    lag = 0
    for elapsed, source in enumerate(source_order, 1):
        served[source] += 1
        lag = max(
            lag,
            *(
                abs(served[s] - Fraction(w * elapsed, total_weight))
                for s, w in weights.items()
            ),
        )
    return lag


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_source_lag_stays_below_one_block(quotas):
    schedule = list(
        Tiers([(quota, 1) for quota in quotas]).fill(
            range(sum(quotas)), [0] * len(quotas)
        )
    )
    assert all(release <= slot < deadline for _, _, release, deadline, slot in schedule)
    assert max_lag([entry[0] for entry in schedule], dict(enumerate(quotas))) < 1


@pytest.mark.parametrize(
    "weights, n_docs, n_slots",
    [
        ({"a": 0.2, "b": 0.3, "c": 0.2, "d": 0.1, "e": 0.2}, 80, 250),
        ({"a": 1 / 7, "b": 0.1234567891, "c": 1 / 7, "d": 1e-30, "e": 0.25}, 998, 250),
    ],
    ids=["repeating", "never repeating"],
)
def test_distributed_schedule_matches_sequential_earliest_deadline_first(
    spark, monkeypatch, no_broadcasts, hot_keys, weights, n_docs, n_slots
):
    monkeypatch.setattr(pfair, "STRETCH_SLOTS", 17)
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    periods = {
        source: sum(exact_weights.values()) / weight
        for source, weight in exact_weights.items()
    }
    served, expected = Counter(), []
    for slot in range(n_slots):
        windows = [
            (ceil(served[s] * p + p), p, s, int(served[s] * p))
            for s, p in periods.items()
        ]
        deadline, _, source, release = min(
            window for window in windows if window[3] <= slot
        )
        block = (source, served[source], release, deadline)
        expected += [
            (position, *block, position < n_docs)
            for position in range(4 * slot, 4 * slot + 4)
        ]
        served[source] += 1

    docs_df = corpus(spark, **dict.fromkeys(weights, 400)).repartition(5)
    schedule_df = schedule_sources(docs_df, table(spark, weights), n_docs, block_docs=4)
    columns = ("position", "source", "block", "release", "deadline", "in_mixture")
    assert collect_sorted(schedule_df.filter(f"slot < {n_slots}"), *columns) == expected
    assert collect_sorted(schedule_df, "doc_id") == collect_sorted(docs_df, "doc_id")


def test_mixture_upsamples_small_source_and_downsamples_large_source(spark):
    docs_df = corpus(spark, large=200, small=10, unwanted=5)
    weights = {"large": 2, "small": 1}

    def collect_mixture(df, seed=0):
        return mix_sources(
            df, table(spark, weights), n_docs=90, epochs=3, seed=seed
        ).collect()

    mixture = collect_mixture(docs_df)
    assert len(mixture) == 90 and max_lag([row.source for row in mixture], weights) < 1
    assert Counter(Counter(row.doc_id for row in mixture).values()) == {1: 60, 3: 10}
    assert (
        collect_mixture(docs_df.repartition(7))
        == mixture
        != collect_mixture(docs_df, seed=1)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = frame(spark, DOCS_SCHEMA, [(1, None), (1, None), (None, "a"), (2, "off")])
    docs_df = docs_df.withColumns({"key": lit("kept"), "slot": lit("old")})
    schedule_df = schedule_sources(
        docs_df, table(spark, {None: 1, "a": 1, "absent": 1, "off": 0})
    )
    assert collect_sorted(schedule_df, "slot", "doc_id", "source", "key") == [
        (0, 1, None, "kept"),
        (1, None, "a", "kept"),
        (3, 1, None, "kept"),
    ]
    empty_df = docs_df.limit(0)
    assert mix_sources(empty_df, compute_temperature_weights(empty_df)).isEmpty()


def test_temperature_weights_downweight_dominant_source(spark):
    docs_df = corpus(spark, a=64, b=4)
    assert collect_sorted(compute_temperature_weights(docs_df)) == [("a", 54), ("b", 4)]
    assert collect_sorted(compute_temperature_weights(docs_df, epochs=4)) == [
        ("a", 54),
        ("b", 14),
    ]


def test_many_low_weight_sources_are_not_oversampled(spark):
    weights = {"large": 1e9} | dict.fromkeys(map(str, range(20_000)), 100)
    docs_df = corpus(spark, **dict.fromkeys(weights, 1) | {"large": 20_000})
    mixture = mix_sources(docs_df, table(spark, weights), n_docs=10_020).collect()
    assert Counter(row.source == "large" for row in mixture) == {
        False: 20,
        True: 10_000,
    }


def test_plan_shuffles_text_twice(spark, capsys):
    docs_df = spark.range(50).selectExpr(
        "id AS doc_id", "id % 3 AS source", "string(id) AS text"
    )
    mix_sources(docs_df, compute_temperature_weights(docs_df)).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert (
        len([columns for columns in exchanges if re.search("input#|first#", columns)])
        == 2
    )


@pytest.mark.parametrize("weights", [[-1], [float("nan")], [float("inf")], [1, 1]])
def test_rejects_invalid_weights(spark, weights):
    weights_df = frame(
        spark, "source string, weight double", [("a", weight) for weight in weights]
    )
    with pytest.raises(ValueError, match="'a' needs one weight"):
        schedule_sources(corpus(spark, a=1), weights_df)
