"""Test operators against brute-force results. Inputs are not file-backed, so joins are salted."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import count, spark_partition_id

from staygrid.operators import skew
from staygrid.operators.cleaning import fit_stats, zscore
from staygrid.operators.grid import stack_bins
from staygrid.operators.intervals import add_flag_matrices, rasterize_intervals
from staygrid.operators.joins import join_events_to_stays, join_stays, join_asof_forward
from staygrid.operators.quantiles import describe
from staygrid.operators.sampling import balanced_resample, split_stays
from tests.support import frame, collect_sorted
from tests.ward import time_at


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.mark.parametrize("key", ["stay_id", "subject_id"])
def test_joins_events_to_stays_without_broadcast(spark, chance, no_broadcasts, key):
    starts = [time_at(hours=chance.randrange(300)) for _ in range(12)]
    stays = [
        (n, n % 3, start, start + timedelta(hours=50)) for n, start in enumerate(starts)
    ]
    event_keys = [0, 0, 1, 2, None]
    events = [
        (chance.choice(event_keys), time_at(hours=chance.randrange(400)))
        for _ in range(500)
    ]
    stays_schema = "stay_id long, subject_id long, icu_intime timestamp_ntz, icu_outtime timestamp_ntz"
    events_df = frame(spark, f"{key} long, charttime timestamp_ntz", events)
    joined_df = join_events_to_stays(events_df, frame(spark, stays_schema, stays), key)
    assert collect_sorted(joined_df, "stay_id", "charttime") == sorted(
        (stay_id, time)
        for event_key, time in events
        for stay_id, subject_id, start, end in stays
        if event_key == (stay_id if key == "stay_id" else subject_id)
        and start <= time <= end
    )


@pytest.mark.parametrize(
    "note", ["id", "id DIV 400000"], ids=["distinct rows", "exact copies"]
)
def test_skewed_stay_is_spread_across_partitions(
    spark, fixed_partitions, monkeypatch, note
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 25_000)
    events_df = spark.range(400_000, numPartitions=64).selectExpr(
        "1L AS stay_id", f"{note} AS note"
    )
    joined_df = join_stays(events_df, frame(spark, "stay_id long", [(1,), (2,)]))
    partition_sizes = (
        joined_df.groupBy(spark_partition_id()).agg(count("note")).collect()
    )
    assert sum(size for _, size in partition_sizes) == 400_000
    assert max(size for _, size in partition_sizes) < 400_000 / 2


def test_salted_join_detects_hot_key_from_estimate(
    spark, no_broadcasts, fixed_partitions
):
    skewed_df = spark.range(60_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(60_000).toDF("key")
    joined_df = skew.salted_join(skewed_df, lookup_df, "key", "id", estimate=True)
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 20_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    skewed_df = frame(
        spark, "id long, key long", list(enumerate([1, 1, None, 7] * 20 + [2, 3]))
    )
    lookup_df = frame(
        spark, "key long, note string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert collect_sorted(
        skew.salted_join(skewed_df, lookup_df, "key", "id", how)
    ) == collect_sorted(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("inclusive", [False, True])
def test_forward_asof_join_matches_brute_force(spark, chance, inclusive):
    def random_key_and_time():
        times = [None, *(time_at(hours=7 * step) for step in range(30))]
        return chance.choice([0, 0, 0, 1]), chance.choice(times)

    left_rows = [(*random_key_and_time(), row_id) for row_id in range(100)]
    right_rows = [(*random_key_and_time(), chance.randrange(1000)) for _ in range(60)]

    def find_expected_value(key, time):
        candidates = [
            (t, value) for k, t, value in right_rows if k == key and t and time
        ]
        return min(
            (v for t, v in candidates if t > time or (inclusive and t == time)),
            default=None,
        )

    joined_df = join_asof_forward(
        frame(spark, "k int, t timestamp_ntz, number int", left_rows),
        frame(spark, "k int, t timestamp_ntz, v int", right_rows),
        key="k",
        moment=["t"],
        inclusive=inclusive,
    )
    assert collect_sorted(joined_df, "number", "v") == [
        (row_id, find_expected_value(k, t)) for k, t, row_id in left_rows
    ]


def test_interval_flags_are_correct_across_bitmask_word_boundaries(spark):
    stays = [(1, 0), (2, 63), (3, 64), (4, 240), (5, 130)]
    intervals = [
        (2, "a", 63, 63),
        (3, "a", 63, 64),
        (4, "a", 10, 200),
        (4, "a", 128, 300),
    ]
    intervals += [(4, "b", 9, 7), (4, "b", -5, 0), (4, "b", None, 3), (1, "b", -9, -1)]
    intervals += [(4, "other", 0, 9), (6, "a", 0, 1)]
    intervals_df = frame(
        spark, "stay_id long, treatment string, start_bin int, end_bin int", intervals
    )
    stays_df = frame(spark, "stay_id long, max_bin int", stays)

    def compute_flags(stay_id, treatment, max_bin):
        bounds = [
            row[2:]
            for row in intervals
            if row[:2] == (stay_id, treatment) and None not in row
        ]
        return [
            int(any(start <= b <= end for start, end in bounds))
            for b in range(max_bin + 1)
        ]

    expected = [
        (stay_id, [compute_flags(stay_id, treatment, max_bin) for treatment in "ab"])
        for stay_id, max_bin in stays
    ]
    assert (
        collect_sorted(
            add_flag_matrices(intervals_df, stays_df, "ab"), "stay_id", "flags"
        )
        == expected
    )
    assert collect_sorted(rasterize_intervals(intervals_df, stays_df, "ab")) == [
        (stay_id, b, *flags)
        for stay_id, matrix in expected
        for b, flags in enumerate(zip(*matrix))
    ]


def test_stack_bins_deduplicates_and_zero_fills(spark):
    rows = [(1, 2, 5.0, None), (1, 0, 2.0, 3), (1, 0, 1.0, 4), (1, 7, 9.0, 9)]
    hourly_df = frame(spark, "stay_id long, bin int, a double, b int", rows)
    stays_df = frame(spark, "stay_id long, max_bin int", [(1, 2), (2, 0)])
    stacked_df = stack_bins(hourly_df, stays_df, ["a", "b"], "matrix")
    assert collect_sorted(stacked_df, "stay_id", "matrix") == [
        (1, [[1, 0, 5], [4, 0, 0]]),
        (2, [[0], [0]]),
    ]


def test_quantiles_are_exact_with_low_accuracy_sketch(spark):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.lognormal(size=5002),
        "tied": np.append(rng.integers(3, size=3000), rng.normal(size=1000)),
        "few": np.array([1.0, 2.0, 4.0, 8.0, 16.0, 32.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, np.nan]
    ]
    values = frame(
        spark, "name string, value double", [*rows, ("empty", None)]
    ).repartition(7)
    summary_df = describe(
        values, ["name"], {"a": 0.25, "b": 0.5, "c": 0.99}, accuracy=50
    )
    actual = {row.name: [row.n, row.a, row.b, row.c] for row in summary_df.collect()}
    assert actual.pop("empty") == [0, None, None, None]
    for name, values in groups.items():
        expected = [len(values), *np.quantile(values, [0.25, 0.5, 0.99])]
        assert actual[name] == pytest.approx(expected, rel=1e-12)


def test_zscore_is_zero_for_constant_and_single_values(spark):
    rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 3.0),
        ("constant", 0.1),
        ("constant", 0.1),
        ("lone", 5.0),
    ]
    binned_df = frame(spark, "variable string, mean double", rows)
    scores_df = zscore(binned_df, fit_stats(binned_df, {}, ["a", "constant", "lone"]))
    assert [score for _, score in collect_sorted(scores_df)] == [-1, 0, 1, 0, 0, 0]


@pytest.mark.parametrize("n_stays, sizes", [(11, [7, 1, 3]), (90, [62, 9, 19])])
def test_splits_have_exact_sizes(spark, n_stays, sizes):
    split_df = split_stays(spark.range(n_stays).toDF("stay_id"))
    counts = Counter(row.split for row in split_df.collect())
    assert [counts[name] for name in ("train", "dev", "test")] == sizes


def test_resampling_balances_classes_regardless_of_partitioning(spark):
    rows = [("both", n, int(n < 100)) for n in range(2000)] + [
        ("one", n, 0) for n in range(30)
    ]
    labels_df = frame(spark, "task string, stay_id long, label int", rows)
    resampled = collect_sorted(balanced_resample(labels_df, ["task"]))
    assert resampled == collect_sorted(
        balanced_resample(labels_df.repartition(5), ["task"])
    )
    totals = Counter()
    for task, _, label, draws in resampled:
        totals[task, label] += draws
    assert totals["both", 0] + totals["both", 1] == 2000 and totals["one", 0] == 30
    assert abs(totals["both", 1] - 1000) < 2.5 * 2000**0.5
    minority_draws = [draws for _, _, label, draws in resampled if label == 1]
    assert np.var(minority_draws) == pytest.approx(np.mean(minority_draws), rel=0.5)
