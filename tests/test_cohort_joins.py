"""Tests for joins to cohorts too large to broadcast and range joins to stays of any length."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from staygrid.centre.adapter import CentreAdapter
from staygrid.network.adapter import NetworkAdapter
from staygrid.operators import bloom, joins
from staygrid.operators.bloom import BloomFilter
from staygrid.operators.joins import (
    join_events_to_stays,
    explode_period_buckets,
    restrict_to_cohort,
)
from staygrid.sources.tables import ParquetSources
from tests.support import assert_same_rows, frame, collect_sorted
from tests.ward import time_at

PERIODS_SCHEMA = (
    "stay_id long, subject_id long, icu_intime timestamp_ntz, icu_outtime timestamp_ntz"
)


def shuffled_rows(plan) -> int:
    """Return the total shuffle records written by the exchanges in an executed plan."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    n_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    children = plan.children()
    return n_written + sum(
        shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_bloom_filter_has_bounded_size_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1024)
    bloom_filter = BloomFilter.of(
        spark.range(-25_000, 25_000).union(spark.sql("SELECT NULL")), "id"
    )
    assert bloom_filter.blocks.count() == 1024
    probe_df = spark.range(-25_000, 225_000).selectExpr("int(nullif(id, 0)) AS key")
    filtered_df = bloom_filter.keep(probe_df, "key")
    assert filtered_df.filter("key < 25000 OR key IS NULL").count() == 50_000
    assert (
        filtered_df.count()
        == bloom_filter.mark(probe_df, "passes", "key").filter("passes").count()
        < 53_000
    )
    assert BloomFilter.of(spark.range(0), "id").keep(probe_df, "key").isEmpty()


def test_bloom_filter_with_known_key_count_is_small_and_selective(spark):
    bloom_filter = BloomFilter.of(spark.range(32_000), "id", n_keys=32_000)
    assert bloom_filter.blocks.count() == 1001
    assert bloom_filter.keep(spark.range(32_000), "id").count() == 32_000
    assert bloom_filter.keep(spark.range(32_000, 232_000), "id").count() < 200


@pytest.mark.parametrize("most_keys, sizes", [(10**6, [100]), (1000, [])])
def test_bloom_filter_is_sized_by_cohort_and_skipped_above_key_limit(
    spark, no_broadcasts, monkeypatch, most_keys, sizes
):
    block_counts, original_keep = [], BloomFilter.keep

    def spy_keep(bloom_filter, *args):
        block_counts.append(bloom_filter.n_blocks)
        return original_keep(bloom_filter, *args)

    monkeypatch.setattr(BloomFilter, "keep", spy_keep)
    monkeypatch.setattr(joins, "MAX_FILTERED_KEYS", most_keys)
    events_df, cohort_df = (
        spark.range(0, 64_000, step).toDF("stay_id") for step in (1, 20)
    )
    assert collect_sorted(restrict_to_cohort(events_df, cohort_df)) == collect_sorted(
        cohort_df
    )
    assert block_counts == pytest.approx(sizes, rel=0.15)


@pytest.mark.parametrize("adapter", [CentreAdapter, NetworkAdapter])
def test_non_cohort_events_are_filtered_before_first_shuffle(
    spark, messy_dir, no_broadcasts, monkeypatch, record_property, adapter
):
    def bin_sampled_cohort():
        source = adapter(ParquetSources(spark, messy_dir))
        source.planned["stays"] = source.stays().filter(
            "pmod(xxhash64(stay_id, max_bin), 20) = 1"
        )
        bins_df = source.bins()
        return bins_df.toArrow(), shuffled_rows(
            bins_df._jdf.queryExecution().executedPlan()
        )

    filtered, n_shuffled_filtered = bin_sampled_cohort()
    monkeypatch.setattr(BloomFilter, "keep", lambda _, df, *keys: df)
    unfiltered, n_shuffled_unfiltered = bin_sampled_cohort()
    record_property("shuffled_rows", (n_shuffled_filtered, n_shuffled_unfiltered))
    assert filtered.num_rows > 0 and n_shuffled_filtered < n_shuffled_unfiltered / 10
    assert_same_rows(filtered, unfiltered)


@pytest.fixture(scope="module")
def stays():
    rng = random.Random(8)
    hours = [0, 1, 63, 64, 255, 256, 1000, 8760, 8760, 700_000, -5]
    starts = [
        time_at(days=-20_000 * (n % 4 == 1), minutes=rng.randrange(10**5))
        for n in hours
    ]
    periods = [
        (start, start + timedelta(hours=length)) for start, length in zip(starts, hours)
    ]
    return [
        (i, i % 2, *period) for i, period in enumerate([*periods, (time_at(), None)])
    ]


@pytest.mark.parametrize("spare_bytes", [0, -1], ids=["broadcast", "shuffled"])
def test_range_join_matches_brute_force_for_any_stay_length(
    spark, stays, no_broadcasts, monkeypatch, capsys, spare_bytes
):
    periods_df = frame(spark, PERIODS_SCHEMA, stays)
    bucket_counts_df = explode_period_buckets(periods_df).groupBy("stay_id").count()
    n_rows, max_buckets = bucket_counts_df.agg(F.sum("count"), F.max("count")).first()
    assert max_buckets <= 5
    monkeypatch.setattr(joins, "BROADCAST_FILE_BYTES", 6 * 8 * n_rows + spare_bytes)

    boundaries = [time for stay in stays for time in stay[2:] if time]
    times = [
        time + timedelta(microseconds=offset)
        for time in boundaries
        for offset in (-1, 0, 0, 1)
    ]
    times += [time_at(hours=7 * step) for step in range(1500)] + [None]
    events = [(subject_id, time) for time in times for subject_id in (0, 1, None)]
    events_df = frame(spark, "subject_id long, charttime timestamp_ntz", events)
    joined_df = join_events_to_stays(events_df, periods_df, "subject_id")
    assert collect_sorted(joined_df, "stay_id", "charttime") == sorted(
        (stay_id, time)
        for event_subject_id, time in events
        for stay_id, subject_id, start, end in stays
        if event_subject_id == subject_id and time and end and start <= time <= end
    )
    joined_df.explain()
    assert ("_salt" in capsys.readouterr().out) == (spare_bytes < 0)


def test_specimen_bloom_filter_is_sized_by_cohort_specimen_count(
    spark, no_broadcasts, monkeypatch
):
    block_counts, original_keep = {}, BloomFilter.keep

    def spy_keep(bloom_filter, df, key):
        block_counts[key] = bloom_filter.n_blocks
        return original_keep(bloom_filter, df, key)

    monkeypatch.setattr(BloomFilter, "keep", spy_keep)
    labs_df = spark.range(64_000).selectExpr("id AS hadm_id", "id DIV 2 AS specimen_id")
    cohort_df = spark.range(0, 64_000, 20).toDF("hadm_id")
    filtered_df = joins.prefilter_groups(labs_df, cohort_df, "hadm_id", "specimen_id")
    assert (
        filtered_df.filter("specimen_id % 10 = 0").count() == 6400
        and filtered_df.count() < 7000
    )
    assert block_counts["specimen_id"] == pytest.approx(
        3200 / bloom.KEYS_PER_BLOCK, rel=0.2
    )
