"""Joins between event rows and the stays they belong to.

The stays are broadcast when they are known to be small. Otherwise, a Bloom filter drops the events
of other stays before the shuffle. The remaining events may be skewed toward one stay or patient,
so they are aggregated first and hot join keys are salted. Binned rows need no salting, since the
length-of-stay limit bounds the row count per stay.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    spark_partition_id,
    xxhash64,
)

from staygrid.functions.constants import constant
from staygrid.functions.numbers import as_flag
from staygrid.functions.times import epoch_day, epoch_hour_sql
from staygrid.operators.bloom import BloomFilter
from staygrid.operators.ranking import compute_running_min
from staygrid.operators.sets import union_by_name
from staygrid.operators.skew import salted_join
from staygrid.storage.sizes import estimate_input_bytes

BROADCAST_FILE_BYTES = 32 * 1024 * 1024

# Above this key count, even the largest Bloom filter has a false positive rate of about 50%.
MAX_FILTERED_KEYS = 80_000_000

# The smallest time bucket spans 2 ** MIN_BUCKET_LEVEL hours.
MIN_BUCKET_LEVEL = 6

_FILTERING_JOINS = ("inner", "left_semi")
_STAY_PERIOD_COLUMNS = ("stay_id", "icu_intime", "icu_outtime")
_IN_PERIOD_CONDITION = "charttime >= icu_intime AND charttime <= icu_outtime"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast, assuming it does not fan out its input."""
    return estimate_input_bytes(df) <= BROADCAST_FILE_BYTES


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
    is_small: bool | None = None,
) -> DataFrame:
    """Join `df`, which may be skewed on the first key, to a lookup table with few rows per key.

    `source` is the table that `df` derives from; only that key column is read to detect hot keys.
    `is_small` overrides `fits_broadcast` when the caller knows the lookup table's size.
    """
    if fits_broadcast(table) if is_small is None else is_small:
        return df.join(broadcast(table), list(keys), how)
    if how in _FILTERING_JOINS:
        df = _apply_bloom_filter(df, table, *keys)
    return _join_salted(df, table, keys, how, source)


def _apply_bloom_filter(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Apply a Bloom filter sized for `keys_df`, or return `df` as is if there are too many keys."""
    n_keys = keys_df.agg(approx_count_distinct(xxhash64(*keys))).first()[0]
    if n_keys > MAX_FILTERED_KEYS:
        return df
    return BloomFilter.of(keys_df, *keys, n_keys=n_keys).keep(df, *keys)


def _join_salted(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    source: DataFrame | None,
) -> DataFrame:
    # Derive the salt from the row and its input partition. This spreads even exact duplicates, and
    # keeps the partitioning deterministic across task retries.
    row_hash = xxhash64(spark_partition_id(), *df.columns)
    return salted_join(df, table, keys[0], row_hash, how, counted=source, also=keys[1:])


def join_stays(
    df: DataFrame, stays: DataFrame, how: str = "inner", source: DataFrame | None = None
) -> DataFrame:
    """Join `df`, which may be skewed on stay_id, to `stays`, which has one row per stay_id."""
    return join_lookup(df, stays, ["stay_id"], how, source)


def join_binned(binned: DataFrame, stays: DataFrame, how: str = "inner") -> DataFrame:
    """Join `binned`, whose row count per stay is bounded, to `stays` on its unique stay_id."""
    return binned.join(
        broadcast(stays) if fits_broadcast(stays) else stays, "stay_id", how
    )


def screen(df: DataFrame, stays: DataFrame, key: str = "stay_id") -> DataFrame:
    """Prefilter `df` without a shuffle, dropping all or nearly all rows with no match in `stays`.

    An exact join must follow. Above MAX_FILTERED_KEYS, no rows are dropped.
    """
    if fits_broadcast(stays):
        return df.join(broadcast(stays.select(key)), key, "left_semi")
    return _apply_bloom_filter(df, stays, key)


def prefilter_groups(
    df: DataFrame, stays: DataFrame, key: str, group_col: str
) -> DataFrame:
    """Prefilter like `screen`, but keep a whole `group_col` group if any of its rows passes.

    This needs an extra pass over the two columns, so it is skipped for small tables.
    """
    if fits_broadcast(df) or (prefiltered := screen(df, stays, key)) is df:
        return df
    return _apply_bloom_filter(df, prefiltered, group_col)


def restrict_to_cohort(
    events: DataFrame,
    stays: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Filter events to `stays` and apply `aggregate`, which must process each stay independently.

    Events are prefiltered first. Bloom filter false positives are removed after aggregation.
    """
    aggregated = aggregate(screen(events, stays))
    if fits_broadcast(stays):
        return aggregated
    return _join_salted(
        aggregated, stays.select("stay_id"), ["stay_id"], "left_semi", events
    )


def explode_period_buckets(periods: DataFrame) -> DataFrame:
    """Return one row for each `_bucket` of 2 ** `_level` hours that a stay overlaps.

    The level scales with the length of stay, so a stay of any duration yields at most five rows.
    """
    start = epoch_hour_sql("icu_intime")
    end = epoch_hour_sql("icu_outtime")
    level = f"greatest(length(bin({end} - {start})) - 2, {MIN_BUCKET_LEVEL})"
    return (
        periods.filter("icu_intime <= icu_outtime")
        .withColumn("_level", expr(level))
        .withColumn(
            "_bucket", expr(f"explode(sequence({start} >> _level, {end} >> _level))")
        )
    )


def join_events_to_stays(
    events: DataFrame,
    stays: DataFrame,
    *keys: str,
    carry: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Range join events to stays on `keys`, where charttime is within the stay, bounds inclusive.

    Adds the stay's id, its period and the id columns in `carry`. Each event probes its time bucket
    at every level in use, so it is compared with nearby stays only, not all of the patient's stays.
    """
    periods = stays.select(*dict.fromkeys([*_STAY_PERIOD_COLUMNS, *keys, *carry]))
    if keys == ("stay_id",):
        return join_stays(events, periods, source=source).filter(_IN_PERIOD_CONDITION)
    buckets = explode_period_buckets(periods)
    level_counts = dict(buckets.groupBy("_level").count().collect())
    is_small = (
        8 * len(buckets.columns) * sum(level_counts.values()) <= BROADCAST_FILE_BYTES
    )
    exploded = events.withColumn(
        "_level", explode(constant(sorted(level_counts), "array<int>"))
    )
    probes = exploded.withColumn(
        "_bucket", expr(f"{epoch_hour_sql('charttime')} >> _level")
    )
    joined = join_lookup(
        probes, buckets, [*keys, "_level", "_bucket"], "inner", source, is_small
    )
    return joined.drop("_level", "_bucket").filter(_IN_PERIOD_CONDITION)


def aggregate_stay_events(
    events: DataFrame,
    stays: DataFrame,
    aggregate: Callable[[DataFrame, list[str]], DataFrame],
    source: DataFrame,
) -> DataFrame:
    """Aggregate events from a `source` table per stay and chart time with `aggregate(df, keys)`.

    Events outside their stay are dropped. If the stays can be broadcast, the join runs first.
    Otherwise only the Bloom filter runs first, and the join is applied to the aggregated rows.
    """
    if fits_broadcast(stays):
        joined = join_events_to_stays(events, stays, "stay_id")
        return aggregate(joined, ["stay_id", "icu_intime", "charttime"])
    aggregated = aggregate(screen(events, stays), ["stay_id", "charttime"])
    joined = _join_salted(
        aggregated, stays.select(*_STAY_PERIOD_COLUMNS), ["stay_id"], "inner", source
    )
    return joined.filter(_IN_PERIOD_CONDITION)


def clip_intervals_to_stay(intervals: DataFrame, stays: DataFrame) -> DataFrame:
    """Keep intervals that overlap their stay, adding `clipped_start` and `clipped_end`.

    Intervals that only touch the stay's boundary, or that have a null endpoint, are dropped.
    """
    return (
        join_stays(intervals, stays.select("stay_id", "icu_intime", "icu_outtime"))
        .filter("starttime < icu_outtime AND endtime > icu_intime")
        .withColumn("clipped_start", greatest("starttime", "icu_intime"))
        .withColumn("clipped_end", least("endtime", "icu_outtime"))
    )


def join_asof_forward(
    probes: DataFrame,
    candidates: DataFrame,
    key: str,
    moment: Sequence[str],
    inclusive: bool = False,
) -> DataFrame:
    """Forward as-of join: add to each probe the minimum values over its key's later candidates.

    Both inputs have `key` and the `moment` columns: a timestamp, then any tie-breakers. The other
    columns of `candidates` are the values. A running minimum over distinct moments, latest first
    and partitioned by key and day, avoids a pairwise join. `inclusive` also matches equal moments.
    """
    join_keys = [key, *moment]
    value_cols = [name for name in candidates.columns if name not in join_keys]
    timeline = (
        union_by_name([probes.select(join_keys), candidates])
        .filter(isnotnull(moment[0]))
        .groupBy(join_keys)
        .agg(*(F.min(name).alias(name) for name in value_cols))
    )
    day_block = -epoch_day(moment[0])
    latest_first = [desc(name) for name in moment]
    running_min = compute_running_min(
        timeline, [key], day_block, latest_first, value_cols, inclusive
    )
    return probes.join(running_min, join_keys, "left")


def flag_exists(
    stays: DataFrame, events: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Add one 0/1 column per condition, indicating whether any event of the stay satisfies it."""
    matches = events.groupBy("stay_id").agg(
        *(F.max(cond).alias(name) for name, cond in conditions.items())
    )
    flagged = stays.join(matches, "stay_id", "left")
    return flagged.withColumns({name: as_flag(col(name)) for name in conditions})


def filter_stays_without_events(stays: DataFrame, events: DataFrame) -> DataFrame:
    """Return the stays that have no events."""
    return stays.join(events.select("stay_id").distinct(), "stay_id", "left_anti")
