"""Salted join for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from staygrid.functions.constants import create_lookup_table
from staygrid.storage.scratch import save_step

ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 4096

# Rows sampled per salt when estimating key counts, giving about 10% error for the smallest hot key.
MIN_ROWS_FOR_ESTIMATE = 100


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
    counted: DataFrame | None = None,
    also: Sequence[str] = (),
    estimate: bool = False,
) -> DataFrame:
    """Join `df` to `table` on `key`, salting hot keys to distribute their rows across tasks.

    A hot key, including null, gets one salt per ROWS_PER_SALT rows, and only its rows in `table`
    are replicated. `salt_by` determines a row's salt, so it should vary within a key. Only the
    MAX_HOT_KEYS most frequent keys are salted, as no other holds a significant share of the rows.
    `how` must not preserve unmatched rows of `table`. `also` lists additional join keys.

    Keys are counted up front in `df` or, if that is expensive to recompute, in its upstream table
    `counted`. When most keys are rare, this count shuffles as many rows as the join; `estimate`
    avoids that by sampling. Either way, the counts affect only the number of salts.
    """
    key_hash = xxhash64(key)
    counted = df if counted is None else counted
    rows_per_salt = ROWS_PER_SALT
    if estimate and MIN_ROWS_FOR_ESTIMATE < rows_per_salt:
        counted = counted.sample(MIN_ROWS_FOR_ESTIMATE / rows_per_salt, 0)
        rows_per_salt = MIN_ROWS_FOR_ESTIMATE
    hot_keys = (
        counted.groupBy(key_hash.alias("key"))
        .agg(ceil(count("*") / rows_per_salt).alias("salts"))
        .filter("salts > 1")
        .orderBy(desc("salts"), "key")
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return df.join(table, [key, *also], how)

    hot_keys_df = broadcast(
        create_lookup_table(df.sparkSession, hot_keys, _hot="long", _salts="long")
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys_df, key_hash == col("_hot"), "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_salts")

    replicated_df = save_step(add_salt(table, explode(sequence(lit(0), n_salts - 1))))
    salted_df = add_salt(df, pmod(xxhash64(salt_by), n_salts))
    return salted_df.join(replicated_df, [key, *also, "_salt"], how).drop("_salt")
