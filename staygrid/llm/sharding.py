"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A key is assigned to the first node clockwise from
its hash whose shard has spare capacity. This bounds each shard's load, and most keys keep their
assignment when a shard is added.

Assignment is sequential, so it runs on a fixed number of arcs (hash ranges) rather than individual
keys. Spark aggregates the load per arc, the driver assigns arcs to shards, and a broadcast join
applies the mapping. If an arc fits in no shard, its few hot keys are assigned separately.
"""

import hashlib
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from staygrid.functions.constants import create_lookup_table, isin_literals
from staygrid.llm.columns import restore_columns, stash_columns
from staygrid.operators.ranking import add_shuffled_rank

ARC_BITS = 16
N_ARCS = 1 << ARC_BITS
VIRTUAL_NODES = 256
CAPACITY_SLACK = 0.001

# With more shards than this, there are too few arcs per shard to balance the load.
MAX_SHARDS = N_ARCS // 16

# An arc or key that fits in no shard is split if its load exceeds this fraction of the capacity.
_SPLIT_SHARE = 1 / 64

_PLACEMENT_SCHEMA = pa.schema({"arc": pa.int64(), "shard": pa.int32()})


class HashRing:
    """A consistent hash ring with virtual nodes that tracks the load of each shard."""

    def __init__(
        self, n_shards: int, capacity: int, virtual_nodes: int = VIRTUAL_NODES
    ):
        nodes = sorted(
            (
                int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8]),
                shard,
            )
            for shard in range(n_shards)
            for node in range(virtual_nodes)
        )
        self._points, self._shards = zip(*nodes)
        self.capacity = capacity
        self.loads = [0] * n_shards
        self.misfits: list[int] = []

    def place(self, arc_loads: Mapping[int, int]) -> dict[int, int]:
        """Assign arcs to shards by descending load, so small arcs fill the remaining capacity.

        An arc that fits in no shard goes to the least-loaded one and is recorded in `misfits`.
        """
        assignments = {}
        for arc, load in sorted(
            arc_loads.items(), key=lambda item: (-item[1], item[0])
        ):
            min_load = min(self.loads)
            if min_load + load > self.capacity:
                self.misfits.append(arc)
            assignments[arc] = self._first_holding_at_most(
                max(self.capacity - load, min_load), arc
            )
            self.loads[assignments[arc]] += load
        return assignments

    def _first_holding_at_most(self, max_load: int, arc: int) -> int:
        index = bisect_left(self._points, (arc % N_ARCS) << (64 - ARC_BITS)) % len(
            self._points
        )
        while self.loads[self._shards[index]] > max_load:
            index = (index + 1) % len(self._points)
        return self._shards[index]


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    id_col: str = "doc_id",
    slack: float = CAPACITY_SLACK,
) -> DataFrame:
    """Add `shard` and `slot`, a zero-based row number within the shard, ordered by hashed id.

    Shard capacity is the mean total `size` per shard, times 1 + `slack`. A shard exceeds it only
    when an arc or key fits in no shard, and then exceeds the mean by at most 1/64 of the capacity
    or the load of one arc (1/65,536 of the ring). Rows with the same key are co-located unless no
    shard can fit them all, in which case they are distributed across the ring by id.

    Null keys and ids are treated as ordinary values, null or negative sizes count as 0, and
    duplicate rows each get their own slot. Existing `shard` and `slot` columns are replaced. `df`
    is scanned several times. A single row larger than the capacity goes to the least-loaded shard,
    like any other overflow. Empty input produces an empty result.
    """
    if not 1 <= n_shards <= MAX_SHARDS or slack < 0:
        raise ValueError(
            f"There must be 1 to {MAX_SHARDS} shards, and no negative slack"
        )
    keyed = stash_columns(
        df,
        key_arc=_hash_to_arc(key),
        key_hash=xxhash64(key),
        id_arc=_hash_to_arc(col(id_col)),
        id_hash=xxhash64(id_col),
        size=greatest(size.cast("long"), lit(0)),
    )
    # The unit of assignment is either an arc or a hot key isolated from an overflowing arc.
    scanned_arcs = set()
    hot_key_units = {}
    split_units = []
    while True:
        with_arcs = _assign_arcs(keyed, hot_key_units, split_units)
        arcs, sums = (
            with_arcs.groupBy("arc").agg(F.sum("size")).toArrow().to_pydict().values()
        )
        loads = dict(zip(arcs, sums))
        ring = HashRing(n_shards, math.ceil(sum(sums) / n_shards * (1 + slack)))
        shard_by_arc = ring.place(loads)
        split_threshold = ring.capacity * _SPLIT_SHARE
        oversized = [
            unit
            for unit in ring.misfits
            if unit // N_ARCS != 1 and loads[unit] > split_threshold
        ]
        if not oversized:
            break
        if arcs_to_scan := [
            unit for unit in oversized if unit < N_ARCS and unit not in scanned_arcs
        ]:
            scanned_arcs.update(arcs_to_scan)
            for arc, key_hash, load in _find_hot_keys(
                keyed, arcs_to_scan, split_threshold
            ):
                hot_key_units[key_hash] = arc + (2 + len(hot_key_units)) * N_ARCS
                if load > ring.capacity:
                    split_units.append(hot_key_units[key_hash])
        else:
            split_units += oversized

    assignments = pa.table(
        [list(shard_by_arc), list(shard_by_arc.values())], schema=_PLACEMENT_SCHEMA
    )
    sharded = with_arcs.join(
        broadcast(df.sparkSession.createDataFrame(assignments)), "arc"
    )
    ranked = add_shuffled_rank(
        sharded.select("input", "id_hash", "shard"), ["shard"], "id_hash", seed=0
    )
    return restore_columns(ranked, shard=col("shard"), slot=col("position"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard.

    Multiple tasks may write the same shard. Reading a shard's files in name order returns its rows
    in slot order. The folder must not already exist.
    """
    sharded.orderBy("shard", "slot").write.parquet(folder, partitionBy="shard")


def _assign_arcs(
    keyed: DataFrame, hot_key_units: Mapping[int, int], split_units: Sequence[int]
) -> DataFrame:
    """Add an `arc` column, redistributing split keys by id and split arcs by key.

    Redistributed rows use arc numbers offset by N_ARCS. Each hot key is offset by its own higher
    multiple of N_ARCS.
    """
    units = create_lookup_table(
        keyed.sparkSession, hot_key_units.items(), key_hash="long", unit="long"
    )
    rehashed_arc = when(col("unit") < N_ARCS, _hash_to_arc(col("key_hash"))).otherwise(
        col("id_arc")
    )
    return (
        keyed.join(broadcast(units), "key_hash", "left")
        .withColumn("unit", coalesce("unit", "key_arc"))
        .withColumn(
            "arc",
            when(isin_literals("unit", split_units), rehashed_arc + N_ARCS).otherwise(
                col("unit")
            ),
        )
    )


def _find_hot_keys(
    keyed: DataFrame, arcs: Sequence[int], threshold: float
) -> list[tuple[int, int, int]]:
    """Return (arc, key hash, load) for each key in `arcs` whose load exceeds `threshold`."""
    by_key = keyed.filter(isin_literals("key_arc", arcs)).groupBy("key_arc", "key_hash")
    return sorted(
        by_key.agg(F.sum("size").alias("load"))
        .filter(col("load") > threshold)
        .collect()
    )


def _hash_to_arc(key: Column) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - ARC_BITS).cast("int")
