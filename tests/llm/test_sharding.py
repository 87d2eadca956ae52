import hashlib
import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from staygrid.llm.sharding import (
    ARC_BITS,
    CAPACITY_SLACK,
    VIRTUAL_NODES,
    HashRing,
    assign_shards,
    write_shards,
)
from tests.support import frame, collect_sorted

ROWS_SCHEMA = "doc_id long, key string, size long"


def shard_rows(df, n_shards):
    return assign_shards(df, n_shards, col("key"), col("size"))


def test_only_full_shards_overflow_and_adding_a_shard_moves_bounded_load():
    rng = random.Random(9)
    arc_loads = {arc: rng.randint(1, 100) for arc in rng.sample(range(1 << 16), 20_000)}

    def build_ring(n_shards, slack):
        ring = HashRing(
            n_shards, math.ceil(sum(arc_loads.values()) / n_shards * (1 + slack))
        )
        return ring, ring.place(arc_loads)

    ring, bounded_shards = build_ring(16, 0.01)
    unbounded_ring, unbounded_shards = build_ring(16, 99)
    _, resized_shards = build_ring(17, 0.01)
    assert max(ring.loads) <= ring.capacity < max(unbounded_ring.loads)
    overflow_arcs = [
        arc for arc in arc_loads if bounded_shards[arc] != unbounded_shards[arc]
    ]
    assert all(
        ring.loads[unbounded_shards[arc]] + arc_loads[arc] > ring.capacity
        for arc in overflow_arcs
    )
    moved_load = sum(
        load
        for arc, load in arc_loads.items()
        if resized_shards[arc] != bounded_shards[arc]
    )
    assert moved_load / sum(arc_loads.values()) < 2 / 17


def reference_ring_assignment(loads, n_shards):
    """Assign arcs, in descending load order, to the next shard clockwise with enough capacity.

    An arc that fits in no shard is assigned to the least-loaded one.
    """
    vnode_keys = (
        (s, f"{s}/{vnode}".encode())
        for s in range(n_shards)
        for vnode in range(VIRTUAL_NODES)
    )
    vnodes = [
        (int.from_bytes(hashlib.sha256(key).digest()[:8]), shard)
        for shard, key in vnode_keys
    ]
    free_capacity = [
        math.ceil(loads.total() / n_shards * (1 + CAPACITY_SLACK))
    ] * n_shards
    shard_by_arc = {}
    for arc in sorted(loads, key=lambda arc: (-loads[arc], arc)):
        start, required = arc << (64 - ARC_BITS), min(loads[arc], max(free_capacity))
        _, shard_by_arc[arc] = min(
            ((pos - start) % 2**64, s)
            for pos, s in vnodes
            if free_capacity[s] >= required
        )
        free_capacity[shard_by_arc[arc]] -= loads[arc]
    return shard_by_arc


def test_assignment_matches_reference_ring_and_adding_a_shard_moves_bounded_load(spark):
    rng = random.Random(11)
    df = frame(
        spark,
        ROWS_SCHEMA,
        [(n, f"key {n // 2}", rng.randint(1, 99)) for n in range(4000)],
    )
    df = df.withColumn("on_arc", shiftrightunsigned(xxhash64("key"), 64 - ARC_BITS))
    loads = Counter(dict(df.groupBy("on_arc").sum("size").collect()))
    shards, resized_shards = (
        dict(collect_sorted(shard_rows(df, n), "on_arc", "shard")) for n in (16, 17)
    )
    assert (shards, resized_shards) == (
        reference_ring_assignment(loads, 16),
        reference_ring_assignment(loads, 17),
    )
    assert (
        sum(loads[arc] for arc in loads if shards[arc] != resized_shards[arc])
        < loads.total() * 2 / 17
    )


def test_only_hot_key_is_split_across_shards(spark):
    rng = random.Random(10)
    rows = [
        (n, f"key {n // 5}" if n % 3 else "hot", rng.randint(1, 50))
        for n in range(9000)
    ]
    assignments = collect_sorted(shard_rows(frame(spark, ROWS_SCHEMA, rows), 16))
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for _, key, size, shard, slot in assignments:
        loads[shard] += size
        slots_by_shard[shard].append(slot)
        shards_by_key[key].add(shard)
    assert [row[:3] for row in assignments] == rows
    assert sorted(loads) == list(range(16))
    assert max(loads.values()) <= math.ceil(loads.total() / 16 * 1.001)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert {key for key, shards in shards_by_key.items() if len(shards) > 1} == {"hot"}
    assert (
        collect_sorted(
            shard_rows(frame(spark, ROWS_SCHEMA, rows[::-1]).repartition(3), 16)
        )
        == assignments
    )


@pytest.mark.parametrize(
    "group_sizes, n_split", [([1500, 40, 5, 5], 1), ([600, 600, 5], 0), ([10] * 120, 0)]
)
def test_only_oversized_keys_in_shared_arc_are_split(spark, group_sizes, n_split):
    candidates_df = spark.range(12_000_000).selectExpr("string(id) AS key")
    same_arc_df = candidates_df.filter(
        f"shiftrightunsigned(xxhash64(key), {64 - ARC_BITS}) = 0"
    )
    key_counts = dict(zip((row.key for row in same_arc_df.collect()), group_sizes))
    keys = [
        *Counter(key_counts).elements(),
        *(f"key {n}" for n in range(4000 - sum(group_sizes))),
    ]
    df = frame(spark, ROWS_SCHEMA, [(n, key, 1) for n, key in enumerate(keys)])
    assignments = collect_sorted(shard_rows(df, 4), "key", "shard")
    shard_counts = Counter(key for key, _ in set(assignments))
    split_keys = [key for key, n_shards in shard_counts.items() if n_shards > 1]
    assert len(split_keys) == n_split and split_keys == list(key_counts)[:n_split]
    assert (
        len(assignments) == 4000
        and max(Counter(shard for _, shard in assignments).values()) <= 1001
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    df = frame(
        spark,
        ROWS_SCHEMA,
        [(None, None, None), (1, "a", -3), (1, "a", -3), (2, "", 10**12)],
    )
    df = df.withColumns({"shard": lit("old"), "position": lit("kept")})
    single_shard_rows = collect_sorted(shard_rows(df, 1), "shard", "slot", "position")
    assert single_shard_rows == [(0, n, "kept") for n in range(4)]
    assert shard_rows(df, 16).select("shard", "slot").dropna().distinct().count() == 4
    assert shard_rows(df.limit(0), 16).isEmpty()


def test_written_shards_are_in_slot_order(spark, tmp_path):
    df = frame(spark, ROWS_SCHEMA, [(n, str(n), 1) for n in range(300)])
    write_shards(shard_rows(df, 3), str(tmp_path / "out"))
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) and 98 <= len(slots) <= 101
