"""Tests for the prefix trie. All conversations are synthetic."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staygrid.llm.arrays import lengths_to_offsets
from staygrid.llm.double_array import NO_NODE, DoubleArrayTrie
from staygrid.llm.prefix_trie import (
    build_prefix_trie,
    build_paths_from_arrays,
    build_paths_from_turns,
    build_prefix_report,
)
from tests.llm.conversations import TURNS_SCHEMA, reference_trie
from tests.support import frame, collect_sorted

CONVERSATIONS_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"
KEYS_STRATEGY = st.lists(
    st.lists(st.sampled_from([0, 1, 2, 77, 255]), max_size=6).map(bytes), max_size=40
)


def pack_keys(keys):
    return np.frombuffer(b"".join(keys), np.uint8), lengths_to_offsets(
        [len(key) for key in keys]
    )


def build_paths(spark, conversations):
    return build_paths_from_arrays(frame(spark, CONVERSATIONS_SCHEMA, conversations))


@given(KEYS_STRATEGY, KEYS_STRATEGY, st.sampled_from([1, 20, 300]))
@settings(deadline=None)
def test_double_array_states_map_one_to_one_to_stored_prefixes(
    stored_keys, probe_keys, n_copies
):
    stored_keys, probe_keys = stored_keys * n_copies, probe_keys * min(n_copies, 20)
    states = DoubleArrayTrie(*pack_keys(stored_keys)).walk(
        *pack_keys(stored_keys + probe_keys)
    )
    prefixes = [
        key[: n + 1] for key in stored_keys + probe_keys for n in range(len(key))
    ]
    stored_prefixes = {key[: n + 1] for key in stored_keys for n in range(len(key))}
    assert [state != NO_NODE for state in states] == [
        prefix in stored_prefixes for prefix in prefixes
    ]
    prefix_states = {
        (prefix, state)
        for prefix, state in zip(prefixes, states)
        if prefix in stored_prefixes
    }
    assert (
        len(prefix_states)
        == len(stored_prefixes)
        == len({state for _, state in prefix_states})
    )


def test_double_array_packs_sparse_siblings_densely():
    rng = random.Random(0)
    trie = DoubleArrayTrie(*pack_keys([rng.randbytes(4) for _ in range(20_000)]))
    assert (trie.check != NO_NODE).mean() > 0.4


@pytest.mark.parametrize("turns_per_shard", [40, 10**6])
def test_sharded_trie_matches_reference(spark, turns_per_shard):
    rng = random.Random(turns_per_shard)
    sample_turns = [
        ("user", "Hi"),
        ("assistant", "Hi"),
        ("user", "😀 é"),
        ("use", "rHi"),
        ("user", ""),
    ]
    shared_prefix = [("system", "Be brief.")] * 3
    turn_lists = [rng.choices(sample_turns, k=rng.randint(0, 5)) for _ in range(200)]
    turn_lists += [
        shared_prefix + [("user", f"Question {n}")] * (n % 3) for n in range(450)
    ]
    conversations = list(zip(rng.sample(range(-50, 2000), len(turn_lists)), turn_lists))
    paths_df = build_paths(spark, conversations)
    assert collect_sorted(
        build_prefix_report(paths_df, turns_per_shard=turns_per_shard)
    ) == reference_trie(conversations)


def test_duplicate_conversations_span_shards_but_share_one_node(spark):
    paths_df = build_paths(spark, [(n, [("user", "Hello")]) for n in range(1000)])
    nodes_df, terminals_df = build_prefix_trie(paths_df, turns_per_shard=100)
    root, leaf = nodes_df.orderBy("depth").collect()
    assert (leaf.parent_id, leaf.n_convs, root.saved_tokens) == (
        root.node_id,
        1000,
        999 * 5,
    )
    chunk_sizes = collect_sorted(terminals_df.selectExpr("node_id", "size(conv_ids)"))
    assert {node_id for node_id, _ in chunk_sizes} == {leaf.node_id} and chunk_sizes[
        -1
    ][1] < 100


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_conv = [("user", str(n % 7)) for n in range(1500)] + [("user", "x" * 10**6)]
    rows = [
        (1, None),
        (2, []),
        (3, [None]),
        (4, [(None, "")]),
        (None, long_conv),
        (5, long_conv),
        (5, long_conv),
    ]
    conversations_df = frame(spark, CONVERSATIONS_SCHEMA, rows).selectExpr(
        "*", "1 AS path", "2 AS shard"
    )
    normalized_rows = [
        (1, []),
        (2, []),
        (3, [("", "")]),
        (4, [("", "")]),
        (5, long_conv),
        (5, long_conv),
    ]
    assert collect_sorted(
        build_prefix_report(build_paths_from_arrays(conversations_df))
    ) == reference_trie(normalized_rows)


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_root(spark):
    assert build_prefix_report(build_paths(spark, [])).count() == 0
    report_df = build_prefix_report(build_paths(spark, [(10, []), (9, [])]))
    assert collect_sorted(report_df) == [
        (9, 0, None, 2, 0, 1, 0, sha256(b"9,10").hexdigest())
    ]


def test_turns_sort_nulls_first_and_break_ties_by_digest(spark):
    tied_texts = sorted(
        "baca", key=lambda text: sha256(f"4:user:{text}".encode()).digest()
    )
    rows = [(1, 2, "user", text) for text in "baca"] + [
        (1, None, None, None),
        (None, 0, "u", "x"),
    ]
    turns_df = frame(
        spark, TURNS_SCHEMA, [*rows, (1, 10, "u", "y" * 10**6)]
    ).selectExpr("*", "1 AS step")
    paths_df = build_paths_from_turns(
        turns_df, expected=frame(spark, "conv_id long", [(1,), (2,), (2,)])
    )
    expected_turns = [
        ("", ""),
        *(("user", text) for text in tied_texts),
        ("u", "y" * 10**6),
    ]
    assert collect_sorted(paths_df) == collect_sorted(
        build_paths(spark, [(1, expected_turns), (2, [])])
    )
    assert build_paths_from_turns(turns_df.limit(0)).isEmpty()


def test_very_long_conversations_branch_at_first_differing_turn(spark):
    n_turns, branch_depth = 100_000, 70_000
    text_expr = f"if(id % 2 = 1 AND id div 2 = {branch_depth}, 'other', lpad(id div 2, 6, '0')) AS text"
    turns_df = spark.range(2 * n_turns).selectExpr(
        "id % 2 conv_id", "id turn", "'user' role", text_expr
    )
    nodes_df = build_prefix_trie(build_paths_from_turns(turns_df)).nodes
    assert nodes_df.count() == 1 + n_turns + n_turns - branch_depth
    boundary_nodes_df = nodes_df.filter("depth = 0 OR n_children <> 1")
    assert collect_sorted(
        boundary_nodes_df, "depth", "conv_id", "n_children", "n_leaves", "saved_tokens"
    ) == [
        (0, 0, 1, 2, 6 * branch_depth),
        (branch_depth, 0, 2, 2, 6),
        (n_turns, 0, 0, 1, 0),
        (n_turns, 1, 0, 1, 0),
    ]
