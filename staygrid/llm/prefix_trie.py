"""Builds a trie of conversation turns to measure the savings from prefix caching or tree packing.

Before any shuffle, each conversation is reduced to its path: the digests of its turns. Paths are
range-partitioned into equal-sized shards, so each shard covers a range of prefixes. This avoids
skew: a prefix or conversation shared by a third of the corpus simply spans many shards. Each shard
dictionary-encodes its turns, builds a double-array trie of its paths, and traverses it to compute
per-node totals.

Only nodes on a shard's two boundary paths can also appear in other shards. Each shard receives the
last path of the previous shard and does not count nodes inherited from that path as new. Partial
totals for these boundary nodes can then be summed across shards.
"""

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    lead,
    length,
    lit,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
)

from staygrid.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    owners,
    to_list_array,
)
from staygrid.llm.digests import EMPTY_SHA256, digest_consecutive_rows
from staygrid.llm.double_array import NO_NODE, ROOT, DoubleArrayTrie
from staygrid.storage.scratch import save_step

TURNS_PER_SHARD = 250_000

_DIGEST_BYTES = 16
_TOTAL_COLUMNS = ("n_convs", "n_children", "n_forks", "saved_tokens")
_PARTIAL_NODE_SCHEMA = """
    node_id long, parent_id long, prefix binary, depth long, conv_id long, parent_conv_id long,
    n_convs long, n_children long, n_forks long, saved_tokens long, conv_ids array<long>
"""


class PrefixTrie(NamedTuple):
    """The trie's nodes and the conversations that end at each node.

    `nodes` has node_id and parent_id, valid only within one trie; depth; the minimum conv_id of the
    node and of its parent; n_convs and n_children; and the subtree totals n_leaves and
    saved_tokens. `ends` has (node_id, conv_ids), with IDs ascending. Long lists may span rows.
    """

    nodes: DataFrame
    ends: DataFrame


def build_paths_from_turns(
    turns: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Build each conversation's path from (conv_id, turn, role, text) rows without shuffling text.

    Turns are ordered by turn number, nulls first, with ties broken by digest. A null role or text
    is treated as empty, text is never truncated, and duplicate rows count as separate turns. Any
    conv_id in `expected` that has no turns gets an empty path. Rows with a null conv_id are
    dropped, and other columns are ignored.
    """
    turn_digest = _digest_turn(struct("role", "text"))
    steps_df = turns.select(
        "conv_id", struct("turn", turn_digest.alias("said")).alias("step")
    )
    if expected is not None:
        steps_df = steps_df.unionByName(
            expected.select("conv_id"), allowMissingColumns=True
        )
    grouped_df = steps_df.groupBy("conv_id").agg(
        sort_array(collect_list("step")).alias("steps")
    )
    return _build_paths(grouped_df, col("conv_id"), col("steps.said"))


def build_paths_from_arrays(
    conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns"
) -> DataFrame:
    """Build a path for each row from its ID and its array of (role, text) turns.

    A null role, text or array is treated as empty, and text is never truncated. Rows are not
    deduplicated by ID. Rows with a null ID are dropped, and other columns are ignored.
    """
    turn_digests = transform(coalesce(turns_col, array()), _digest_turn)
    return _build_paths(conversations, col(id_col), turn_digests)


def build_prefix_trie(
    paths: DataFrame, turns_per_shard: int = TURNS_PER_SHARD
) -> PrefixTrie:
    """Build a trie from the output of `build_paths_from_turns` or `build_paths_from_arrays`.

    Each distinct prefix of turns, including the empty prefix, is a node whose members are the
    conversations that start with it. A node's savings are the length of its last turn's text in
    code points, times its member count minus one. Turns are compared by SHA-256 truncated to 128
    bits. Sharding does not affect the result.

    A conversation with no turns belongs only to the root. Empty input produces no nodes.
    """
    paths = save_step(paths)
    n_turns = paths.agg(F.sum(size("lengths") + 1)).first()[0] or 0
    parallelism = paths.sparkSession.sparkContext.defaultParallelism
    partitioned_df = paths.repartitionByRange(
        max(n_turns // turns_per_shard, parallelism), "path", "conv_id"
    )
    sharded_df = save_step(partitioned_df.withColumn("shard", spark_partition_id()))

    # The unpartitioned window is safe because it has only one row per shard.
    next_shard = lead("shard").over(Window.orderBy("shard")).alias("shard")
    boundaries_df = (
        sharded_df.groupBy("shard")
        .agg(F.max("path").alias("path"))
        .select(next_shard, "path")
    )
    cogrouped = sharded_df.groupBy("shard").cogroup(
        save_step(boundaries_df.dropna()).groupBy("shard")
    )
    return _merge(
        save_step(cogrouped.applyInArrow(_build_partial_nodes, _PARTIAL_NODE_SCHEMA))
    )


def build_prefix_report(paths: DataFrame, **trie_options) -> DataFrame:
    """Return the nodes of `build_prefix_trie`, identified by conv_id and depth, with ends_sha256.

    ends_sha256 hashes the ascending, comma-separated IDs of the conversations ending at the node.
    """
    nodes_df, ends_df = build_prefix_trie(paths, **trie_options)
    sorted_ends_df = ends_df.repartition("node_id").sortWithinPartitions(
        "node_id", array_min("conv_ids"), array_max("conv_ids")
    )
    id_lists_df = sorted_ends_df.selectExpr(
        "node_id", "array_join(conv_ids::array<string>, ',') AS ids"
    )
    digests_df = digest_consecutive_rows(id_lists_df, "node_id", "ids", ",").dropna()
    return (
        nodes_df.join(digests_df, "node_id", "left")
        .withColumn("ends_sha256", coalesce("sha256", lit(EMPTY_SHA256)))
        .drop("node_id", "parent_id", "sha256")
    )


def _digest_turn(turn: Column) -> Column:
    role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
    serialized = concat_ws(":", length(role), role, text)
    digest = substring(sha2(serialized, 256), 1, 2 * _DIGEST_BYTES)
    return struct(digest.alias("digest"), length(text).alias("length"))


def _build_paths(
    conversations: DataFrame, conv_id: Column, turn_digests: Column
) -> DataFrame:
    """Build the `path` and text `lengths` of each conv_id from its turn digests."""
    digests_df = conversations.select(
        conv_id.cast("long").alias("conv_id"), turn_digests.alias("said")
    )
    return digests_df.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "unhex(array_join(said.digest, '')) AS path",
        "said.length AS lengths",
    )


def _merge(partial_nodes: DataFrame) -> PrefixTrie:
    """Sum the partial totals of boundary nodes (non-null `prefix`) and assign canonical IDs."""
    prefix_window = Window.partitionBy("prefix")
    id_mapping_df = partial_nodes.filter("prefix IS NOT NULL").select(
        col("node_id").alias("part_id"),
        F.min("node_id").over(prefix_window).alias("whole_id"),
        F.min("conv_id").over(prefix_window).alias("whole_conv_id"),
    )
    id_mapping_df = save_step(id_mapping_df)

    # Partial node IDs are shard-specific, so the join key is not skewed even for the root's children.
    remapped_df = partial_nodes.join(
        id_mapping_df, expr("parent_id = part_id"), "left"
    ).withColumns(
        {
            "parent_id": coalesce("whole_id", "parent_id"),
            "parent_conv_id": coalesce("whole_conv_id", "parent_conv_id"),
        }
    )
    node_cols = ("node_id", "parent_id", "conv_id", "depth", "parent_conv_id")
    boundary_nodes_df = (
        remapped_df.filter("prefix IS NOT NULL")
        .groupBy("prefix")
        .agg(
            *(F.min(c).alias(c) for c in node_cols),
            *(F.sum(c).alias(c) for c in _TOTAL_COLUMNS),
        )
    )
    nodes_df = (
        remapped_df.filter("prefix IS NULL")
        .select(*boundary_nodes_df.columns)
        .union(boundary_nodes_df)
    )
    ends_df = partial_nodes.filter("size(conv_ids) > 0").join(
        id_mapping_df, expr("node_id = part_id"), "left"
    )
    total_exprs = ("n_convs", "n_children", "n_forks + 1 AS n_leaves", "saved_tokens")
    return PrefixTrie(
        nodes_df.selectExpr(*node_cols, *total_exprs),
        ends_df.selectExpr("nvl(whole_id, node_id) AS node_id", "conv_ids"),
    )


class _ShardTraversal(NamedTuple):
    """The nodes visited by each path in a shard, numbered from 0 for the root."""

    visits: np.ndarray
    offsets: np.ndarray
    parents: np.ndarray
    # Nodes on the previous shard's last path, and the subset that have a child on that path.
    inherited: np.ndarray
    continued: np.ndarray


def _traverse_shard(paths: pa.ChunkedArray, before: pa.ChunkedArray) -> _ShardTraversal:
    all_paths = pa.chunked_array(paths.chunks + before.chunks)
    digests, offsets = from_binary_array(all_paths, np.dtype((np.void, _DIGEST_BYTES)))
    unique_digests, turn_ids = np.unique(digests, return_inverse=True)
    # Encode IDs as bytes, since widely spaced siblings in a large alphabet cannot be packed densely.
    id_width = len(unique_digests).bit_length() // 8 + 1
    labels = turn_ids.astype(">u4").view(np.uint8).reshape(-1, 4)[:, -id_width:].ravel()

    shard_offsets = offsets[: len(paths) + 1]
    trie = DoubleArrayTrie(labels, shard_offsets * id_width)
    visited_cells, previous_cells = np.split(
        trie.walk(labels, offsets * id_width)[id_width - 1 :: id_width],
        shard_offsets[-1:],
    )
    cells = np.union1d([ROOT], visited_cells)
    inherited = cells.searchsorted(
        [ROOT] * len(before) + previous_cells[previous_cells != NO_NODE].tolist()
    )
    parents = np.append(0, cells.searchsorted(trie.ancestors(cells[1:], id_width)))
    return _ShardTraversal(
        cells.searchsorted(visited_cells),
        shard_offsets,
        parents,
        inherited,
        inherited[: len(previous_cells)],
    )


def _build_partial_nodes(
    key: tuple[pa.Scalar], members: pa.Table, before: pa.Table
) -> pa.Table:
    """Compute partial aggregates for each node visited by the shard's conversations."""
    traversal = _traverse_shard(members["path"], before["path"])
    visits, offsets, parents = traversal[:3]
    conv_ids = members["conv_id"].to_numpy()
    row_indices = owners(offsets)
    n_nodes = len(parents)

    depths = np.zeros(n_nodes, np.int64)
    depths[visits] = np.arange(len(visits)) - offsets[row_indices] + 1
    min_conv_ids = np.full(n_nodes, conv_ids.max())
    np.minimum.at(min_conv_ids, visits, conv_ids[row_indices])
    min_conv_ids[0] = conv_ids.min()
    terminal_nodes = np.append(0, visits)[
        np.where(np.diff(offsets) > 0, offsets[1:], 0)
    ]

    paths = members["path"].to_pylist()
    prefixes = np.full(n_nodes, None)
    last_index = paths.index(max(paths))
    boundaries = [
        (paths[last_index], [0, *visits[offsets[last_index] : offsets[last_index + 1]]])
    ]
    boundaries += [(path, traversal.inherited) for path in before["path"].to_pylist()]
    for path, nodes in boundaries:
        for node, prefix in zip(nodes, _prefix_digests(path)):
            prefixes[node] = prefix

    base_node_id = key[0].as_py() << 32
    return pa.table(
        {
            "node_id": base_node_id + np.arange(n_nodes),
            "parent_id": pa.array(base_node_id + parents, mask=depths == 0),
            "prefix": pa.array(prefixes, pa.binary()),
            "depth": depths,
            "conv_id": min_conv_ids,
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=depths == 0),
            **dict(
                zip(
                    _TOTAL_COLUMNS,
                    _compute_partial_totals(
                        traversal, from_list_array(members["lengths"])[0]
                    ),
                )
            ),
            "conv_ids": to_list_array(
                conv_ids[np.lexsort([conv_ids, terminal_nodes])],
                lengths_to_offsets(np.bincount(terminal_nodes, minlength=n_nodes)),
            ),
        }
    )


def _compute_partial_totals(
    traversal: _ShardTraversal, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the shard's partial _TOTAL_COLUMNS per node. Each child after the first is a fork."""
    visits, offsets, parents, inherited, continued = traversal
    nodes = np.arange(len(parents))
    is_new = ~np.isin(nodes, inherited)
    had_no_children = ~np.isin(nodes, continued)
    n_convs = np.bincount(visits, minlength=len(nodes))
    n_convs[0] = len(offsets) - 1
    n_children = np.bincount(parents[1:][is_new[1:]], minlength=len(nodes))

    n_forks = np.maximum(n_children - had_no_children, 0)
    saved_tokens = np.zeros_like(nodes)
    saved_tokens[visits] = (n_convs - is_new)[visits] * lengths
    return (
        n_convs,
        n_children,
        _sum_subtrees(n_forks, parents),
        _sum_subtrees(saved_tokens, parents),
    )


def _sum_subtrees(values: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Compute each node's subtree sum by pointer jumping, doubling the depth covered per pass."""
    sums = values.copy()
    ancestors = np.append(NO_NODE, parents[1:])
    while len(nodes := np.flatnonzero(ancestors != NO_NODE)):
        np.add.at(sums, ancestors[nodes], sums[nodes])
        ancestors[nodes] = ancestors[ancestors[nodes]]
    return sums


def _prefix_digests(path: bytes) -> Iterator[bytes]:
    """Yield a shard-independent digest for each node on a path, starting at the root."""
    hasher = hashlib.sha256()
    for start in range(0, len(path) + 1, _DIGEST_BYTES):
        yield hasher.digest()
        hasher.update(path[start : start + _DIGEST_BYTES])
