"""The distributed part of a similarity self-join: co-locates candidates and aggregates links.

Items are partitioned into home blocks of bounded size, with likely matches in the same block. Each
item then probes only the other blocks that contain a candidate for it, once per block regardless of
how many keys they share. A block with many probes is replicated across several tiles. Each tile is
matched in one task, which returns link counts and a spanning forest instead of pairs. Even a huge
near-duplicate cluster is therefore never collected in one task or materialised as pairs.

`items` is a materialised table with a unique `id`, the number of `copies` the item represents, an
array `body`, and an `anchor` key that similar items tend to share. Anchors and `block_weight`
affect only performance. Items are ordered by `turn`: in each pair, the earlier item is the probe
side (`seeker`) and the later one is the build side (`resident`).
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from staygrid.llm.components import connected_components
from staygrid.operators.ranking import top_k
from staygrid.operators.skew import salted_join
from staygrid.storage.scratch import save_step

# An item's weight is its body length plus ITEM_WEIGHT, which also bounds the items per block.
ITEM_WEIGHT = 256
BLOCK_WEIGHT = 1 << 18
PROBE_BLOCKS_PER_TILE = 4

# If no anchor spans more blocks than this, comparing all pairs is cheaper than a second pass.
SMALL_BLOCK_COUNT = 16
SAMPLED_BLOCKS = 2


@dataclass(frozen=True)
class Matcher:
    """The blocking keys and match function for a similarity measure.

    Each item is indexed under the keys in `filed` and probes for candidates with those in `sought`.
    `match` takes a tile's build and probe rows, and yields a build row index with the indices of
    the matching probe rows. A measure that can prune candidates before they are co-located can
    supply `visits` to replace `_find_candidate_blocks`.
    """

    filed: Column
    sought: Column
    match: Callable[[pa.Table, pa.Table], Iterable[tuple[int, np.ndarray]]]
    visits: Callable[[DataFrame, "Matcher"], DataFrame] | None = None


def link_items(
    items: DataFrame, matcher: Matcher, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return one row (id, n_links, component_id) for each item with at least one link.

    Every candidate pair is evaluated exactly once. Each link is weighted by the other item's
    `copies`.
    """
    homed, _ = _assign_home_blocks(items, block_weight)
    links = _meet(
        homed,
        (matcher.visits or _find_candidate_blocks)(homed, matcher),
        matcher,
        block_weight,
    )
    return (
        links.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(_find_components(links), "id", "left")
        .withColumn("component_id", coalesce("component_id", "id"))
    )


def group_items(
    items: DataFrame, matcher: Matcher, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return the components of `link_items` as (id, component_id), omitting each one's smallest id.

    The cost is linear in the size of a near-duplicate cluster. In the first pass each item probes
    only two blocks, which connects most of such a cluster. The second pass assigns one `turn` per
    component, smallest first, so that items already connected are not shuffled to each other. The
    matcher must be symmetric: it has to find a pair whichever item is the probe side.
    """
    homed, max_anchor_blocks = _assign_home_blocks(items, block_weight)
    if max_anchor_blocks <= SMALL_BLOCK_COUNT:
        return _find_components(
            _meet(homed, _find_candidate_blocks(homed, matcher), matcher, block_weight)
        )

    sampled_links = _meet(
        homed,
        _find_candidate_blocks(homed, matcher, sampling=True),
        matcher,
        block_weight,
    )
    partial_components = _find_components(sampled_links)
    sizes = partial_components.groupBy("component_id").agg(count("*").alias("n_others"))
    members = partial_components.unionByName(
        sizes.selectExpr("component_id AS id", "component_id")
    )
    log_size = floor(log2(zeroifnull("n_others") + 1))
    component_hash = shiftrightunsigned(xxhash64(coalesce("component_id", "id")), 7)
    by_component = homed.join(
        save_step(salted_join(members, sizes, "component_id", "id")), "id", "left"
    ).select(
        *homed.drop("turn").columns,
        (shiftleft(log_size, 57) + component_hash).alias("turn")
    )
    remaining_links = _meet(
        by_component,
        _find_candidate_blocks(by_component, matcher),
        matcher,
        block_weight,
        at_home=False,
    )
    known_links = partial_components.withColumnRenamed("component_id", "parent")
    return _find_components(known_links.unionByName(remaining_links.drop("n_links")))


def _assign_home_blocks(items: DataFrame, block_weight: int) -> tuple[DataFrame, int]:
    """Add `weight`, `turn` and `home`, and also return the most blocks that any anchor spans."""
    # This hash is one-to-one on 64-bit ids, so `turn` is unique per item.
    items = items.withColumns(
        {"weight": array_size("body") + ITEM_WEIGHT, "turn": xxhash64("id")}
    )
    anchor_sizes = items.groupBy("anchor").agg(
        (F.sum("weight") / block_weight).alias("blocks")
    )
    n_blocks, max_anchor_blocks = (
        anchor_sizes.agg(ceil(F.sum("blocks")), ceil(F.max("blocks"))).fillna(1).first()
    )
    home_block = pmod(xxhash64("anchor"), n_blocks)
    if max_anchor_blocks > 1:
        # An anchor too large for one block is range-partitioned by `turn` across several.
        skewed_anchors = save_step(anchor_sizes.filter("blocks > 1"))
        items = salted_join(items, skewed_anchors, "anchor", "id", "left")
        block_offset = floor((col("turn") / 2.0**64 + 0.5) * ceil(zeroifnull("blocks")))
        home_block = (home_block + block_offset) % n_blocks
    return items.withColumn("home", home_block).drop("blocks"), max_anchor_blocks


def _find_candidate_blocks(
    homed: DataFrame, matcher: Matcher, sampling: bool = False
) -> DataFrame:
    """Return (id, weight, block) for each non-home block indexing a later item under a probe key.

    Items with the same anchor and home block are routed as one group (`party`). They are similar
    and probe mostly the same keys, so each key needs one row per group instead of one per item,
    however many items share it. With `sampling`, a group probes only the blocks that hold the last
    item for the largest number of its keys.
    """
    homed = homed.withColumn("party", xxhash64("anchor", "home"))
    block_index = (
        homed.select(
            "turn", col("home").alias("block"), explode(matcher.filed).alias("key")
        )
        .groupBy("key", "block")
        .agg(F.max("turn").alias("last_turn"))
    )
    last_blocks = block_index.groupBy("key").agg(
        max_by("block", "last_turn").alias("block"),
        F.max("last_turn").alias("last_turn"),
    )
    probe_keys = homed.select("party", "turn", explode(matcher.sought).alias("key"))

    def join_later_blocks(probes: DataFrame, blocks: DataFrame) -> DataFrame:
        joined = salted_join(
            probes, blocks, "key", "party", counted=probe_keys, estimate=True
        )
        return joined.filter("turn < last_turn")

    candidates = join_later_blocks(
        probe_keys.groupBy("key", "party").agg(F.min("turn").alias("turn")), last_blocks
    )
    if not sampling:
        candidates = join_later_blocks(
            candidates.select("key", "party", "turn"), block_index
        )
    target_blocks = candidates.groupBy("party", "block").agg(
        F.max("last_turn").alias("last_turn"), count("*").alias("n_keys")
    )
    if sampling:
        target_blocks = top_k(
            target_blocks, ["party"], [desc("n_keys"), "block"], SAMPLED_BLOCKS
        )
    return save_step(
        homed.join(target_blocks, "party")
        .filter("block != home AND turn < last_turn")
        .select("id", "weight", "block")
    )


def _meet(
    homed: DataFrame,
    visits: DataFrame,
    matcher: Matcher,
    block_weight: int,
    at_home: bool = True,
) -> DataFrame:
    """Run the matcher on each tile and return (id, parent, n_links).

    A tile holds all of a block's build rows and a share of its probe rows. With `at_home`, the
    build rows are also matched against each other in the block's first tile.
    """
    weight_per_tile = block_weight * PROBE_BLOCKS_PER_TILE
    tile_counts = visits.groupBy("block").agg(
        ceil(F.sum("weight") / weight_per_tile).alias("tiles")
    )
    tile_counts = save_step(tile_counts.filter("tiles > 1") if at_home else tile_counts)
    n_tiles = coalesce("tiles", lit(1))
    build_side = (
        homed.withColumnRenamed("home", "block")
        .join(tile_counts, "block", "left" if at_home else "inner")
        .withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(
            {"resident": lit(True), "seeker": lit(at_home) & (col("tile") == 0)}
        )
    )
    probe_side = (
        salted_join(visits.drop("weight"), tile_counts, "block", "id", "left")
        .join(homed.drop("home"), "id")
        .withColumn("tile", pmod(xxhash64("id"), n_tiles))
        .withColumns({"resident": lit(False), "seeker": lit(True)})
    )
    return save_step(
        build_side.unionByName(probe_side)
        .drop("tiles", "weight", "anchor")
        .groupBy("block", "tile")
        .applyInArrow(
            _make_summariser(matcher.match), "id long, parent long, n_links long"
        )
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.filter("parent < id").select("id", "parent"))


def _make_summariser(match: Callable) -> Callable[[pa.Table], pa.Table]:
    def summarise_tile(tile: pa.Table) -> pa.Table:
        """Return each linked item's link count and smallest connected id within this tile."""
        tile = tile.sort_by("id")
        ids, copies, sort_keys = (
            tile[name].to_numpy() for name in ("id", "copies", "turn")
        )
        build_rows = np.flatnonzero(tile["resident"].to_numpy())
        probe_rows = np.flatnonzero(tile["seeker"].to_numpy())
        n_links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for build_idx, probe_indices in (
            match(tile.take(build_rows), tile.take(probe_rows))
            if len(probe_rows)
            else ()
        ):
            build_row = build_rows[build_idx]
            matched_rows = probe_rows[probe_indices]
            matched_rows = matched_rows[sort_keys[matched_rows] < sort_keys[build_row]]
            if len(matched_rows):
                n_links[build_row] += copies[matched_rows].sum()
                n_links[matched_rows] += copies[build_row]
                merge_mask = np.zeros(len(ids), bool)
                merge_mask[roots[build_row]] = merge_mask[roots[matched_rows]] = True
                roots[merge_mask[roots]] = merge_mask.argmax()
        return pa.table({"id": ids, "parent": ids[roots], "n_links": n_links}).filter(
            n_links > 0
        )

    return summarise_tile
