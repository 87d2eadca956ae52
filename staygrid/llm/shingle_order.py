"""Sort each text's shingles in a global order of ascending document frequency.

Frequencies are computed across the corpus without exploding to one row per shingle. Texts are
partitioned into blocks, and counters into stripes. Each block emits one packed row of partial
counts per stripe, so even a shingle found in every text adds at most one entry per block. Each
stripe sums the counts and returns to each block only the shingles that occur in multiple texts.

About one shingle in a thousand collides with another on the same counter. Collisions inflate the
frequency but do not affect results, because the join is correct under any fixed order.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staygrid.llm.arrays import (
    from_binary_array,
    filter_offsets,
    lengths_to_offsets,
    owners,
    lookup_indices,
    to_binary_array,
    to_list_array,
)
from staygrid.llm.shingles import compute_shingle_sets

MIN_BLOCK_BYTES = 8 << 20
BLOCKS_PER_STRIPE = 2

# A shingle's sort key packs its frequency level, floor(log2(count)), above 58 bits of its hash.
_HASH_BITS = 58
_TOP_LEVEL = 31


def estimate_block_count(text_bytes: int) -> int:
    """Return a block count that grows as the square root of corpus size to keep packed rows full."""
    return text_bytes // max(MIN_BLOCK_BYTES, isqrt(128 * text_bytes)) + 1


def build_ordered_shingle_sets(
    texts: DataFrame, n_blocks: int, width: int, percent: int
) -> DataFrame:
    """Replace `block` and binary `text` of distinct texts with `n_shingles`, `body` and `anchor`.

    Shingles unique to one text sort first and cannot match, so `body` contains only the shared
    shingles, in ascending order. It is empty if they make up less than `percent` of the set, since
    no other set can then meet the similarity threshold. Near-duplicates tend to share an anchor.
    """
    n_stripes = -(-n_blocks // BLOCKS_PER_STRIPE)
    by_block = texts.groupBy("block")
    counts = by_block.applyInArrow(
        lambda block: _count(block, n_stripes, width),
        "asker int, stripe long, slots binary, counts binary",
    )
    frequency_levels = counts.groupBy("stripe").applyInArrow(
        _aggregate_stripe_counts, "asker int, stripe long, slots binary, levels binary"
    )
    passthrough_ddl = (
        texts.drop("block", "text").schema.toDDL().replace(" NOT NULL", "")
    )
    return by_block.cogroup(frequency_levels.groupBy("asker")).applyInArrow(
        lambda block, block_levels: _order_block_shingles(
            block, block_levels, n_stripes, width, percent
        ),
        f"{passthrough_ddl}, n_shingles long, body array<long>, anchor long",
    )


def _counter_indices(hashes: np.ndarray, n_stripes: int) -> np.ndarray:
    """Return each shingle's counter index: stripe in the high 32 bits, slot in the low 32 bits."""
    stripes = ((hashes >> 32) * np.uint64(n_stripes)) >> 32
    return ((stripes << 32) | (hashes & 0xFFFFFFFF)).view(np.int64)


def _count(block: pa.Table, n_stripes: int, width: int) -> pa.Table:
    """Count each shingle's document frequency within a block, packed into one row per stripe."""
    hashes, _ = compute_shingle_sets(block["text"].to_pylist(), width)
    counters, counts = np.unique(
        _counter_indices(hashes, n_stripes), return_counts=True
    )
    offsets = np.searchsorted(counters, np.arange(n_stripes + 1) << 32)
    columns = {
        "asker": pa.repeat(block["block"][0], n_stripes),
        "stripe": np.arange(n_stripes),
        "slots": to_binary_array(counters.astype(np.uint32), offsets),
        "counts": to_binary_array(counts.astype(np.uint32), offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _aggregate_stripe_counts(stripe: pa.Table) -> pa.Table:
    """Sum partial counts and return each block's frequency levels for slots with a total above 1."""
    slots, offsets = from_binary_array(stripe["slots"], np.uint32)
    _, inverse = np.unique(slots, return_inverse=True)
    totals = np.bincount(inverse, from_binary_array(stripe["counts"], np.uint32)[0])[
        inverse
    ]
    is_shared = totals > 1
    levels = np.minimum(np.log2(totals[is_shared]), _TOP_LEVEL).astype(np.uint8)
    offsets = filter_offsets(is_shared, offsets)
    columns = {
        "asker": stripe["asker"],
        "stripe": stripe["stripe"],
        "slots": to_binary_array(slots[is_shared], offsets),
        "levels": to_binary_array(levels, offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _order_block_shingles(
    block: pa.Table, block_levels: pa.Table, n_stripes: int, width: int, percent: int
) -> pa.Table:
    hashes, offsets = compute_shingle_sets(block["text"].to_pylist(), width)
    sizes = np.diff(offsets)
    slots, slot_offsets = from_binary_array(block_levels["slots"], np.uint32)
    shared_counters = (
        block_levels["stripe"].to_numpy()[owners(slot_offsets)] << 32
    ) | slots
    indices = lookup_indices(_counter_indices(hashes, n_stripes), shared_counters)

    is_shared = indices >= 0
    offsets = filter_offsets(is_shared, offsets)
    levels = from_binary_array(block_levels["levels"], np.uint8)[0][
        indices[is_shared]
    ].astype(np.int64)
    shingles = (levels << _HASH_BITS) | (hashes[is_shared] >> (64 - _HASH_BITS)).view(
        np.int64
    )

    lengths = np.diff(offsets)
    can_match = (lengths > 0) & (100 * lengths >= percent * sizes)
    anchors = np.zeros(len(sizes), np.int64)
    for row in np.flatnonzero(can_match):
        body = shingles[offsets[row] : offsets[row + 1]]
        body.sort()
        anchors[row] = _select_anchor(body)
    bodies = to_list_array(
        shingles[np.repeat(can_match, lengths)], lengths_to_offsets(lengths * can_match)
    )
    passthrough_columns = {
        name: block[name]
        for name in block.column_names
        if name not in ("block", "text")
    }
    return pa.table(
        passthrough_columns | {"n_shingles": sizes, "body": bodies, "anchor": anchors}
    )


def _select_anchor(body: np.ndarray) -> int:
    """Return the minimum hash among shingles near the median frequency.

    Rarer shingles tend to come from edits, and more frequent ones from boilerplate.
    """
    levels = body >> _HASH_BITS
    near_median = body[abs(levels - levels[len(levels) // 2]) <= 1]
    return (near_median & ((1 << _HASH_BITS) - 1)).min()
