"""A trie of sorted sets for finding all pairs that meet a Jaccard similarity threshold.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed only once.
Probes traverse the trie in batches. At each node, a probe's overlap is bounded by its current
overlap plus the lesser of its own remaining length and the longest suffix in the subtree. The probe
is pruned if that bound misses the threshold for the subtree's smallest set. Subtrees with no active
probes are skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from staygrid.llm.arrays import owners, lookup_indices

# Maximum total size of the probe bitsets in one traversal, in 64-bit words.
_WALK_WORDS = 1 << 22


@dataclass
class _Node:
    """A trie node and its incoming edge. Non-branching paths are compressed into one edge."""

    # The edge's elements as a sparse bitset: indices of the nonzero words, and their bit masks.
    words: np.ndarray
    masks: np.ndarray
    # The rank of the last element on the path from the root, or -1 if the path is empty.
    last: int
    # Maximum suffix length and minimum set size in the subtree rooted at this node.
    longest_rest: int
    smallest: int
    ending: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


class SetTrie:
    """A trie built from flattened `elements` (ascending within each set), `offsets` and `sizes`.

    `sizes` may also count elements that were omitted because they occur in no other set.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        self._known, first_indices, ranks = np.unique(
            elements, return_index=True, return_inverse=True
        )
        # Assign bits in order of first occurrence so that each edge spans few words.
        self._bit = first_indices.argsort().argsort()
        self._n_words = len(self._known) // 64 + 1
        self._sizes = sizes
        self._root = self._grow(np.split(ranks, offsets[1:-1]))

    def matches(
        self, elements: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, probe indices) where 100 * overlap >= percent * union."""
        ranks = lookup_indices(elements, self._known)
        probes = owners(offsets)
        batch_size = max(_WALK_WORDS // self._n_words, 1)
        for start in range(0, len(sizes), batch_size):
            mask = (ranks >= 0) & (probes >= start) & (probes < start + batch_size)
            probe_sizes = sizes[start : start + batch_size]
            for set_index, matched_probes in self._walk(
                ranks[mask], probes[mask] - start, probe_sizes, percent
            ):
                yield set_index, matched_probes + start

    def _grow(self, paths: list[np.ndarray]) -> _Node:
        """Build the trie by sorting the paths and splitting ranges where adjacent paths diverge."""
        order = np.array(
            sorted(range(len(paths)), key=lambda index: paths[index].tobytes())
        )
        paths = [paths[index] for index in order]
        lengths = np.array([len(path) for path in paths])
        prefix_lengths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(paths)], int
        )

        roots = []
        stack = [(roots, 0, len(paths), 0)]
        while stack:
            siblings, start, stop, parent_depth = stack.pop()
            depth = prefix_lengths[start : stop - 1].min(initial=lengths[start])
            node = _Node(
                *_sparse_bitset(self._bit[paths[start][parent_depth:depth]]),
                last=paths[start][depth - 1] if depth else -1,
                longest_rest=lengths[start:stop].max() - depth,
                smallest=self._sizes[order[start:stop]].min(),
            )
            siblings.append(node)
            splits = (
                start + 1 + np.flatnonzero(prefix_lengths[start : stop - 1] == depth)
            )
            for low, high in pairwise([start, *splits.tolist(), stop]):
                if lengths[low] == depth:
                    node.ending.append(order[low])
                else:
                    stack.append((node.children, low, high, depth))
        return roots[0]

    def _walk(
        self, ranks: np.ndarray, probes: np.ndarray, sizes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        bits = self._bit[ranks]
        probe_bitsets = np.zeros((self._n_words, len(sizes)), np.uint64)
        np.add.at(
            probe_bitsets.ravel(), (bits >> 6) * len(sizes) + probes, _bit_masks(bits)
        )
        # Sorted (probe, rank) keys let a binary search count a probe's elements after a given rank.
        probe_keys = probes * len(self._known) + ranks
        ends = np.cumsum(np.bincount(probes, minlength=len(sizes)))

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return (100 + percent) * overlap >= percent * (sizes[active] + size)

        stack = [(self._root, np.arange(len(sizes)), np.zeros(len(sizes), np.int64))]
        while stack:
            node, active, overlap = stack.pop()
            shared_bits = (
                probe_bitsets[node.words].take(active, axis=1) & node.masks[:, None]
            )
            overlap = overlap + np.bitwise_count(shared_bits).sum(
                axis=0, dtype=np.int64
            )
            for set_index in node.ending:
                yield set_index, active[
                    meets_threshold(overlap, active, self._sizes[set_index])
                ]
            if node.children:
                suffix_starts = np.searchsorted(
                    probe_keys, active * len(self._known) + node.last, side="right"
                )
                max_overlap = overlap + np.minimum(
                    ends[active] - suffix_starts, node.longest_rest
                )
                can_match = meets_threshold(max_overlap, active, node.smallest)
                if can_match.any():
                    active, overlap = active[can_match], overlap[can_match]
                    stack.extend((child, active, overlap) for child in node.children)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length


def _bit_masks(bits: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (bits & 63).astype(np.uint64)


def _sparse_bitset(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = np.sort(bits)
    word_starts = np.flatnonzero(np.diff(bits >> 6, prepend=-1))
    return bits[word_starts] >> 6, np.bitwise_or.reduceat(_bit_masks(bits), word_starts)
