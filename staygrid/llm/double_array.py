"""A double-array trie of byte strings (Aoe, 1989), built and traversed one level at a time.

A state is an index into the BASE and CHECK arrays. Its child for a byte is BASE[state] + byte,
provided that CHECK[child] == state. CHECK therefore also stores each state's parent.

Processing a level costs about the same for one key as for thousands. When few keys remain,
non-branching paths are therefore inserted in bulk and keys are traversed individually. This keeps
the runtime linear in the number of labels, even if a single key contains most of them.
"""

from collections.abc import Iterator

import numpy as np

ROOT = 0
NO_NODE = -1

_ALPHABET_SIZE = 256

# Number of free cells tried per batch when placing the first child of a branching state.
_MAX_ATTEMPTS = 64

# Number of labels, across all keys, to scan for the next branch.
_LOOKAHEAD = 4096

_SMALL_KEY_COUNT = 16


class DoubleArrayTrie:
    """A trie built from keys concatenated in `labels` and delimited by `offsets`."""

    def __init__(self, labels: np.ndarray, offsets: np.ndarray):
        self.base = np.zeros(1, np.int32)
        self.check = np.full(1, NO_NODE, np.int32)
        # Single children fill free cells from the left. Sibling groups never rescan dense regions.
        self._lone_from = self._siblings_from = ROOT + 1
        positions = offsets[:-1]
        ends = offsets[1:]
        states = np.full(len(offsets) - 1, ROOT)
        while (active := positions < ends).any():
            positions = positions[active]
            ends = ends[active]
            states = states[active]
            span = np.clip(_LOOKAHEAD // len(positions), 1, (ends - positions).min())
            states, n_inserted = self._extend(
                states, labels[positions[:, None] + np.arange(span)]
            )
            positions += n_inserted

    def walk(self, labels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the state after each label of each key, or NO_NODE from its first mismatch on."""
        path_states = np.full(len(labels), NO_NODE, np.int32)
        positions = offsets[:-1]
        ends = offsets[1:]
        states = np.full(len(offsets) - 1, ROOT)
        while (
            active := (positions < ends) & (states != NO_NODE)
        ).sum() > _SMALL_KEY_COUNT:
            positions = positions[active]
            ends = ends[active]
            states = states[active]
            cells = np.maximum(self.base[states] + labels[positions], ROOT)
            is_child = self.check.take(cells, mode="clip") == states
            path_states[positions] = states = np.where(is_child, cells, NO_NODE)
            positions += 1
        for position, end, state in zip(
            positions[active], ends[active], states[active].tolist()
        ):
            suffix_states = np.fromiter(
                self._follow(state, labels[position:end].tobytes()), np.int32
            )
            path_states[position : position + len(suffix_states)] = suffix_states
        return path_states

    def ancestors(self, states: np.ndarray, steps: int) -> np.ndarray:
        """Return each state's ancestor `steps` levels up. States must be at least that deep."""
        for _ in range(steps):
            states = self.check[states]
        return states

    def _follow(self, state: int, labels: bytes) -> Iterator[int]:
        base = memoryview(self.base)
        check = memoryview(self.check)
        for label in labels:
            cell = base[state] + label
            if not 0 <= cell < len(check) or check[cell] != state:
                return
            yield (state := cell)

    def _extend(
        self, states: np.ndarray, lookahead: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Insert the `lookahead` labels up to the next branch, or the branch itself if it is first.

        Returns the new state of each key and the number of labels consumed.
        """
        if lookahead.shape[1] > 1:
            leaves, first_indices, leaf_indices = np.unique(
                states, return_index=True, return_inverse=True
            )
            is_branch = (lookahead != lookahead[first_indices[leaf_indices]]).any(
                axis=0
            )
            if length := np.append(is_branch, True).argmax():
                return (
                    self._add_chains(leaves, lookahead[first_indices, :length])[
                        leaf_indices
                    ],
                    length,
                )
        labels = lookahead[:, 0].astype(np.int64)
        self._add_children(
            *np.divmod(np.unique(states * _ALPHABET_SIZE + labels), _ALPHABET_SIZE)
        )
        return self.base[states] + labels, 1

    def _add_children(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Allocate cells for distinct edges, which must be sorted by parent and label."""
        _, starts, counts = np.unique(parents, return_index=True, return_counts=True)
        for start, count in zip(starts[counts > 1], counts[counts > 1]):
            siblings = labels[start : start + count]
            self.base[parents[start]] = base = self._room_for(siblings)
            self.check[base + siblings] = parents[start]
        if len(single_child_edges := starts[counts == 1]):
            self._add_chains(
                parents[single_child_edges], labels[single_child_edges, None]
            )

    def _add_chains(self, leaves: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Append a row of labels to each leaf as a non-branching path and return the new leaves."""
        cells = self._free_cells(self._lone_from, labels.size).reshape(labels.shape)
        parents = np.column_stack([leaves, cells[:, :-1]])
        self.base[parents], self.check[cells] = cells - labels, parents
        self._lone_from = cells[-1, -1] + 1
        return cells[:, -1]

    def _room_for(self, siblings: np.ndarray) -> int:
        """Find a base offset at which the cells for all sibling labels are free."""
        while True:
            candidates = self._free_cells(
                max(self._siblings_from, self._lone_from), _MAX_ATTEMPTS
            )
            bases = candidates - siblings[0]
            fits = (self.check[bases[:, None] + siblings] == NO_NODE).all(axis=1)
            self._siblings_from = (
                candidates[fits.argmax()] if fits.any() else candidates[-1] + 1
            )
            if fits.any():
                return bases[fits.argmax()]

    def _free_cells(self, start: int, count: int) -> np.ndarray:
        """Return the first `count` free cells at or after `start`.

        Grows the arrays to leave at least `_ALPHABET_SIZE` cells after the last one.
        """
        span = 2 * count
        while True:
            if (shortfall := start + span + _ALPHABET_SIZE - len(self.check)) > 0:
                pad_width = (0, max(shortfall, len(self.check) // 2))
                self.base = np.pad(self.base, pad_width)
                self.check = np.pad(self.check, pad_width, constant_values=NO_NODE)
            free = np.flatnonzero(self.check[start : start + span] == NO_NODE)
            if len(free) >= count:
                return start + free[:count]
            span *= 2
