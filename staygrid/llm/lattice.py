"""Locality-sensitive hashing (LSH) of unit vectors with the E8 lattice (Jegou et al., 2008).

E8 is the set of 8-dimensional points whose coordinates are all integers or all half-integers and
have an even sum. Its Voronoi cells are much rounder than cubes, so nearby vectors collide more
often, and the nearest lattice point can be found by rounding.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from staygrid.llm.arrays import mix64

# Offsets from an E8 point to its 240 nearest neighbours, whose cells share a face with its own.
NEIGHBOUR_OFFSETS = np.array(
    [offset for offset in product((-1, 0, 1), repeat=8) if offset.count(0) == 6]
    + [offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0]
)

_VECTORS_PER_BATCH = 16

# Filtering out this many false positives costs about as much as decoding and shuffling one cell.
CANDIDATES_PER_CELL = 16

_EXTRA_POINTS = np.arange(16)
_N_TRIALS = 8192
_N_DISTANCE_BINS = 16


def cosine_to_euclidean(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors, clamped above zero."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 1e-6))


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each row of 8 coordinates."""
    integer = _round_to_even_sum(points)
    half_integer = _round_to_even_sum(points - 0.5) + 0.5
    # The closer candidate lies on the same side of their midpoint as the input.
    integer_is_closer = (
        np.einsum(
            "ij,ij->i", 2 * points - integer - half_integer, integer - half_integer
        )
        >= 0
    )
    return np.where(integer_is_closer[:, None], integer, half_integer)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each row; if its sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero((rounded @ np.ones(8)).astype(np.int64) & 1)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_idx = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_idx] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_idx]
    )
    return rounded


def nearest_neighbour_offset(residuals: np.ndarray) -> np.ndarray:
    """Return the offset to the nearest adjacent cell for each residual from a lattice point."""
    return NEIGHBOUR_OFFSETS[(residuals @ NEIGHBOUR_OFFSETS.T).argmax(axis=1)]


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with `tables` hash tables, each keyed by `points` E8 points of 8 projections.

    A query probes the vector's own cell and, for each lattice point, the nearest adjacent cell. The
    defaults give about 98% recall at cosine 0.95 and 99.9% at 0.97, with a collision rate of about
    one in a million for orthogonal vectors. Each extra point cuts these false positives by a factor
    of about 40, and needs 50% more tables for the same recall. `fitted` tunes this trade-off.
    """

    tables: int = 24
    points: int = 5
    scale: float = 0.35
    seed: int = 0

    @classmethod
    def fitted(
        cls, sample: np.ndarray, n_vectors: int, min_cosine: float
    ) -> "LatticeHash":
        """Return the cheapest configuration for `n_vectors` unit vectors distributed like `sample`.

        Larger or more clustered datasets put more vectors in each cell, so they get more points.
        Tables are added so that recall at `min_cosine` matches the default recall at 0.95. The
        sample therefore affects only cost, not recall.
        """
        radius = cosine_to_euclidean(min_cosine)
        base = cls(scale=cls.scale * float(cosine_to_euclidean(0.95) / radius))
        point_counts = base.points + _EXTRA_POINTS
        log_miss_probs = np.log1p(-base._chances(radius, point_counts))
        table_counts = np.ceil(base.tables * (log_miss_probs[0] / log_miss_probs))

        distances = cosine_to_euclidean(
            (sample @ sample.T)[np.triu_indices(len(sample), 1)]
        )
        counts, edges = np.histogram(distances[distances > radius], _N_DISTANCE_BINS)
        collision_probs = [
            base._chances(midpoint, point_counts)
            for midpoint in (edges[:-1] + edges[1:]) / 2
        ]
        false_positives = (
            n_vectors * (counts / max(len(distances), 1)) @ collision_probs
        )
        best_idx = (
            table_counts * (point_counts + 2 + false_positives / CANDIDATES_PER_CELL)
        ).argmin()
        return replace(
            base, tables=int(table_counts[best_idx]), points=int(point_counts[best_idx])
        )

    def _chances(self, distance: float, point_counts: np.ndarray) -> np.ndarray:
        """Estimate the single-table collision probability at `distance` for each point count."""
        rng = np.random.default_rng(self.seed)
        queries = rng.uniform(0, 2, (_N_TRIALS, 8))
        nearest = nearest_point(queries)
        offsets = (
            nearest_point(queries + rng.normal(0, self.scale * distance, queries.shape))
            - nearest
        )
        p_same, p_probed = (
            (offsets == target).all(axis=1).mean()
            for target in (0, nearest_neighbour_offset(queries - nearest))
        )
        return p_same ** (point_counts - 1) * (p_same + point_counts * p_probed)

    def cells(self, unit_vectors: np.ndarray, probing: bool = False) -> np.ndarray:
        """Return 64-bit cell ids per vector and table: its own cell, then any probed cells."""
        n_projections = self.tables * self.points * 8
        rng = np.random.default_rng(self.seed)
        shift = rng.uniform(0, 2, n_projections)
        coefficients = rng.integers(1, 1 << 63, (self.tables, self.points, 8))
        # Drawn last and row by row, so that zero-padding a vector does not change its cells.
        projection = rng.normal(0, self.scale, (unit_vectors.shape[1], n_projections))

        def hash_points(points: np.ndarray) -> np.ndarray:
            doubled = (2 * points).astype(np.int64).reshape(-1, *coefficients.shape)
            return np.einsum("vtpc,tpc->vtp", doubled, coefficients)

        cell_ids = np.zeros(
            (len(unit_vectors), self.tables, 1 + self.points * probing), np.int64
        )
        for start in range(0, len(unit_vectors), _VECTORS_PER_BATCH):
            batch = slice(start, start + _VECTORS_PER_BATCH)
            projected = (unit_vectors[batch] @ projection + shift).reshape(-1, 8)
            nearest = nearest_point(projected)
            # The hash is linear, so a neighbour's hash is the cell's hash plus the offset's hash.
            if probing:
                cell_ids[batch, :, 1:] = hash_points(
                    nearest_neighbour_offset(projected - nearest)
                )
            cell_ids[batch] += hash_points(nearest).sum(axis=2, keepdims=True)
        cell_ids += np.arange(self.tables)[:, None]
        return mix64(cell_ids.view(np.uint64)).view(np.int64)
