"""A 48-byte sketch for testing whether two vectors may be within a given distance.

Each bit is the parity of a randomly shifted and quantized random projection (Boufounos and Rane,
2011). The probability that two vectors differ in a bit depends only on their distance. Unlike sign
bits, parity bits therefore remain discriminative when all vectors point in a similar direction.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import bit_count

SKETCH_WORDS = 6

# Standard deviation of the projected difference between vectors at distance `reach`, which flips
# one bit in five. One in a thousand such pairs exceeds MAX_HAMMING_DISTANCE. At twice the distance,
# all but one in a million do.
_DEVIATION = 0.25
MAX_HAMMING_DISTANCE = 101


@dataclass(frozen=True)
class ParitySketch:
    """Builds sketches that are `close` with high probability for vectors at most `reach` apart."""

    reach: float
    seed: int = 1

    def words(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Sketch each row as SKETCH_WORDS 64-bit integers. Trailing zero padding has no effect."""
        rng = np.random.default_rng(self.seed)
        shift = rng.uniform(0, 2, 64 * SKETCH_WORDS)
        projection = rng.normal(
            0, _DEVIATION / self.reach, (unit_vectors.shape[1], len(shift))
        )
        return np.packbits((unit_vectors @ projection + shift) % 2 >= 1, axis=1).view(
            np.int64
        )


def close(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Check whether sketches (words on the last axis) are within MAX_HAMMING_DISTANCE."""
    return (
        np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1)
        <= MAX_HAMMING_DISTANCE
    )


def sketches_are_close(left: Column, right: Column) -> Column:
    """Apply the Hamming distance check of `close` to two array columns."""
    return (
        sum(bit_count(left[i].bitwiseXOR(right[i])) for i in range(SKETCH_WORDS))
        <= MAX_HAMMING_DISTANCE
    )
