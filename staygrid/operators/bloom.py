"""A DataFrame-backed Bloom filter for pre-filtering rows against a large key set before a shuffle.

Each key hashes to a block of eight 64-bit words and sets one bit in each (Putze, Sanders and
Singler, 2007). Only non-empty blocks are stored, so the table is small for few keys and never
exceeds MAX_BLOCKS rows, which makes it safe to broadcast. Building the filter takes one
aggregation and probing it takes one hash lookup, both in generated code.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from staygrid.storage.scratch import save_step

# 32 MiB of bits. With 25 million keys, the false positive rate is about 1%.
MAX_BLOCKS = 1 << 19

# At this load, the false positive rate is below 0.1%.
KEYS_PER_BLOCK = 32

_WORD_COLUMNS = tuple(f"_bloom_word{i}" for i in range(8))


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with few false positives and no false negatives, even for nulls."""

    blocks: DataFrame
    n_blocks: int
    key_types: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, *keys: str, n_keys: int | None = None) -> "BloomFilter":
        """Build a filter from the key columns and save it to storage that survives executor loss.

        If given, the approximate key count `n_keys` is used to avoid oversizing the filter.
        """
        n_blocks = (
            MAX_BLOCKS
            if n_keys is None
            else min(n_keys // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        )
        hashes = df.select(xxhash64(*keys).alias("hash"))
        block = expr(f"{_block('hash', n_blocks)} AS _bloom_block")
        words = (
            expr(f"bit_or(1L << {bit}) AS {word}")
            for word, bit in _bit_position_exprs("hash").items()
        )
        key_types = tuple(dtype for _, dtype in df.select(*keys).dtypes)
        return cls(save_step(hashes.groupBy(block).agg(*words)), n_blocks, key_types)

    def keep(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return (
            self.mark(df, "_bloom_passes", *keys)
            .filter("_bloom_passes")
            .drop("_bloom_passes")
        )

    def mark(self, df: DataFrame, name: str, *keys: str) -> DataFrame:
        """Add a boolean column `name` that is false if the key is definitely not in the filter."""
        return (
            df.withColumn("_bloom_hash", expr(self._hash(keys)))
            .withColumn("_bloom_block", expr(_block("_bloom_hash", self.n_blocks)))
            .join(broadcast(self.blocks), "_bloom_block", "left")
            .withColumn(name, expr(_all_bits_set_expr("_bloom_hash")))
            .drop("_bloom_hash", "_bloom_block", *_WORD_COLUMNS)
        )

    def _hash(self, keys: tuple[str, ...]) -> str:
        """Hash the probe keys, cast to the build-side types because hashes are type-dependent."""
        typed_keys = zip(keys, self.key_types, strict=True)
        return f"xxhash64({', '.join(f'try_cast(`{key}` AS {dtype})' for key, dtype in typed_keys)})"


def _block(key_hash: str, n_blocks: int) -> str:
    # Rehash so that the block index is independent of the bit positions within the block.
    return f"pmod(xxhash64({key_hash}), {n_blocks})"


def _bit_position_exprs(key_hash: str) -> dict[str, str]:
    return {
        word: f"int(({key_hash} >> {6 * i}) & 63)"
        for i, word in enumerate(_WORD_COLUMNS)
    }


def _all_bits_set_expr(key_hash: str) -> str:
    combined_bits = " & ".join(
        f"({word} >> {bit})" for word, bit in _bit_position_exprs(key_hash).items()
    )
    return f"({combined_bits} & 1) <=> 1"
