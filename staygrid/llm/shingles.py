"""Compute word shingles of texts as 64-bit hashes."""

from itertools import pairwise

import numpy as np

from staygrid.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    filter_offsets,
    lengths_to_offsets,
    ranges,
    chunk_slices,
)

# Hash texts in chunks of this many bytes so the working arrays stay in the CPU cache.
_CHUNK_BYTES = 1 << 18

# Masks that keep the first 0 to 8 bytes of a little-endian word.
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def compute_shingle_sets(
    texts: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each UTF-8 text as flattened hashes and offsets.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than `width` words produces a single shingle of all its words, or none if it has no words.
    """
    hashes = [np.empty(0, np.uint64)]
    sizes = [np.empty(0, np.int64)]
    for chunk in chunk_slices(
        np.array([len(text) + 1 for text in texts]), _CHUNK_BYTES
    ):
        shingles, offsets = _deduplicate_per_row(
            *_hash_shingles(*_hash_words(texts[chunk]), width)
        )
        hashes.append(shingles)
        sizes.append(np.diff(offsets))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(sizes))


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    codes = np.frombuffer(data, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    starts, stops = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T

    # A word's hash is the sum over its 8-byte chunks, each mixed with its distance from the end.
    n_chunks = (stops - starts + 7) >> 3
    chunk_starts = ranges(starts, n_chunks, step=8)
    remaining_bytes = np.repeat(stops, n_chunks) - chunk_starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunks = uint64_view[chunk_starts] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    chunk_hashes = mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(chunk_hashes)])

    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return np.diff(prefix_sums[lengths_to_offsets(n_chunks)]), np.diff(
        np.searchsorted(starts, text_starts)
    )


def _hash_shingles(
    word_hashes: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's sliding windows of `width` words, zero-padding the end of short texts."""
    padded_offsets = lengths_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[ranges(padded_offsets[:-1], n_words)] = word_hashes
    windows = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        windows *= GOLDEN_GAMMA
        windows += padded[shift : shift + len(windows)]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    return mix64(windows[ranges(padded_offsets[:-1], counts)]), lengths_to_offsets(
        counts
    )


def _deduplicate_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], filter_offsets(is_first[:-1], offsets)
