"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyworth.llm.batches import (
    RaggedArray,
    sizes_to_offsets,
    from_binary,
    concat_ranges,
)

# Byte lookup tables for two tokenization rules: 1 marks a byte that can be part of a word.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
NOT_PUNCTUATION = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def hash_words(texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> RaggedArray:
    """Hash each word of each text, preserving word order."""
    content = from_binary(texts)
    data = content.values.tobytes()
    in_word = np.frombuffer(b"\0" + data.translate(word_bytes) + b"\0", bool)
    boundary = in_word[1:] != in_word[:-1]
    boundary[content.bounds] = True
    starts = np.flatnonzero(boundary & in_word[1:])
    ends = np.flatnonzero(boundary & in_word[:-1])

    # Read words in 8-byte chunks, hashing each chunk with its distance to the end of the word.
    n_chunks = (ends - starts + 7) >> 3
    chunk_starts = concat_ranges(starts, n_chunks, step=8)
    remaining = np.repeat(ends, n_chunks) - chunk_starts
    windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    chunks = windows[chunk_starts] << (np.maximum(8 - remaining, 0) << 3).view(
        np.uint64
    )
    prefix_sums = np.zeros(len(chunk_starts) + 1, np.uint64)
    np.cumsum(
        mix64(chunks + remaining.view(np.uint64) * _GOLDEN_RATIO_64),
        out=prefix_sums[1:],
    )
    return RaggedArray(
        np.diff(prefix_sums[sizes_to_offsets(n_chunks)]),
        np.searchsorted(starts, content.bounds),
    )


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of `width` words. Shorter texts yield one shingle, and empty texts none."""
    sizes = words.sizes
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(sizes))
    length = len(words.values) + (width - 1) * len(sizes)
    padded = np.zeros(length + width, np.uint64)
    padded[concat_ranges(starts, sizes)] = words.values
    rolling_hashes = padded[:length].copy()
    for offset in range(1, width):
        rolling_hashes *= _GOLDEN_RATIO_64
        rolling_hashes += padded[offset : offset + length]
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return RaggedArray(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), sizes_to_offsets(counts)
    )


def unique_per_row(rows: RaggedArray) -> RaggedArray:
    """Return the distinct values of each row in ascending order."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.bounds)
    for index in np.flatnonzero(rows.sizes > 1):
        sorted_rows.row(index).sort()
    is_first = np.ones(len(sorted_rows.values) + 1, bool)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[rows.bounds] = True
    indices = np.flatnonzero(is_first[:-1])
    return RaggedArray(
        sorted_rows.values[indices], np.searchsorted(indices, rows.bounds)
    )


def generate_minhash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd multipliers, each defining one MinHash permutation of the 32-bit integers."""
    counters = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix64(counters * _GOLDEN_RATIO_64).astype(np.uint32) | np.uint32(1)
