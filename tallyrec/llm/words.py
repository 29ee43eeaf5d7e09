"""Vectorized word hashing, shingling and MinHash signatures for batches of texts.

A word is a sequence of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
Words and word n-grams are represented by 64-bit hashes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyrec.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
    segment_sums,
    text_bytes,
)

SHINGLE_WORDS = 5
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class Hashes(NamedTuple):
    """Hashes for a batch of texts, stored as a flat array with per-text offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in a batch of UTF-8 texts."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    mid_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~mid_word[:-1]),
        np.flatnonzero(is_word_byte & ~mid_word[1:]) + 1,
    )


def word_hashes(texts: pa.Array, fold_case: bool = True) -> Hashes:
    """Hash the words of each text in order. ``fold_case`` lowercases ASCII letters first. Null texts have no words."""
    data, offsets = text_bytes(pc.ascii_lower(texts) if fold_case else texts)
    starts, ends = word_bounds(data, offsets)
    lengths = ends - starts
    # Read each word in 8-byte blocks, shifting any bytes past the end of the word out of its last block.
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    block_counts = (lengths + 7) // 8
    block_offsets = lengths_to_offsets(block_counts)
    block_indices = ranges(0, block_counts)
    values = blocks[np.repeat(starts, block_counts) + 8 * block_indices]
    values[block_offsets[1:] - 1] <<= (8 * (8 * block_counts - lengths)).view(np.uint64)
    sums = segment_sums(
        mix64(values + block_indices.view(np.uint64) * GOLDEN_RATIO_64), block_offsets
    )
    return Hashes(
        mix64(sums + lengths.view(np.uint64)), np.searchsorted(starts, offsets)
    )


def _span_hashes(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial hash of each span of ``words``. Prefix sums make the cost independent of span length."""
    prefix = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * np.cumprod(np.full(len(words), GOLDEN_RATIO_64)), out=prefix[1:])
    return mix64(
        (prefix[starts + lengths] - prefix[starts])
        * np.cumprod(np.full(len(words), _GOLDEN_INVERSE))[starts]
    )


def ngram_hashes(words: Hashes, n: int) -> Hashes:
    """Hash every word n-gram of each text, in order."""
    counts = np.maximum(words.sizes - n + 1, 0)
    return Hashes(
        _span_hashes(words.values, ranges(words.offsets[:-1], counts), n),
        lengths_to_offsets(counts),
    )


def shingle_sets(texts: pa.Array, shingle_size: int = SHINGLE_WORDS) -> Hashes:
    """Return the distinct word shingle hashes of each text, in ascending order.

    A text with fewer than ``shingle_size`` words produces one shingle, or none if it has no words.
    """
    words = word_hashes(texts)
    lengths = np.clip(words.sizes, 1, shingle_size)
    counts = words.sizes - lengths + 1
    values = _span_hashes(
        words.values, ranges(words.offsets[:-1], counts), np.repeat(lengths, counts)
    )
    offsets = lengths_to_offsets(counts)
    for shingles in np.split(values, offsets[1:-1]):
        shingles.sort()
    distinct_indices = run_offsets(values, offsets_to_segment_ids(offsets))[:-1]
    return Hashes(values[distinct_indices], np.searchsorted(distinct_indices, offsets))


def min_hashes(sets: Hashes, num_permutations: int, seed: int) -> np.ndarray:
    """Compute MinHash signatures, one row per set. Rows for empty sets are filled with the maximum uint32 value.

    The permutations are ``a * x + b`` modulo 2^32 with odd ``a``. Their high bits, which determine the ordering, are
    the universal multiply-shift family of Dietzfelbinger et al. (1997).
    """
    coeffs = mix64(
        (np.arange(2 * num_permutations, dtype=np.uint64) + np.uint64(seed << 32 | 1))
        * GOLDEN_RATIO_64
    )
    keys = sets.values.astype(np.uint32)
    is_nonempty = sets.sizes > 0
    starts = sets.offsets[:-1][is_nonempty]
    permuted = np.empty_like(keys)
    min_values = np.empty((num_permutations, len(starts)), np.uint32)
    for row, (a, b) in zip(min_values, coeffs.astype(np.uint32).reshape(-1, 2)):
        np.multiply(keys, a | np.uint32(1), out=permuted)
        permuted += b
        np.minimum.reduceat(permuted, starts, out=row)
    signatures = np.full(
        (len(is_nonempty), num_permutations), np.iinfo(np.uint32).max, np.uint32
    )
    signatures[is_nonempty] = min_values.T
    return signatures
