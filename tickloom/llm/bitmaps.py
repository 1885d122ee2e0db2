"""Bitmap representation of sets, for computing pairwise intersection sizes."""

import numpy as np

from tickloom.llm.arrays import offsets_to_row_indices

_WORDS_PER_CHUNK = 1 << 16


def build_shared_item_bitmaps(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, with a bit for each item in two or more sets.

    Items unique to one set cannot be in an intersection, so omitting them keeps the counts exact.
    """
    _, item_indices, item_counts = np.unique(
        items, return_inverse=True, return_counts=True
    )
    is_shared = item_counts > 1
    shared_mask = is_shared[item_indices]
    bit_indices = (np.cumsum(is_shared) - 1)[item_indices[shared_mask]]
    bitmaps = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    word_indices = offsets_to_row_indices(offsets)[shared_mask] * bitmaps.shape[1] + (
        bit_indices >> 6
    )
    np.add.at(
        bitmaps.ravel(),
        word_indices,
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return bitmaps


def common_bits(bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits set in both bitmaps for each pair of row indices."""
    counts = np.empty(len(left), np.int64)
    chunk_size = _WORDS_PER_CHUNK // bitmaps.shape[1] + 1
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        intersection = bitmaps.take(left[chunk], axis=0) & bitmaps.take(
            right[chunk], axis=0
        )
        counts[chunk] = np.bitwise_count(intersection).sum(axis=1, dtype=np.uint32)
    return counts
