"""Content-defined anchors (minimizers) for matching duplicate windows of text.

A window's anchor is its fixed-length substring with the minimum hash. Identical windows have the
same anchor regardless of position, and adjacent windows usually share one. This splits a text
into segments, each a run of consecutive windows, with roughly one anchor per 35 bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import (
    MEGABYTE,
    Batches,
    split_batches_by_bytes,
    flatten,
    mix,
    sliding_byte_view,
    run_offsets,
)
from tickloom.llm.shared_keys import KeyOccurrences

# A segment's span within its text is packed as (start << COUNT_BITS) | window count.
COUNT_BITS = 16
# Windows hashed per chunk, sized so that intermediate arrays fit in the CPU cache.
_STEP = 1 << 15
_MAX_MERGED_WINDOWS = 64
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes (at least eight) at each start offset."""
    words = sliding_byte_view(data, "<u8")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = mix(hashes + words[offset:][starts])
    return hashes


@dataclass(frozen=True)
class Anchors:
    """Computes anchors for all sliding windows of ``window`` bytes."""

    window: int

    @property
    def length(self) -> int:
        """Anchor length in bytes: the largest power of two not exceeding half a window."""
        return 1 << (self.window // 2).bit_length() - 1

    @property
    def per_byte(self) -> float:
        """The expected number of segments per byte of text."""
        return 2 / (self.window - self.length + 2)

    def of_documents(self, batches: Batches) -> Iterator[KeyOccurrences]:
        """Yield the anchor hash, document id and packed span of each segment."""
        for batch in split_batches_by_bytes(batches, "text", 8 * MEGABYTE):
            (data, offsets), doc_ids = (
                flatten(batch["text"]),
                batch["doc_id"].to_numpy(),
            )
            chunk_starts = range(0, len(data) - self.window + 1, _STEP)
            if segments := [
                self._segments(data, offsets, start) for start in chunk_starts
            ]:
                keys, rows, spans = map(np.concatenate, zip(*segments, strict=True))
                yield KeyOccurrences(keys, doc_ids[rows], spans)

    def _segments(
        self, data: np.ndarray, offsets: np.ndarray, chunk_start: int
    ) -> tuple:
        """Return the anchor hash, row index and packed span of each segment in one chunk."""
        minimizers = self._lowest_hashes(
            data[chunk_start : chunk_start + _STEP + self.window - 1]
        )
        chunk_stop = chunk_start + len(minimizers)
        text_starts = offsets[
            slice(*np.searchsorted(offsets, [chunk_start, chunk_stop]))
        ]
        boundaries = np.sort(
            np.concatenate([run_offsets(minimizers) + chunk_start, text_starts])
        )
        starts = boundaries[:-1]
        rows = np.searchsorted(offsets, starts, side="right") - 1
        counts = (
            np.minimum(boundaries[1:], offsets[rows + 1] - self.window + 1) - starts
        )
        starts = starts[counts > 0]
        rows = rows[counts > 0]
        counts = counts[counts > 0]
        anchor_starts = chunk_start + (
            minimizers[starts - chunk_start] & 0xFFFFFFFF
        ).astype(np.int64)
        keys = hash_strings(data, anchor_starts, self.length)

        # Periodic text repeats the same anchor every few bytes. Merge those segments, but keep
        # the first separate so that the anchor is still detected as a duplicate.
        is_first = np.zeros(len(keys), bool)
        is_first[run_offsets(keys, rows)[:-1]] = True
        run_starts = run_offsets(keys, rows, is_first, starts // _MAX_MERGED_WINDOWS)[
            :-1
        ]
        spans = (starts - offsets[rows])[run_starts] << COUNT_BITS | np.add.reduceat(
            counts, run_starts
        )
        return keys[run_starts], rows[run_starts], spans

    def _lowest_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash (high 32 bits) and its leftmost position (low 32)."""
        hashes = sliding_byte_view(data, "<u8") * _HASH_MULTIPLIER
        width = 8
        while width < self.length:
            hashes = ((hashes[:-width] >> 29) + hashes[width:]) * _HASH_MULTIPLIER
            width *= 2
        minimizers = hashes & 0xFFFFFFFF00000000 | np.arange(
            len(hashes), dtype=np.uint64
        )
        n_candidates = self.window - self.length + 1
        width = 1
        while width < n_candidates:
            shift = min(width, n_candidates - width)
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            width = width + shift
        return minimizers
