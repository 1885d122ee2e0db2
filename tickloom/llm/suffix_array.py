"""Two-stage suffix sorting (Itoh and Tanaka, 1999) and the longest common prefix (LCP) array.

Only S-type suffixes (those smaller than their successors) are sorted by comparison. Each L-type
suffix is one byte followed by a smaller suffix, so its rank is induced by scanning the first-byte
buckets.

Suffixes are ordered by their first ``depth`` bytes. This is sufficient to find repeats of that
length and bounds the comparison cost of longer repeats.
"""

import numpy as np

from tickloom.llm.arrays import (
    sliding_byte_view,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)


class SuffixArray:
    """Suffix array of ``data`` for the ascending positions ``starts``, stored in ``order``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, depth: int):
        self._depth = depth
        self._text = np.concatenate([data, np.full(depth + 16, 0xFF, np.uint8)])
        self._heads = sliding_byte_view(self._text, f"S{depth}")

        positions, is_s_type = self._classify(starts, len(data))
        order = self._induce(
            self._sort_directly(positions[is_s_type]), positions[~is_s_type]
        )
        is_requested = np.zeros(len(self._text), bool)
        is_requested[starts] = True
        self.order = order[is_requested[order]]

    def common_prefixes(self) -> np.ndarray:
        """Return each suffix's LCP length with its predecessor in ``order``, up to ``depth``."""
        prefixes = self._heads[self.order].view(np.uint8).reshape(-1, self._depth)
        is_mismatch = np.ones((len(prefixes), self._depth + 1), bool)
        np.not_equal(prefixes[1:], prefixes[:-1], out=is_mismatch[1:, :-1])
        return is_mismatch.argmax(axis=1)

    def _classify(
        self, starts: np.ndarray, n_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the requested positions plus those needed to induce them, and an S-type mask."""
        text = self._text[: n_bytes + 1]
        is_s_type = np.append(text[:-1] < text[1:], True)
        ties = np.flatnonzero(text[:-1] == text[1:])
        runs = run_offsets(ties - np.arange(len(ties)))
        is_s_type[ties] = np.repeat(is_s_type[ties[runs[1:] - 1] + 1], np.diff(runs))

        is_needed = np.zeros(len(text), bool)
        is_needed[starts] = True
        unresolved = starts[~is_needed[starts + 1] & ~is_s_type[starts]]
        lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
        next_lms, first_indices = np.unique(
            lms_positions[np.searchsorted(lms_positions, unresolved)], return_index=True
        )
        is_needed[
            concat_ranges(
                unresolved[first_indices] + 1, next_lms - unresolved[first_indices]
            )
        ] = True
        positions = np.flatnonzero(is_needed)
        return positions, is_s_type[positions]

    def _sort_directly(self, positions: np.ndarray) -> np.ndarray:
        """Stage one: sort by the first eight bytes as an integer, then merge-sort the few ties."""
        sort_keys = sliding_byte_view(self._text, ">u8")[positions].astype(np.uint64)
        order = positions[np.argsort(sort_keys)]
        return order[np.argsort(self._heads[order], kind="stable")]

    def _induce(self, s_suffixes: np.ndarray, l_suffixes: np.ndarray) -> np.ndarray:
        """Stage two: scan buckets in order, appending each L-type predecessor to its bucket."""
        text = self._text
        is_l_type = np.zeros(len(text), bool)
        is_l_type[l_suffixes] = True
        s_offsets = lengths_to_offsets(np.bincount(text[s_suffixes], minlength=256))
        l_offsets = lengths_to_offsets(np.bincount(text[l_suffixes], minlength=256))
        induced = np.empty_like(l_suffixes)
        write_offsets = l_offsets[:-1].copy()
        sorted_chunks = [s_suffixes[:0]]

        def scan(suffixes: np.ndarray) -> None:
            sorted_chunks.append(suffixes)
            predecessors = suffixes[is_l_type[suffixes - 1]] - 1
            first_bytes = text[predecessors]
            counts = np.bincount(first_bytes, minlength=256)
            induced[concat_ranges(write_offsets, counts)] = predecessors[
                np.argsort(first_bytes, kind="stable")
            ]
            write_offsets[:] += counts

        for byte in np.flatnonzero(np.diff(s_offsets + l_offsets)):
            read_offset = l_offsets[byte]
            while read_offset < write_offsets[byte]:
                pending = induced[read_offset : write_offsets[byte]]
                read_offset = write_offsets[byte]
                scan(pending)
            scan(s_suffixes[s_offsets[byte] : s_offsets[byte + 1]])
        return np.concatenate(sorted_chunks)
