"""Splitting, counting and hashing of words delimited by ASCII whitespace."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    flatten,
    mix,
    sliding_byte_view,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def split_words(text: Column | str) -> Column:
    """Split a text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


class Words:
    """The words in a batch of texts, with A-Z lower-cased, stored in one flat byte array.

    ``offsets`` gives each text's range of word indices. Words are compared by 64-bit hashes.
    """

    def __init__(self, texts: pa.Array, separators: str = WHITE_SPACE):
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        data, text_offsets = flatten(
            pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        )
        normalised = np.frombuffer(
            data.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        is_space = normalised == ord(" ")
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - self._starts
        self._eight_bytes = sliding_byte_view(normalised, "<u8")
        self.offsets = np.searchsorted(self._starts, text_offsets)

    def hashes(self) -> np.ndarray:
        """Hash each full word in eight-byte blocks."""
        hashes = mix(self._read(self._starts, self._lengths)) + self._lengths.astype(
            np.uint64
        )
        long_indices = np.flatnonzero(self._lengths > 8)
        n_extra_blocks = (self._lengths[long_indices] - 1) >> 3
        word_indices = np.repeat(long_indices, n_extra_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_indices), n_extra_blocks)
        extra_blocks = self._read(
            self._starts[word_indices] + byte_offsets,
            self._lengths[word_indices] - byte_offsets,
        )
        hashes[long_indices] += row_sums(
            mix(extra_blocks ^ mix(byte_offsets.astype(np.uint64))),
            lengths_to_offsets(n_extra_blocks),
        )
        return mix(hashes)

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash each word's first ``n_bytes`` bytes (at most 8); 0 unless the word is longer."""
        return mix(
            self._read(self._starts, np.where(self._lengths > n_bytes, n_bytes, 0))
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
