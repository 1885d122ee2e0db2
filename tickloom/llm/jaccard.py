"""Exact Jaccard similarity self-join of documents on their word shingles.

Signature trees find the matching pairs. To keep the trees small, a blocking step first groups
documents so that every similar pair shares at least one block:

1. Exact duplicates are reduced to one canonical document.
2. Shingle hashes are partitioned by value into parts. Two sets that differ in at most ``d``
   shingles differ in at most ``d`` parts, so they share one of their ``d + 1`` rarest parts.
   Each part combines several shingles, which keeps chance collisions rare at any corpus size.
3. Documents containing such a part are assigned to a block keyed by the first of their ids.

Most documents have no shared rare part and are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    MEGABYTE,
    Batches,
    binary_column,
    split_batches_by_bytes,
    split_batch_by_bytes,
    flatten,
    mix,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from tickloom.llm.frames import (
    broadcast_if_small,
    count_bytes,
    deduplicate_documents,
    exclude_documents,
)
from tickloom.llm.linking import (
    Pairs,
    connect_within_blocks,
    group_exact_duplicates,
    link_within_blocks,
    with_duplicate_counts,
    with_links,
)
from tickloom.llm.shared_keys import KeyOccurrences, find_shared_occurrences
from tickloom.llm.signature_tree import find_similar_pairs
from tickloom.llm.words import WORD_PATTERN, Words
from tickloom.sources.workspace import materialise

TILE_DOCUMENTS = 512
TILE_SHINGLES = 1 << 18

_MIN_PART_BITS = 6
_BYTES_PER_WORD = 6
# Low bits of a part's detail that store the scale. Higher bits store its document's spare count.
_SCALE_BITS = 6


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    A document is represented by the 64-bit hashes of its distinct shingles of ``shingle_words``
    words, with A-Z lowercased. A shorter text is one shingle; a text without words has no shingles
    and no links. Two documents are linked when their exact Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and ``n_links``
    counts direct links. Results are exact at any threshold; blocks stay small from about 0.7 up.
    """
    shingler = _build_shingler(shingle_words, threshold)
    texts, _, blocks = _generate_candidates(docs, shingler)
    shingle_sets = materialise(
        _build_shingle_sets(_flag_candidates(texts, blocks), shingler), "shingle-sets"
    )
    links = link_within_blocks(
        _build_block_members(shingle_sets, blocks, tile_documents), shingler.find_pairs
    )
    return with_links(shingle_sets, links).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Keep the smallest id in each :func:`similarity_classes` component, and rows with a null id.

    Links are not counted, which avoids pairwise comparison of large near-duplicate groups.
    """
    shingler = _build_shingler(shingle_words, threshold)
    texts, exact_duplicates, blocks = _generate_candidates(docs, shingler)
    shingle_sets = _build_shingle_sets(
        _flag_candidates(texts, blocks).where("is_wanted"), shingler
    )
    near_duplicates = connect_within_blocks(
        _build_block_members(shingle_sets, blocks, tile_documents), shingler.find_pairs
    )
    duplicate_ids = (
        exact_duplicates.where("id != original")
        .select("id")
        .union(near_duplicates.select("id"))
    )
    return exclude_documents(docs, duplicate_ids.withColumnRenamed("id", "doc_id"))


@dataclass(frozen=True)
class Shingler:
    """Executor-side operations for building and comparing shingle sets."""

    width: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        words, padding = Words(texts), self.width - 1
        n_words = np.diff(words.offsets)
        starts = lengths_to_offsets(n_words + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = words.hashes()
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for position in range(self.width):
            rolling_hashes *= 0x9E3779B97F4A7C15
            rolling_hashes += padded[position : position + len(rolling_hashes)]
        counts = np.maximum(n_words - padding, n_words > 0)
        shingles = mix(rolling_hashes[concat_ranges(starts[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        distinct_indices = run_offsets(shingles, offsets_to_row_indices(offsets))[:-1]
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def measure(self, batches: Batches) -> Batches:
        """Yield each document's shingle count, plus its shingle set if it is a candidate."""
        for batch in split_batches_by_bytes(batches, "text", MEGABYTE):
            shingles, offsets = self.sets(batch["text"])
            sizes = np.diff(offsets)
            is_candidate = batch["is_wanted"].is_valid().to_numpy(zero_copy_only=False)
            candidate_shingles = shingles[np.repeat(is_candidate, sizes)]
            yield (
                batch.select(["id", "original", "n_copies"])
                .append_column("n_shingles", pa.array(sizes))
                .append_column(
                    "payload",
                    binary_column(
                        candidate_shingles, lengths_to_offsets(sizes * is_candidate)
                    ),
                )
            )

    def part_keys(self, batches: Batches) -> Iterator[KeyOccurrences]:
        """Yield each set's part keys at its own scale and that of any larger set it could match."""
        for outer_batch in split_batches_by_bytes(batches, "text", 4 * MEGABYTE):
            occurrences = []
            for batch in split_batch_by_bytes(outer_batch, "text", MEGABYTE):
                shingles, offsets = self.sets(batch["text"])
                ids = batch["id"].to_numpy()
                sizes = np.diff(offsets)
                max_match_sizes = (
                    sizes * self.threshold.denominator // self.threshold.numerator
                )
                bits = self._part_bits(sizes)
                max_bits = self._part_bits(max_match_sizes)
                while (active := (bits <= max_bits) & (sizes > 0)).any():
                    active_shingles = shingles[np.repeat(active, sizes)]
                    occurrences.append(
                        self._parts(
                            active_shingles, sizes[active], ids[active], bits[active]
                        )
                    )
                    bits = bits + 1
            if occurrences:
                yield KeyOccurrences(
                    *map(np.concatenate, zip(*occurrences, strict=True))
                )

    def find_pairs(self, payloads: pa.ChunkedArray, n_first: int) -> Pairs:
        """Find similar pairs of shingle sets within one tile or between two tiles."""
        return find_similar_pairs(
            *flatten(payloads, np.uint64), n_first, self.threshold
        )

    def _most_differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between each set and any set it matches."""
        return sizes * self.threshold.denominator // self.threshold.numerator - sizes

    def _part_bits(self, sizes: np.ndarray) -> np.ndarray:
        """Return the scale: a hash prefix length in bits that gives more parts than can differ."""
        n_parts = 3 * self._most_differences(sizes) // 2
        return np.maximum(np.frexp(n_parts)[1], _MIN_PART_BITS).astype(np.int64)

    def _parts(
        self, shingles: np.ndarray, sizes: np.ndarray, ids: np.ndarray, bits: np.ndarray
    ) -> KeyOccurrences:
        """Return keys for each set's first non-empty parts: as many as can differ, plus spares.

        Two matching sets share more of these parts than either has spares, so each can later drop
        that many of its most frequent parts. This keeps boilerplate from creating large blocks.
        """
        offsets = lengths_to_offsets(sizes)
        salts = mix(bits.astype(np.uint64))
        part_ids = shingles >> np.repeat((64 - bits).astype(np.uint64), sizes)
        part_starts = run_offsets(part_ids, offsets_to_row_indices(offsets))[:-1]
        set_offsets = np.searchsorted(part_starts, offsets)
        n_required = self._most_differences(sizes) + 1
        n_emitted = np.minimum(
            np.diff(set_offsets), n_required + np.maximum((1 << bits) // 5, 32)
        )
        part_hashes = np.add.reduceat(shingles, part_starts)[
            concat_ranges(set_offsets[:-1], n_emitted)
        ]
        details = np.maximum(n_emitted - n_required, 0) << _SCALE_BITS | bits
        # Sets with too few non-empty parts can match without sharing one, so add a sentinel part.
        sparse_rows = np.flatnonzero(n_emitted < n_required)
        row_indices = np.concatenate(
            [np.repeat(np.arange(len(sizes)), n_emitted), sparse_rows]
        )
        keys = mix(np.pad(part_hashes, (0, len(sparse_rows))) + salts[row_indices])
        return KeyOccurrences(keys, ids[row_indices], details[row_indices])


def _build_shingler(shingle_words: int, threshold: float) -> Shingler:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingles need a word, and the threshold must lie in (0, 1]")
    return Shingler(shingle_words, Fraction(threshold).limit_denominator(1_000_000))


def _generate_candidates(
    docs: DataFrame, shingler: Shingler
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return texts with their canonical ids, exact duplicates, and the canonical texts' blocks."""
    texts = deduplicate_documents(docs).withColumnRenamed("doc_id", "id")
    fingerprint = F.unhex(F.sha2("text", 256)).alias("fingerprint")
    exact_duplicates = group_exact_duplicates(
        texts.where(F.col("text").rlike(WORD_PATTERN)).select("id", fingerprint)
    )
    n_bytes = count_bytes(texts)
    texts = with_duplicate_counts(texts, broadcast_if_small(exact_duplicates))
    blocks = materialise(
        _blocks(texts.where("id = original"), shingler, n_bytes), "blocks"
    )
    return texts, exact_duplicates, blocks


def _flag_candidates(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    candidates = broadcast_if_small(blocks.select("id", F.lit(True).alias("is_wanted")))
    return texts.join(candidates, "id", "left")


def _build_shingle_sets(texts: DataFrame, shingler: Shingler) -> DataFrame:
    return texts.mapInArrow(
        shingler.measure,
        "id bigint, original bigint, n_copies bigint, n_shingles bigint, payload binary",
    )


def _build_block_members(
    shingle_sets: DataFrame, blocks: DataFrame, tile_documents: int
) -> DataFrame:
    tile_share = F.greatest(
        F.col("n_shingles") / TILE_SHINGLES, F.lit(1 / tile_documents)
    )
    members = shingle_sets.join(blocks, "id").withColumn(
        "tile_share", F.least(tile_share, F.lit(1.0))
    )
    return materialise(members, "block-members")


def _blocks(canonical_docs: DataFrame, shingler: Shingler, n_bytes: int) -> DataFrame:
    """Return ``id`` and ``blocks`` for documents that share one of their rarest parts."""
    max_diff_ratio = min(max(1 / shingler.threshold - 1, 0.05), 1)
    estimated_parts = 2 * max_diff_ratio * n_bytes / _BYTES_PER_WORD
    shared_parts = find_shared_occurrences(
        canonical_docs.select("id", "text"), shingler.part_keys, estimated_parts
    )
    frequency_window = Window.partitionBy("doc_id", "detail").orderBy(
        F.desc("count"), "first_id"
    )
    return (
        shared_parts.drop("key")
        .repartition("doc_id")
        .withColumn("rank", F.row_number().over(frequency_window))
        .where(F.col("rank") > F.shiftright("detail", _SCALE_BITS))
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_set("first_id").alias("blocks"))
    )
