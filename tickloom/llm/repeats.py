"""Exact substring deduplication with suffix arrays, keeping the first occurrence.

All suffixes in the corpus are sharded by the anchor of their leading bytes, which co-locates
suffixes with a common prefix. Each shard is suffix-sorted in two stages, and adjacent suffixes
with a long common prefix are repeats. Three optimisations limit shard size and skew:

- Text whose anchor occurs only once cannot be a repeat and is not shuffled to a shard.
- Identical segments are deduplicated per batch; all but the first are marked as repeats up front.
- Windows with a hot anchor are partitioned individually, by a hash of all their bytes.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.anchors import COUNT_BITS, Anchors, hash_strings
from tickloom.llm.arrays import (
    MEGABYTE,
    Batches,
    binary_column,
    split_batches_by_bytes,
    flatten,
    list_column,
    mix,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    row_sums,
    run_offsets,
)
from tickloom.llm.frames import count_bytes, deduplicate_documents
from tickloom.llm.shared_keys import find_shared_occurrences
from tickloom.llm.suffix_array import SuffixArray
from tickloom.sources.workspace import materialise

SHARD_SUFFIXES = 100_000
HOT_ANCHOR_THRESHOLD = 4096

_SEGMENT_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), ("n_bytes", "i4")])
_MARKS_SCHEMA = "doc_id bigint, start int, end int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, crowded_anchor: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per document.

    Text is processed as UTF-8 bytes. A byte is removed if it lies in a substring of ``min_bytes``
    bytes that also occurs earlier: in a document with a smaller id, or at a lower offset in the
    same document. Occurrences may overlap and are matched against the original input. Spans are
    maximal runs of removed bytes, end exclusive. ``kept`` is binary because a span may end inside
    a multibyte character. Texts shorter than ``min_bytes`` are unchanged.
    """
    if not 16 <= min_bytes < 1 << COUNT_BITS:
        raise ValueError(f"min_bytes must lie between 16 and {(1 << COUNT_BITS) - 1}")
    texts = deduplicate_documents(docs)
    anchors = Anchors(min_bytes)
    shared_anchors = find_shared_occurrences(
        texts, anchors.of_documents, count_bytes(texts) * anchors.per_byte
    )
    is_hot = F.col("count") > crowded_anchor
    candidates = shared_anchors.groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "detail", is_hot.alias("is_crowded"))).alias(
            "segments"
        ),
        F.sum(F.col("detail") % (1 << COUNT_BITS)).alias("n_suffixes"),
    )
    candidates = materialise(candidates, "suspect-segments")
    n_suffixes = candidates.agg(F.sum("n_suffixes")).first()[0] or 1

    partitioner = _SegmentPartitioner(min_bytes, math.ceil(n_suffixes / SHARD_SUFFIXES))
    repeat_spans = (
        texts.join(candidates.drop("n_suffixes").hint("shuffle_hash"), "doc_id", "left")
        .mapInArrow(
            partitioner.deal,
            "shard bigint, segments binary, content binary, repeats binary",
        )
        .groupBy("shard")
        .applyInArrow(lambda shard: _mark_repeats(shard, min_bytes), _MARKS_SCHEMA)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("marks"))
    )
    return texts.join(repeat_spans.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _remove_marked_spans, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _SegmentPartitioner:
    """Extracts candidate segments from documents and packs them by shard."""

    window: int
    n_shards: int

    def deal(self, batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", 8 * MEGABYTE):
            (data, offsets), ids = flatten(batch["text"]), batch["doc_id"].to_numpy()
            rows, (keys, packed_ranges, is_hot) = _fields(batch["segments"])
            order = np.lexsort((packed_ranges, ids[rows]))
            starts = offsets[rows] + (packed_ranges >> COUNT_BITS)
            counts = packed_ranges % (1 << COUNT_BITS)
            n_splits = np.where(is_hot, counts, 1)
            for chunk in slice_by_size(n_splits[order] * self.window, 8 * MEGABYTE):
                chunk_idx = order[chunk]
                source_idx = np.repeat(chunk_idx, n_splits[chunk_idx])
                positions = concat_ranges(starts[chunk_idx], n_splits[chunk_idx])
                is_single_window = is_hot[source_idx]
                shard_keys = keys[source_idx].astype(np.uint64)
                shard_keys[is_single_window] = hash_strings(
                    data, positions[is_single_window], self.window
                )
                segments = np.empty(len(source_idx), _SEGMENT_DTYPE)
                segments["doc_id"], segments["start"] = (
                    ids[rows[source_idx]],
                    positions - offsets[rows[source_idx]],
                )
                segments["n_bytes"] = (
                    np.where(is_single_window, 1, counts[source_idx]) + self.window - 1
                )
                yield self._pack(
                    segments,
                    _extract_substrings(data, positions, segments["n_bytes"]),
                    shard_keys,
                )

    def _pack(
        self, segments: np.ndarray, content: pa.Array, shard_keys: np.ndarray
    ) -> pa.RecordBatch:
        """Pack ``segments`` by shard. They are in corpus order, so later duplicates are repeats."""
        encoded = content.dictionary_encode()
        first_idx = run_offsets(np.maximum.accumulate(encoded.indices.to_numpy()))[:-1]
        repeats = _merge_segments(np.delete(segments, first_idx))
        shards = (shard_keys[first_idx] % self.n_shards).astype(np.int64)
        repeat_shards = (
            mix(repeats["doc_id"].astype(np.uint64)) % self.n_shards
        ).astype(np.int64)
        used_shards = np.union1d(shards, repeat_shards)

        def group_by_shard(shard_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            order = np.argsort(shard_ids)
            return order, np.append(
                np.searchsorted(shard_ids[order], used_shards), len(shard_ids)
            )

        order, shard_offsets = group_by_shard(shards)
        repeat_order, repeat_offsets = group_by_shard(repeat_shards)
        data, offsets = flatten(encoded.dictionary.take(order))
        return pa.record_batch(
            {
                "shard": used_shards,
                "segments": binary_column(
                    segments.take(first_idx[order]), shard_offsets
                ),
                "content": binary_column(data, offsets[shard_offsets]),
                "repeats": binary_column(repeats.take(repeat_order), repeat_offsets),
            }
        )


def _mark_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Mark all but the earliest suffix in each run that shares a prefix of ``window`` bytes."""
    data, _ = flatten(shard["content"])
    segments, _ = flatten(shard["segments"], _SEGMENT_DTYPE)
    order = np.lexsort((segments["start"], segments["doc_id"]))
    positions = lengths_to_offsets(segments["n_bytes"])[order]
    segments = segments.take(order)
    data, offsets = flatten(_extract_substrings(data, positions, segments["n_bytes"]))

    suffixes = SuffixArray(
        data, concat_ranges(offsets[:-1], np.diff(offsets) - window + 1), window
    )
    run_starts = np.flatnonzero(suffixes.common_prefixes() < window)
    is_repeat = np.zeros(len(data), bool)
    is_repeat[suffixes.order] = True
    is_repeat[np.minimum.reduceat(suffixes.order, run_starts)] = False

    edges = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
    segment_idx = np.searchsorted(offsets, edges[::2], side="right") - 1
    repeats = segments.take(segment_idx)
    repeats["start"] += edges[::2] - offsets[segment_idx]
    repeats["n_bytes"] = edges[1::2] - edges[::2] + window - 1
    spans = np.concatenate([repeats, flatten(shard["repeats"], _SEGMENT_DTYPE)[0]])
    ends = spans["start"] + spans["n_bytes"]
    return pa.table(
        {"doc_id": spans["doc_id"].copy(), "start": spans["start"].copy(), "end": ends}
    )


def _remove_marked_spans(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", 4 * MEGABYTE):
        data, offsets = flatten(batch["text"])
        rows, (starts, ends) = _fields(batch["marks"])
        repeats = np.empty(len(rows), _SEGMENT_DTYPE)
        repeats["doc_id"], repeats["start"], repeats["n_bytes"] = (
            rows,
            starts,
            ends - starts,
        )
        spans = _merge_segments(repeats.take(np.argsort(offsets[rows] + starts)))
        rows, starts, lengths = (spans[name].copy() for name in _SEGMENT_DTYPE.names)
        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        cleaned_data = np.delete(data, concat_ranges(offsets[rows] + starts, lengths))
        cleaned_lengths = np.diff(offsets) - row_sums(lengths, span_offsets)
        bounds = pa.StructArray.from_arrays(
            [starts, starts + lengths], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": list_column(bounds, span_offsets),
                "kept": binary_column(
                    cleaned_data, lengths_to_offsets(cleaned_lengths)
                ),
            }
        )


def _merge_segments(segments: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent segments. The input must be in corpus order."""
    sizes = np.diff(run_offsets(segments["doc_id"]))
    starts = (np.repeat(np.arange(len(sizes)), sizes) << 32) + segments["start"]
    max_ends = np.maximum.accumulate(starts + segments["n_bytes"])
    first_idx = np.flatnonzero(starts > np.append(-1, max_ends)[:-1])
    merged = segments.take(first_idx)
    merged["n_bytes"] = np.maximum.reduceat(max_ends, first_idx) - starts[first_idx]
    return merged


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping byte ranges into a binary column."""
    max_length = int(lengths.max(initial=1))
    rows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, max_length)), max_length
    )[starts]
    return binary_column(
        rows[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def _fields(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Explode a list-of-structs column into parent row indices and one array per field."""
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return rows, [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]
