"""Detect and redact credentials using known patterns and randomness tests.

Passing randomness tests is weak evidence for a short string, so thresholds are calibrated by
length. Words from the corpus, joined in CamelCase, serve as decoys (known negatives). Each length
class uses the most lenient threshold whose false discovery rate, estimated from the decoy pass
rate, does not exceed the target (Benjamini and Hochberg, 1995).

The first pass over the corpus aggregates two small histograms, and the second scans for secrets.
No text is shuffled.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    MEGABYTE,
    Batches,
    split_batches_by_bytes,
    flatten,
    lengths_to_offsets,
    concat_ranges,
)
from tickloom.llm.frames import (
    select_id_and_text,
    set_default_arrow_batch_size,
    text_or_empty,
)
from tickloom.llm.randomness import MAX_FIT_STATISTIC, compute_fit_statistics

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
# Inclusive lower bound of each candidate length class.
LENGTH_CLASSES = (20, 24, 32, 48, 64)
CANDIDATE_CHARACTER = r"[A-Za-z0-9+/_-]"
CANDIDATE_PATTERN = rf"({CANDIDATE_CHARACTER}{{{LENGTH_CLASSES[0]},}})={{0,2}}"
FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[REDACTED]"

_WORD_OR_NUMBER = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_KINDS = (*PATTERNS, RANDOM_KIND)
# Number of histogram bins below MAX_FIT_STATISTIC; one extra overflow bin holds all other scores.
_N_SCORE_BINS = 37
_HISTOGRAM_SHAPE = (2, len(LENGTH_CLASSES), _N_SCORE_BINS + 1)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    """A secret's kind and code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` of each row, sorted by start and then by kind.

    Each pattern's matches are leftmost and non-overlapping. A span covers the whole match, so an
    assignment span includes the key name. A random string is reported unless a single pattern span
    already covers it. Null text yields no spans.
    """
    bin_thresholds = calibrate(docs, false_discovery_rate)

    def scan(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", 4 * MEGABYTE):
            spans = pa.array(_find_spans(batch["text"], bin_thresholds), _SPANS_TYPE)
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    schema = "doc_id bigint, spans array<struct<kind: string, start: int, end: int>>"
    return select_id_and_text(docs).mapInArrow(scan, schema)


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Replace secrets in ``text`` with a placeholder, preserving all rows, columns and nulls.

    Overlapping spans share one placeholder. For assignments, only the value is redacted.
    """
    bin_thresholds = calibrate(docs, false_discovery_rate)
    text_index = docs.columns.index("text")

    def redact(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", 4 * MEGABYTE):
            texts = batch["text"]
            spans = _find_spans(texts.fill_null(""), bin_thresholds, values_only=True)
            redacted = map(_redact_text, texts.to_pylist(), spans)
            yield batch.set_column(text_index, "text", pa.array(redacted, texts.type))

    return docs.mapInArrow(redact, docs.schema)


def calibrate(docs: DataFrame, false_discovery_rate: float) -> np.ndarray:
    """Return the highest score bin that counts as random per length class, or -1 if none does."""
    set_default_arrow_batch_size(docs.sparkSession)
    bin_counts = docs.select(text_or_empty()).mapInArrow(
        _build_score_histogram, "cell bigint, count bigint"
    )
    histogram = np.zeros(_HISTOGRAM_SHAPE)
    for flat_index, count in bin_counts.groupBy("cell").agg(F.sum("count")).collect():
        histogram.flat[flat_index] = count
    return select_bin_thresholds(*histogram, false_discovery_rate)


def select_bin_thresholds(
    candidates: np.ndarray, decoys: np.ndarray, max_fdr: float
) -> np.ndarray:
    """Return each histogram row's last bin with estimated false discovery rate <= ``max_fdr``."""
    n_passing = candidates.cumsum(axis=1)
    decoy_pass_rates = decoys.cumsum(axis=1) / np.maximum(
        decoys.sum(axis=1, keepdims=True), 1
    )
    is_within_fdr = (decoy_pass_rates * n_passing[:, -1:] <= max_fdr * n_passing)[
        :, :-1
    ]
    return np.where(is_within_fdr, np.arange(is_within_fdr.shape[1]), -1).max(axis=1)


def _build_score_histogram(batches: Batches) -> Batches:
    histogram = np.zeros(_HISTOGRAM_SHAPE, np.int64)
    for batch in split_batches_by_bytes(batches, "text", MEGABYTE // 4):
        _, candidates = _extract_candidates(batch["text"])
        for counts, strings in zip(
            histogram, (candidates, _generate_decoys(batch["text"])), strict=True
        ):
            np.add.at(counts, _bin_by_length_and_score(*strings), 1)
    yield pa.record_batch(
        {"cell": np.flatnonzero(histogram), "count": histogram[histogram > 0]}
    )


def _find_spans(
    texts: pa.Array, bin_thresholds: np.ndarray, values_only: bool = False
) -> list[list[Span]]:
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row, match in _find_matches(texts, pattern):
            start, end = match.span(match.re.groups)
            if end - start >= min_length:
                spans[row].append(
                    Span(kind, start if values_only else match.start(), end)
                )
    matches, strings = _extract_candidates(texts)
    length_classes, score_bins = _bin_by_length_and_score(*strings)
    for index in np.flatnonzero(score_bins <= bin_thresholds[length_classes]):
        row, match = matches[index]
        spans[row].append(Span(RANDOM_KIND, *match.span()))
    return [
        list(_sort_and_filter_spans(row_spans)) if row_spans else row_spans
        for row_spans in spans
    ]


def _sort_and_filter_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, _KINDS.index(span.kind))):
        if span.kind != RANDOM_KIND or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _redact_text(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts.append(text[max_end : span.start])
        max_end = max(max_end, span.end)
    return PLACEHOLDER.join([*parts, text[max_end:]])


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Prefilter rows with Arrow's linear-time regex engine, then locate matches in Python."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _extract_candidates(texts: pa.Array) -> tuple[list, tuple[np.ndarray, np.ndarray]]:
    """Extract long strings of credential characters, excluding plain words and numbers."""
    all_matches = _find_matches(texts, CANDIDATE_PATTERN)
    matches = [
        (row, match)
        for row, match in all_matches
        if not _WORD_OR_NUMBER.fullmatch(match[1])
    ]
    return matches, flatten(pa.array([match[1] for _, match in matches], pa.string()))


def _generate_decoys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Build CamelCase decoys per text and length class from words too short to be candidates."""
    is_allowed = np.array(
        [bool(re.match(CANDIDATE_CHARACTER, chr(byte))) for byte in range(256)]
    )
    data, offsets = flatten(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    edges = np.flatnonzero(np.diff(is_allowed[data], prepend=False))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    lengths = lengths * (lengths < LENGTH_CLASSES[0])
    word_offsets = lengths_to_offsets(lengths)
    first_words = np.searchsorted(starts, offsets)
    n_decoy_sets = np.diff(word_offsets[first_words]) // sum(LENGTH_CLASSES)
    usable_ends = word_offsets[first_words[:-1]] + n_decoy_sets * sum(LENGTH_CLASSES)
    lengths = np.clip(
        np.repeat(usable_ends, np.diff(first_words)) - word_offsets[:-1], 0, lengths
    )

    capitalised = data.copy()
    capitalised[starts[data[starts] >= ord("a")]] -= ord("a") - ord("A")
    return capitalised[concat_ranges(starts, lengths)], lengths_to_offsets(
        np.tile(LENGTH_CLASSES, n_decoy_sets.sum())
    )


def _bin_by_length_and_score(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    length_classes = np.searchsorted(LENGTH_CLASSES, np.diff(offsets), side="right") - 1
    score_bins = (
        np.minimum(compute_fit_statistics(data, offsets) / MAX_FIT_STATISTIC, 1)
        * _N_SCORE_BINS
    )
    return length_classes, score_bins.astype(np.int64)
