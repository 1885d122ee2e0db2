"""Tests for suffix sorting and repeated-passage removal against brute-force references."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_by_key
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tickloom.llm.anchors import COUNT_BITS, Anchors
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.suffix_array import SuffixArray

pieces = st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"b" * 21, b"cba"])


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(pieces, max_size=40).map(b"".join), st.integers(1, 30), st.randoms())
def test_suffix_order_and_lcp_lengths_match_brute_force(data, depth, rng):
    sample_rate = rng.choice([0.2, 1])
    starts = [
        offset for offset in range(len(data) - depth + 1) if rng.random() <= sample_rate
    ]
    suffixes = SuffixArray(
        np.frombuffer(data, np.uint8), np.array(starts, np.int64), depth
    )
    prefixes = [data[offset : offset + depth] for offset in suffixes.order]
    assert sorted(suffixes.order) == starts
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *prefixes], prefixes, strict=False)
    ]
    assert suffixes.common_prefixes().tolist() == expected_lcp


def make_sample_texts():
    passage = generate_text("passage", 40)
    long_text = generate_text("long", 9000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 0, 60),
        "é" * 300,
        "abc" * 70,
        "z" * 101,
    ]
    texts += [
        f"{generate_text(n, n % 30)} {passage[: 60 + 5 * n]} {generate_text(-n, 9)}"
        for n in range(40)
    ]
    texts += [generate_text("copied", 50)] * 12 + [
        f"{passage} twice in one text {passage}"
    ]
    random.Random(2).shuffle(texts)
    return texts


@pytest.mark.parametrize("length, crowded_anchor", [(100, 4096), (100, 2), (17, 5)])
def test_remove_repeats_matches_brute_force(spark, length, crowded_anchor):
    texts = make_sample_texts()
    ids = random.Random(3).sample(range(-(10**12), 10**12), len(texts))
    result = remove_repeats(documents(spark, texts, ids=ids), length, crowded_anchor)
    assert collect_by_key(result, "doc_id") == remove_repeated_spans(
        dict(zip(ids, texts, strict=True)), length
    )


def test_periodic_text_yields_no_more_segments_than_prose():
    batch = pa.record_batch({"doc_id": [1], "text": ["ab" * 100_000]})
    (keys,) = Anchors(100).of_documents([batch])
    assert len(keys.key) < 200_000 * Anchors(100).per_byte
    assert (keys.detail % (1 << COUNT_BITS)).sum() == 200_000 - 99


def test_repeat_must_reach_min_length_within_one_document(spark):
    letters = "".join(random.Random(4).choices("abcdefgh", k=100))
    texts = [letters, f"({letters[:99]})", letters[:50], letters[50:], f"<{letters}>"]
    actual = collect_by_key(
        remove_repeats(documents(spark, texts).coalesce(1)), "doc_id"
    )
    assert [actual[n]["kept"].decode() for n in range(5)] == [*texts[:4], "<>"]
