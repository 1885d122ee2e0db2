"""Test BPE encoding against the ``tokenizers`` library, and encode/decode round trips."""

import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tickloom.errors import InputError
from tickloom.llm import bpe
from tickloom.llm.vocabulary import Vocabulary
from tickloom.sources.tables import create_literal_df

TEXT_FRAGMENTS = [
    *"aab1!' \n\t",
    "  ",
    "'s",
    "'ll",
    "é",
    "漢",
    "🙂",
    " ",
    "　",
    "<|endoftext|>",
    "<",
]
runs = st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 301]))
edge_case_texts = st.lists(runs, max_size=40).map(
    lambda pairs: "".join(p * n for p, n in pairs)
)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(edge_case_texts | st.text(), max_size=4))
@example(["\n\n", "0", "end.\n\n", "", "Next", " ", "x"])
def test_batch_encoding_matches_per_text_encoding(vocabulary, library_ids, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(
        map(library_ids, texts)
    )
    assert vocabulary.decode(ids, offsets) == texts


@settings(max_examples=100, deadline=None, database=None)
@given(edge_case_texts, st.integers(20, 600))
def test_merged_leaves_match_unsplit_encoding(
    vocabulary, library_ids, text, leaf_bytes
):
    leaves = [
        vocabulary.encode_text(leaf) for leaf in bpe.split_into_leaves(text, leaf_bytes)
    ]
    assert bpe.merge_encodings(vocabulary, leaves).tolist() == library_ids(text)


def test_merge_handles_boundary_that_shifts_later_tokens(vocabulary, library_ids):
    leaves = [
        vocabulary.encode_text(leaf) for leaf in ("a" * 3001, "a" * 9000 + " end" * 500)
    ]
    assert bpe.merge_encodings(vocabulary, leaves).tolist() == library_ids(
        "a" * 12_001 + " end" * 500
    )


def test_long_whitespace_run_does_not_overflow_regex_engine(vocabulary):
    text = " " * 1_100_000 + "x"
    assert vocabulary.decode(*vocabulary.encode(pa.array([text]))) == [text]


def test_encode_decode_round_trips_all_rows(spark, vocabulary, library_ids):
    long_text = generate_text("long", 900)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        long_text + "!",
        long_text,
        "short",
        "short",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 50, None, 51, 51]
    docs = documents(spark, texts, ids=ids)
    expected = [
        (n, library_ids(text), text or "") for n, text in zip(ids, texts, strict=True)
    ]
    two_step_df = bpe.decode(bpe.encode(docs, vocabulary, leaf_bytes=700), vocabulary)
    for result in (
        two_step_df,
        bpe.encode(docs, vocabulary, leaf_bytes=700, decoded=True),
    ):
        actual = [tuple(row.values()) for row in collect_rows(result)]
        assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_decode_tolerates_invalid_token_ids(spark, vocabulary, library_ids):
    hello_ids = library_ids("hello")
    partial_char_ids = library_ids("🙂")[:1]
    rows = [
        (None, "old"),
        ([], "old"),
        ([*hello_ids, None, -1, 10**6], "old"),
        (partial_char_ids, "old"),
    ]
    decoded = bpe.decode(
        create_literal_df(spark, rows, "ids array<int>, text string"), vocabulary
    )
    assert [row["text"] for row in collect_rows(decoded)] == ["", "", "hello", "�"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InputError, match="not a plain byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
