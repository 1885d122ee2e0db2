"""Distributed divide-and-conquer BPE encoding, and decoding.

Long texts are recursively split at the midpoint into leaves, which are encoded in separate tasks
and then merged bottom-up. Each merge re-encodes a window around the boundary, doubling it until
both ends match the existing tokens. A token depends only on its neighbours and a few surrounding
characters, so tokens outside the window are already correct, and the result is identical to
encoding the unsplit text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.llm.arrays import (
    MEGABYTE,
    Batches,
    split_batches_by_bytes,
    list_column,
    lengths_to_offsets,
    slice_by_size,
)
from tickloom.llm.frames import select_id_and_text
from tickloom.llm.vocabulary import Vocabulary

LEAF_BYTES = 32_768
# Tokens initially re-encoded on each side of a boundary. The outer half must match, which spans
# more characters than any special token or rule of the split pattern.
INITIAL_BOUNDARY_RADIUS = 128

ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_LEAF_SCHEMA = "doc_id bigint, digest string, n_rows bigint, leaf_no int"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_bytes: int = LEAF_BYTES,
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, even duplicates and rows without an id.

    Null or empty text yields no tokens. Texts of up to ``leaf_bytes`` form a single leaf and are
    encoded in their input partition; only longer texts are shuffled. ``decoded`` adds the decoded
    ``text`` column, as :func:`decode` would, without a second Python worker per task.
    """
    encode_leaves = partial(_encode_leaves, vocabulary)
    postprocess = partial(_decode_rows, vocabulary) if decoded else iter
    schema = f"{ENCODED_SCHEMA}, text string" if decoded else ENCODED_SCHEMA

    def merge_group(leaves: pa.Table) -> pa.Table:
        row = pa.Table.from_batches(postprocess(_merge_leaves(vocabulary, leaves)))
        return row.append_column("n_rows", leaves["n_rows"][:1])

    texts = select_id_and_text(docs)
    is_long = F.octet_length("text") > leaf_bytes
    long_texts = (
        texts.where(is_long)
        .groupBy("doc_id", "text")
        .agg(F.sha2("text", 256).alias("digest"), F.count("*").alias("n_rows"))
    )
    encoded_long = (
        long_texts.mapInArrow(
            partial(_split_leaf_batches, leaf_bytes), f"{_LEAF_SCHEMA}, text string"
        )
        .repartition("doc_id", "digest", "leaf_no")
        .mapInArrow(encode_leaves, f"{_LEAF_SCHEMA}, ids array<int>")
        .groupBy("doc_id", "digest")
        .applyInArrow(merge_group, f"{schema}, n_rows bigint")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows")))
        .drop("n_rows", "copy")
    )
    encoded_short = texts.where(~is_long).mapInArrow(
        lambda batches: postprocess(encode_leaves(batches)), schema
    )
    return encoded_short.unionByName(encoded_long)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one.

    Null and out-of-vocabulary ids are skipped; a null list decodes to an empty string.
    """
    df = encoded.drop("text")
    schema = StructType([*df.schema]).add("text", "string")
    return df.mapInArrow(partial(_decode_rows, vocabulary), schema)


def split_into_leaves(text: str, leaf_bytes: int) -> list[str]:
    """Recursively halve a text, in order, until each leaf fits ``leaf_bytes`` or is one character."""
    if len(text) < 2 or len(text.encode()) <= leaf_bytes:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_bytes) + split_into_leaves(
        text[middle:], leaf_bytes
    )


def merge_encodings(vocabulary: Vocabulary, leaves: list[np.ndarray]) -> np.ndarray:
    """Merge the encodings of consecutive leaves into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_encodings(vocabulary, leaves[:middle])
    right = merge_encodings(vocabulary, leaves[middle:])
    return _reencode_boundary(vocabulary, np.concatenate([left, right]), len(left))


def _reencode_boundary(
    vocabulary: Vocabulary, ids: np.ndarray, boundary: int
) -> np.ndarray:
    def splits_character(position: int) -> bool:
        return (
            position < len(ids) and vocabulary.first_bytes[ids[position]] >> 6 == 0b10
        )

    radius = INITIAL_BOUNDARY_RADIUS
    margin = INITIAL_BOUNDARY_RADIUS // 2
    while True:
        start = max(boundary - radius, 0)
        stop = min(boundary + radius, len(ids))
        while splits_character(start):
            start -= 1
        while splits_character(stop):
            stop += 1
        old_ids = ids[start:stop]
        new_ids = vocabulary.encode_text(
            vocabulary.decode(old_ids, np.array([0, len(old_ids)]))[0]
        )
        left_matches = start == 0 or np.array_equal(new_ids[:margin], old_ids[:margin])
        right_matches = stop == len(ids) or np.array_equal(
            new_ids[-margin:], old_ids[-margin:]
        )
        if left_matches and right_matches:
            return np.concatenate([ids[:start], new_ids, ids[stop:]])
        radius *= 2


def _split_leaf_batches(leaf_bytes: int, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", 4 * MEGABYTE):
        leaves_by_row = [
            split_into_leaves(text, leaf_bytes) for text in batch["text"].to_pylist()
        ]
        row_indices = np.repeat(
            np.arange(len(batch)), [len(leaves) for leaves in leaves_by_row]
        )
        leaf_indices = np.concatenate(
            [np.arange(len(leaves), dtype=np.int32) for leaves in leaves_by_row]
        )
        yield (
            batch.select(["doc_id", "digest", "n_rows"])
            .take(row_indices)
            .append_column("leaf_no", pa.array(leaf_indices))
            .append_column("text", pa.array(leaves_by_row).flatten())
        )


def _encode_leaves(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", 4 * MEGABYTE):
        ids = list_column(*vocabulary.encode(batch["text"]))
        yield batch.drop_columns("text").append_column("ids", ids)


def _merge_leaves(vocabulary: Vocabulary, leaves: pa.Table) -> Batches:
    encodings = [leaf.values.to_numpy() for leaf in leaves.sort_by("leaf_no")["ids"]]
    row = pa.table(
        {
            "doc_id": leaves["doc_id"][:1],
            "ids": [merge_encodings(vocabulary, encodings)],
        }
    )
    return iter(row.to_batches())


def _decode_rows(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in batches:
        lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for rows in slice_by_size(lengths, MEGABYTE):
            ids = batch["ids"][rows].flatten().fill_null(-1).to_numpy()
            in_vocabulary = (ids >= 0) & (ids < len(vocabulary))
            offsets = lengths_to_offsets(in_vocabulary)[
                lengths_to_offsets(lengths[rows])
            ]
            texts = pa.array(
                vocabulary.decode(ids[in_vocabulary], offsets), pa.string()
            )
            yield batch[rows].append_column("text", texts)
