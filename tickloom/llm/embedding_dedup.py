"""Deduplicate similar embeddings with an exact cosine similarity join over k-means cells."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.errors import require_columns
from tickloom.llm.arrays import Batches, binary_column, lengths_to_offsets
from tickloom.llm.cosine_links import link_by_cosine
from tickloom.llm.frames import broadcast_if_small, deduplicate_by_key
from tickloom.llm.linking import (
    group_exact_duplicates,
    with_duplicate_counts,
    with_links,
)
from tickloom.llm.spherical_kmeans import CellIndexConfig, assign_cells
from tickloom.sources.workspace import materialise

TILE_VECTORS = 1024


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    cells: CellIndexConfig = CellIndexConfig(),
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``embedding``.

    Two vectors are linked when their double-precision cosine similarity is at least ``threshold``.
    The result is exact: ``cells`` and ``tile_vectors`` only affect performance. Identical vectors
    are always linked. The smallest id in a component is its ``component_id`` and is marked kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links and
    are kept. Rows with a null id are dropped; for duplicate ids, the greatest embedding is used.
    """
    require_columns("embeddings", embeddings.columns, ["vec_id", "embedding"])
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    dtype, sql_type = (
        (np.float32, "array<float>") if is_float32 else (np.float64, "array<double>")
    )
    df = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast(sql_type)
    )
    df = deduplicate_by_key(df, "id", "embedding")
    is_valid = _is_finite_nonzero(F.col("embedding"))
    fingerprint = F.struct(*(F.xxhash64(F.lit(seed), "embedding") for seed in (1, 2)))
    duplicates = group_exact_duplicates(
        df.where(is_valid).select("id", fingerprint.alias("fingerprint"))
    )
    df = with_duplicate_counts(df, broadcast_if_small(duplicates))

    canonical_rows = df.where(is_valid & (F.col("id") == F.col("original")))
    packed_schema = "id bigint, n_copies bigint, dimension int, payload binary"
    vectors = materialise(canonical_rows.mapInArrow(_pack, packed_schema), "vectors")
    cell_assignments = assign_cells(vectors, dtype, cells)
    links = link_by_cosine(vectors, cell_assignments, dtype, threshold, tile_vectors)
    return with_links(df, links).select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _pack(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        lengths = batch["embedding"].value_lengths()
        payloads = binary_column(
            batch["embedding"].flatten().to_numpy(), lengths_to_offsets(lengths)
        )
        metadata = batch.select(["id", "n_copies"])
        yield metadata.append_column("dimension", lengths).append_column(
            "payload", payloads
        )
