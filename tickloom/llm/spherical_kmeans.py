"""Partition vectors into small cells by cosine similarity, using hierarchical spherical k-means.

Flat clustering would compare every vector with a number of centroids that grows with the table.
Instead, each level splits every cell into a bounded number of children and assigns each vector to
the nearest child. All cells at a level are fitted in parallel on the executors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import flatten, mix
from tickloom.llm.frames import broadcast_if_small
from tickloom.sources.workspace import materialise

ITERATIONS = 8
# Number of vectors compared with their cell's centroids per matrix multiplication.
BLOCK_VECTORS = 2048


@dataclass(frozen=True)
class CellIndexConfig:
    """Sizing and sampling settings for the cell index.

    A cell holds about ``size`` vectors and has at most ``branching`` children. Centroids are fitted
    on a hash sample of about ``sample_per_centroid`` vectors each; every vector is then assigned.
    """

    size: int = 512
    branching: int = 1024
    sample_per_centroid: int = 32


def assign_cells(vectors: DataFrame, dtype: type, config: CellIndexConfig) -> DataFrame:
    """Return a materialised DataFrame that maps each vector ``id`` to exactly one ``cell``.

    ``vectors`` is a materialised DataFrame of ``id``, ``dimension`` and a ``payload`` of ``dtype``
    values. Vectors of different dimensions never share a cell.
    """
    n_cells = max(vectors.count() / config.size, 2)
    depth = math.ceil(math.log(n_cells, config.branching))
    assigned = vectors.select(
        "id", "payload", F.col("dimension").cast("bigint").alias("cell")
    )
    for level in range(depth):
        n_children = F.ceil(F.pow(F.col("count") / config.size, 1 / (depth - level)))
        sizes = assigned.groupBy("cell").count()
        sizes = sizes.withColumn(
            "n_children", F.least(n_children, F.lit(config.branching))
        )
        sizes = broadcast_if_small(materialise(sizes, "cell-sizes"))
        cells = _split_cells(assigned.join(sizes, "cell"), dtype, config)
        assigned = vectors.join(cells, "id").select("id", "payload", "cell")
    return cells


def normalise_vectors(
    payloads: pa.Array | pa.ChunkedArray, dtype: type, precision: type = np.float64
) -> np.ndarray:
    """Return L2-normalised rows, avoiding overflow. ``precision`` must be ``dtype`` or wider."""
    matrix = (
        flatten(payloads, dtype)[0]
        .reshape(len(payloads), -1)
        .astype(precision, copy=False)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def fit_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm on the unit sphere, initialised with the first ``k`` points."""
    points = points.astype(np.float32)
    centroids = points[:k]
    blocks = np.split(points, range(BLOCK_VECTORS, len(points), BLOCK_VECTORS))
    for _ in range(ITERATIONS):
        nearest = np.concatenate(
            [(block @ centroids.T).argmax(axis=1) for block in blocks]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _split_cells(vectors: DataFrame, dtype: type, config: CellIndexConfig) -> DataFrame:
    sample_key = F.pmod(F.xxhash64("id", "cell"), F.col("count"))
    centroids = (
        vectors.withColumn("draw", sample_key)
        .where(F.col("draw") < F.col("n_children") * config.sample_per_centroid)
        .groupBy("cell")
        .applyInArrow(
            lambda sample: _fit_cell(sample, dtype), "parent bigint, centroids binary"
        )
    )
    salt = F.floor(sample_key / BLOCK_VECTORS)
    groups = vectors.select(
        F.col("cell").alias("parent"), salt.alias("copy")
    ).distinct()
    assignments = (
        vectors.select("cell", salt.alias("salt"), "id", "payload")
        .groupBy("cell", "salt")
        .cogroup(groups.join(centroids, "parent").groupBy("parent", "copy"))
        .applyInArrow(
            lambda members, model: _assign_nearest_child(members, model, dtype),
            "id bigint, cell bigint",
        )
    )
    return materialise(assignments, "cells")


def _fit_cell(sample: pa.Table, dtype: type) -> pa.Table:
    sample = sample.sort_by([("draw", "ascending"), ("id", "ascending")])
    points = normalise_vectors(sample["payload"], dtype)
    centroids = fit_centroids(points, sample["n_children"][0].as_py())
    return pa.table({"parent": sample["cell"][:1], "centroids": [centroids.tobytes()]})


def _assign_nearest_child(members: pa.Table, model: pa.Table, dtype: type) -> pa.Table:
    points = normalise_vectors(members["payload"], dtype).astype(np.float32)
    centroids = flatten(model["centroids"], np.float32)[0].reshape(-1, points.shape[1])
    # A cell with an empty sample has no centroids and is not split.
    nearest = (points @ (centroids if len(centroids) else points[:1]).T).argmax(axis=1)
    first_child = mix(members["cell"].to_numpy()[:1].astype(np.uint64)).astype(np.int64)
    return pa.table({"id": members["id"], "cell": first_child + nearest})
