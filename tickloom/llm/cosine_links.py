"""Exact cosine similarity self-join: find all vector pairs at or above a threshold.

Each cell is split into tiles of bounded size. A tile has a centre and a radius, the maximum angle
between the centre and a member. Every pair of tiles is compared, within and across cells, unless
the triangle inequality rules out a match. Cell assignment therefore affects how much work is
pruned, but never the result.

Transferring two tiles to Python costs more than comparing them. Tiles are therefore packed into
bundles, one per row, so a tile is transferred once per paired bundle, not once per paired tile.
"""

import math
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    MEGABYTE,
    Batches,
    list_column,
    lengths_to_offsets,
    run_offsets,
)
from tickloom.llm.frames import broadcast_if_small, set_default_arrow_batch_size
from tickloom.llm.linking import Pairs, find_component_ids, aggregate_links
from tickloom.llm.spherical_kmeans import normalise_vectors
from tickloom.sources.workspace import materialise

# Approximate maximum size of a partition of tiles. Each task compares two partitions.
PARTITION_BYTES = 16 * MEGABYTE
# Target bundle size, chosen so that two bundles fit in one Arrow batch.
BUNDLE_BYTES = 4 * MEGABYTE
# Margin in radians added to the pruning bound, well above the rounding error of its angles.
ANGLE_TOLERANCE = 1e-4

_BUNDLE_SCHEMA = (
    "bundle int, dimension int, tiles array<struct<centre array<double>, radius double, "
    "ids array<bigint>, n_copies array<bigint>, payloads array<binary>>>"
)


class _Tile:
    """A tile's members, sorted by id, and their unit vectors."""

    def __init__(self, record: pa.StructScalar, dtype: type):
        self.ids = record["ids"].values.to_numpy()
        self.n_copies = record["n_copies"].values.to_numpy()
        self._payloads = record["payloads"].values
        self._dtype = dtype
        self.rough_points = normalise_vectors(
            self._payloads, dtype, precision=dtype
        ).astype(np.float32)

    @cached_property
    def points(self) -> np.ndarray:
        """Double-precision unit vectors, computed lazily because few comparisons need them."""
        return normalise_vectors(self._payloads, self._dtype)


def link_by_cosine(
    vectors: DataFrame,
    cells: DataFrame,
    dtype: type,
    threshold: float,
    tile_vectors: int,
) -> DataFrame:
    """Return ``id``, ``n_links`` and ``component_id`` for each vector with at least one link.

    ``vectors`` must be materialised, with a unique ``id``, its duplicate count ``n_copies``, its
    ``dimension`` and a ``payload`` of ``dtype`` values. ``cells`` maps each id to one ``cell``.
    """
    set_default_arrow_batch_size(vectors.sparkSession)
    n_partitions, n_bundles = _choose_partition_and_bundle_counts(vectors)
    tile_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_vectors).alias("n_tiles")
    )
    # Sibling cells and a cell's tiles are numbered consecutively, so this assigns them round-robin.
    bundle_id = (F.pmod("cell", F.lit(n_bundles)) + F.col("tile")) % n_bundles
    bundles = (
        vectors.join(cells, "id")
        .join(broadcast_if_small(materialise(tile_counts, "tilings")), "cell")
        .withColumn("tile", F.pmod(F.xxhash64("id"), "n_tiles"))
        .withColumn("bundle", bundle_id.cast("int"))
        .groupBy("bundle", "dimension")
        .applyInArrow(lambda members: _bundle_tiles(members, dtype), _BUNDLE_SCHEMA)
        .repartitionById(n_partitions, "bundle")
    )
    # A Cartesian join rereads the shuffle output many times but avoids writing replicated tiles.
    first_bundles, second_bundles = (
        bundles.select(F.struct("*").alias(side)) for side in ("first", "second")
    )
    join_condition = F.expr(
        "first.bundle <= second.bundle AND first.dimension = second.dimension"
    )
    partial_links = first_bundles.join(
        second_bundles.hint("shuffle_replicate_nl"), join_condition
    ).mapInArrow(
        partial(_link_tiles, dtype, threshold),
        "id bigint, parent bigint, n_links bigint",
    )
    return aggregate_links(materialise(partial_links, "links"))


def _choose_partition_and_bundle_counts(vectors: DataFrame) -> tuple[int, int]:
    """Scale both counts with the data size, with an equal number of bundles per partition."""
    n_bytes = 8 * (vectors.agg(F.sum("dimension")).first()[0] or 0)
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_partitions = math.ceil(max(n_bytes / PARTITION_BYTES, math.sqrt(2 * n_cores)))
    return n_partitions, n_partitions * max(
        math.ceil(n_bytes / n_partitions / BUNDLE_BYTES), 1
    )


def _bundle_tiles(members: pa.Table, dtype: type) -> pa.Table:
    # Include id in the sort key so the output is deterministic across task retries.
    members = members.sort_by([(name, "ascending") for name in ("cell", "tile", "id")])
    offsets = run_offsets(members["cell"].to_numpy(), members["tile"].to_numpy())
    ids, n_copies, payloads = (
        list_column(members[name].combine_chunks(), offsets)
        for name in ("id", "n_copies", "payload")
    )
    bounds = (
        _centre_and_radius(normalise_vectors(tile.values, dtype)) for tile in payloads
    )
    centres, radii = zip(*bounds, strict=True)
    tiles = pa.record_batch(
        {
            "centre": centres,
            "radius": radii,
            "ids": ids,
            "n_copies": n_copies,
            "payloads": payloads,
        }
    ).to_struct_array()
    row = members.select(["bundle", "dimension"])[:1]
    return row.append_column(
        "tiles", list_column(tiles, lengths_to_offsets([len(tiles)]))
    )


def _centre_and_radius(points: np.ndarray) -> tuple[np.ndarray, float]:
    vector_sum = points.sum(axis=0)
    norm = np.linalg.norm(vector_sum)
    # Any direction is a valid centre, so fall back to the first point if the vectors cancel out.
    centre = vector_sum / norm if norm >= 1 else points[0]
    return centre, _angle((points @ centre).min())


def _link_tiles(dtype: type, threshold: float, batches: Batches) -> Batches:
    """Yield the linked members' link counts and a spanning forest for each tile pair."""
    for batch in batches:
        for bundle_pair in zip(batch["first"], batch["second"], strict=True):
            for first, second in _find_candidate_tile_pairs(
                *bundle_pair, dtype, threshold
            ):
                left, right = _find_similar_pairs(first, second, threshold)
                if len(left):
                    yield _summarise_links(first, second, left, right)


def _find_candidate_tile_pairs(
    first: pa.StructScalar, second: pa.StructScalar, dtype: type, threshold: float
) -> Iterator[tuple[_Tile, _Tile]]:
    """Yield each candidate tile pair of two bundles once, the tile with the smallest id first."""
    first_tiles = first["tiles"].values
    second_tiles = second["tiles"].values
    is_candidate = _may_link(first_tiles, second_tiles, threshold)
    if first["bundle"] == second["bundle"]:
        is_candidate = np.triu(is_candidate)
    tile_cache = {
        j: _Tile(second_tiles[j], dtype)
        for j in np.flatnonzero(is_candidate.any(axis=0))
    }
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        tile = _Tile(first_tiles[i], dtype)
        for other in (tile_cache[j] for j in np.flatnonzero(is_candidate[i])):
            yield (tile, other) if tile.ids[0] <= other.ids[0] else (other, tile)


def _may_link(
    first_tiles: pa.StructArray, second_tiles: pa.StructArray, threshold: float
) -> np.ndarray:
    """Return a boolean matrix of the tile pairs that the triangle inequality cannot prune."""
    first_centres, second_centres = (
        tiles.field("centre").flatten().to_numpy().reshape(len(tiles), -1)
        for tiles in (first_tiles, second_tiles)
    )
    radius_sums = np.add.outer(
        first_tiles.field("radius").to_numpy(), second_tiles.field("radius").to_numpy()
    )
    return (
        _angle(first_centres @ second_centres.T)
        <= radius_sums + _angle(threshold) + ANGLE_TOLERANCE
    )


def _angle(cosine: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _find_similar_pairs(first: _Tile, second: _Tile, threshold: float) -> Pairs:
    """Return unique matching index pairs. The second tile's indices follow the first tile's."""
    is_match = _meets_cosine_threshold(first, second, threshold)
    if first.ids[0] == second.ids[0]:
        return np.nonzero(np.triu(is_match, 1))
    left, right = np.divmod(np.flatnonzero(is_match), len(second.ids))
    return left, right + len(first.ids)


def _meets_cosine_threshold(
    first: _Tile, second: _Tile, threshold: float
) -> np.ndarray:
    """Return a boolean matrix of the pairs whose double-precision cosine meets the threshold.

    Single precision is twice as fast and gives the same result unless a cosine is within rounding
    error of the threshold. Only then is the product recomputed in double precision.
    """
    cosines = first.rough_points @ second.rough_points.T
    # Normalisation and a dot product in n dimensions incur n + 2 epsilons of error; allow double.
    tolerance = 2 * (first.rough_points.shape[1] + 2) * np.finfo(np.float32).eps
    is_match = cosines >= threshold - tolerance
    if (cosines[is_match] <= threshold + tolerance).any():
        return first.points @ second.points.T >= threshold
    return is_match


def _summarise_links(
    first: _Tile, second: _Tile, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    ids = np.concatenate([first.ids, second.ids])
    n_copies = np.concatenate([first.n_copies, second.n_copies])
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, left, n_copies[right])
    np.add.at(n_links, right, n_copies[left])
    columns = {
        "id": ids,
        "parent": find_component_ids(ids, left, right),
        "n_links": n_links,
    }
    return pa.record_batch(columns).filter(n_links > 0)
