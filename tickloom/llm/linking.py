"""Compare the members of overlapping blocks and group matches into connected components.

Each block is split into tiles of bounded size, and each pair of its tiles is one unit of work. A
tile pair emits per-member link counts and a spanning forest instead of the matching pairs, so its
output is linear in its input. A match found in several blocks is counted only in the lowest one.

Aggregates are materialised before being joined back. Otherwise Spark cannot split skewed
partitions on the other side of the join when one block or duplicate group dominates the rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.bitmaps import common_bits, build_shared_item_bitmaps
from tickloom.llm.components import connected_components
from tickloom.llm.frames import broadcast_if_small
from tickloom.sources.workspace import materialise

Pairs = tuple[np.ndarray, np.ndarray]
# Takes the payloads and the size of the first tile. Returns the row indices of each linked pair
# once: between the two tiles, or within the first tile if it contains all the payloads.
PairFinder = Callable[[pa.ChunkedArray, int], Pairs]


def link_within_blocks(members: DataFrame, find_pairs: PairFinder) -> DataFrame:
    """Return ``id``, ``n_links`` and ``component_id`` for each member with at least one link.

    ``members`` must be materialised, with a unique ``id``, its duplicate count ``n_copies``, its
    distinct ``blocks``, a binary ``payload`` and ``tile_share``, the fraction of a tile it
    occupies. A link to a member is weighted by that member's ``n_copies``.
    """
    return aggregate_links(
        _compare_tiles(
            _assign_tiles(members), _tile_indices(F.col("n_tiles")), find_pairs
        )
    )


def aggregate_links(partial_links: DataFrame) -> DataFrame:
    """Merge materialised tile-pair results into ``id``, ``n_links`` and ``component_id``."""
    link_counts = partial_links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    links = link_counts.join(
        connected_components(_select_forest_edges(partial_links)), "id", "left"
    )
    return materialise(
        links.withColumn("component_id", F.coalesce("component_id", "id")), "linked"
    )


def connect_within_blocks(members: DataFrame, find_pairs: PairFinder) -> DataFrame:
    """Return ``id`` and ``component_id`` for each member transitively linked to a smaller id.

    The components match those of :func:`link_within_blocks`, but a block whose members are all
    similar takes linear time. The first pass compares each tile with itself and its block's first
    tile. The largest resulting component in a block is its core, where further links would be
    redundant. The second pass compares the members outside the core with the whole block.
    """
    tiled = _assign_tiles(members)
    tile = F.col("tile")
    other_tiles = F.when(tile > 0, F.array(F.lit(0), tile)).otherwise(
        _tile_indices(F.col("n_tiles"))
    )
    components = connected_components(
        _select_forest_edges(_compare_tiles(tiled, other_tiles, find_pairs))
    )

    pending = tiled.where("n_tiles > 2").join(components, "id", "left")
    pending = pending.withColumn("component_id", F.coalesce("component_id", "id"))
    largest_components = materialise(_find_largest_components(pending), "cores")
    if largest_components.isEmpty():
        return components

    in_core = F.col("component_id") == F.col("core")
    n_outer = F.col("n_outer_tiles")
    tile = F.when(in_core, n_outer + _hash_to_tile("n_core_tiles")).otherwise(
        _hash_to_tile(n_outer)
    )
    other_tiles = _tile_indices(
        F.when(in_core, n_outer).otherwise(n_outer + F.col("n_core_tiles"))
    )
    retiled = pending.join(broadcast_if_small(largest_components), "block").withColumn(
        "tile", tile
    )
    known_edges = components.withColumnRenamed("component_id", "parent")
    return connected_components(
        known_edges.unionByName(
            _select_forest_edges(_compare_tiles(retiled, other_tiles, find_pairs))
        )
    )


def group_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Return a materialised table of the ids whose ``fingerprint`` is not unique.

    Each ``id`` has ``original``, the canonical (smallest) id for its fingerprint, and ``n_copies``.
    """
    fingerprints = materialise(fingerprints, "fingerprints")
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("original"), F.count("*").alias("n_copies")
    )
    groups = materialise(groups.where("n_copies > 1"), "copied")
    duplicates = fingerprints.join(groups, "fingerprint")
    return materialise(duplicates.drop("fingerprint"), "copies")


def with_duplicate_counts(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``original`` and ``n_copies``; unique rows get their own id and a count of 1."""
    return df.join(duplicates, "id", "left").withColumns(
        {
            "original": F.coalesce("original", "id"),
            "n_copies": F.coalesce("n_copies", F.lit(1)),
        }
    )


def with_links(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add the canonical row's ``component_id`` and ``n_links``, counting duplicates as links."""
    return df.join(
        links.withColumnRenamed("id", "original"), "original", "left"
    ).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1,
            "component_id": F.coalesce("component_id", "original"),
        }
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Return one row per member and shared ``block``, with its ``tile`` and ``n_tiles``."""
    block_members = members.withColumn("block", F.explode("blocks"))
    tile_counts = (
        block_members.groupBy("block")
        .agg(
            F.ceil(F.sum("tile_share")).alias("n_tiles"),
            F.count("*").alias("n_members"),
        )
        .where("n_members > 1")
    )
    block_members = block_members.join(
        broadcast_if_small(materialise(tile_counts, "tilings")), "block"
    )
    return block_members.withColumn("tile", _hash_to_tile("n_tiles"))


def _hash_to_tile(n_tiles: Column | str) -> Column:
    return F.pmod(F.xxhash64("id"), n_tiles)


def _tile_indices(n_tiles: Column) -> Column:
    return F.sequence(F.lit(0), n_tiles - 1)


def _find_largest_components(block_members: DataFrame) -> DataFrame:
    """Return each multi-component block's largest component and tile counts for it and the rest."""
    component_sizes = block_members.groupBy("block", "component_id").agg(
        F.sum("tile_share").alias("share")
    )
    largest_components = component_sizes.groupBy("block").agg(
        F.max_by("component_id", F.struct("share", "component_id")).alias("core"),
        F.ceil(F.max("share")).alias("n_core_tiles"),
        F.ceil(F.sum("share") - F.max("share")).alias("n_outer_tiles"),
    )
    return largest_components.where("n_outer_tiles > 0")


def _compare_tiles(
    tiled: DataFrame, other_tiles: Column, find_pairs: PairFinder
) -> DataFrame:
    """Compare each member with its ``other_tiles`` and materialise the results per tile pair."""
    replicated = tiled.withColumn("other", F.explode(other_tiles)).select(
        "block",
        F.least("tile", "other").alias("first_tile"),
        F.greatest("tile", "other").alias("second_tile"),
        (F.col("tile") > F.col("other")).alias("is_second"),
        F.filter("blocks", lambda block: block < F.col("block")).alias("lower_blocks"),
        "id",
        "n_copies",
        "payload",
    )
    partial_links = replicated.groupBy(
        "block", "first_tile", "second_tile"
    ).applyInArrow(
        lambda tile_pair: _link_unit(tile_pair, find_pairs),
        "id bigint, parent bigint, n_links bigint",
    )
    return materialise(partial_links, "links")


def _select_forest_edges(partial_links: DataFrame) -> DataFrame:
    return partial_links.where("parent < id").select("id", "parent")


def _link_unit(tile_pair: pa.Table, find_pairs: PairFinder) -> pa.Table:
    is_second = tile_pair["is_second"].to_numpy()
    if is_second.any():
        tile_pair = tile_pair.take(np.argsort(is_second))
    n_first = len(tile_pair) - int(is_second.sum())
    left = right = np.empty(0, np.int64)
    if tile_pair["first_tile"][0] == tile_pair["second_tile"][0] or 0 < n_first < len(
        tile_pair
    ):
        left, right = find_pairs(tile_pair["payload"], n_first)
    ids = tile_pair["id"].to_numpy()
    n_copies = tile_pair["n_copies"].to_numpy()
    parents = find_component_ids(ids, left, right)

    lower_blocks = tile_pair["lower_blocks"].combine_chunks()
    if len(left) and len(lower_blocks.values):
        block_bitmaps = build_shared_item_bitmaps(
            lower_blocks.flatten().to_numpy(), lower_blocks.offsets.to_numpy()
        )
        is_new = common_bits(block_bitmaps, left, right) == 0
        left, right = left[is_new], right[is_new]
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, left, n_copies[right])
    np.add.at(n_links, right, n_copies[left])
    return pa.table({"id": ids, "parent": parents, "n_links": n_links}).filter(
        n_links > 0
    )


def find_component_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each member's connected component."""
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    roots = np.arange(len(ids))
    left = ranks[left]
    right = ranks[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return sorted_ids[roots[ranks]]
