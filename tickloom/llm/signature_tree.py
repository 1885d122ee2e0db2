"""Exact Jaccard similarity join of two bounded groups of sets, by dual signature tree traversal.

Each group's sets are the leaves of a tree. A node stores the bitwise OR of its leaves' item bitmaps
and their size range. The bits shared by two nodes give an upper bound on the overlap of any two
sets below them, so node pairs that cannot reach the threshold are pruned with all their
descendants. At the leaves the bound equals the exact overlap.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import concat_ranges
from tickloom.llm.bitmaps import common_bits, build_shared_item_bitmaps

FAN_OUT = 4


class TreeLevel(NamedTuple):
    """The nodes of both trees at one depth; the first ``n_first`` belong to the first tree."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    n_first: int
    children: np.ndarray | None = None


def find_similar_pairs(
    items: np.ndarray, offsets: np.ndarray, n_first: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of sets with Jaccard similarity of at least ``threshold``.

    Each set must be sorted and non-empty. The first ``n_first`` sets are joined with the rest, or
    self-joined if there are no other sets.
    """
    sizes = np.diff(offsets)
    # Similar sets tend to share their minimum item, so this order keeps the bitmaps sparse.
    leaves = np.lexsort((sizes, items[offsets[:-1]], np.arange(len(sizes)) >= n_first))
    bitmaps = build_shared_item_bitmaps(items, offsets)[leaves]
    levels = [TreeLevel(bitmaps, sizes[leaves], sizes[leaves], n_first)]
    n_trees = 1 if n_first == len(sizes) else 2
    while len(levels[-1].bitmaps) > n_trees:
        levels.append(_build_parent_level(levels[-1]))

    left = np.array([0])
    right = np.array([n_trees - 1])
    for level in reversed(levels):
        is_candidate = _may_reach_threshold(level, left, right, threshold)
        left = left[is_candidate]
        right = right[is_candidate]
        if level.children is not None:
            left, right = _child_pairs(level.children, left, right)
    return leaves[left[left < right]], leaves[right[left < right]]


def _build_parent_level(level: TreeLevel) -> TreeLevel:
    first_tree_starts = np.arange(0, level.n_first, FAN_OUT)
    starts = np.concatenate(
        [first_tree_starts, np.arange(level.n_first, len(level.bitmaps), FAN_OUT)]
    )
    return TreeLevel(
        np.bitwise_or.reduceat(level.bitmaps, starts),
        np.minimum.reduceat(level.smallest, starts),
        np.maximum.reduceat(level.largest, starts),
        len(first_tree_starts),
        np.append(starts, len(level.bitmaps)),
    )


def _may_reach_threshold(
    level: TreeLevel, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether each node pair's upper bound on Jaccard similarity reaches ``threshold``."""
    overlap = common_bits(level.bitmaps, left, right)
    overlap = np.minimum(overlap, np.minimum(level.largest[left], level.largest[right]))
    sizes = np.maximum(level.smallest[left], overlap) + np.maximum(
        level.smallest[right], overlap
    )
    return overlap * threshold.denominator >= (sizes - overlap) * threshold.numerator


def _child_pairs(
    child_offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(child_offsets)
    left, right = concat_ranges(child_offsets[left], counts[left]), np.repeat(
        right, counts[left]
    )
    left = np.repeat(left, counts[right])
    right = concat_ranges(child_offsets[right], counts[right])
    return left[left <= right], right[left <= right]
