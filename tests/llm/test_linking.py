"""Tests for connected components within blocks, using 1-D points linked when at most 1 apart."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.brute_force import summarise_links
from tickloom.llm.arrays import flatten
from tickloom.llm.linking import connect_within_blocks
from tickloom.sources.tables import create_literal_df

TILE_POINTS = 8


def run_linking(spark, positions, blocks):
    """Return each point's component ID and the number of pairs compared."""
    n_compared = spark.sparkContext.accumulator(0)

    def find_close_pairs(payloads, n_first):
        points = flatten(payloads, np.int64)[0]
        left, right = np.triu_indices(len(points), 1)
        is_candidate = (left < n_first) & (right >= n_first % len(points))
        n_compared.add(int(is_candidate.sum()))
        is_link = is_candidate & (np.abs(points[left] - points[right]) <= 1)
        return left[is_link], right[is_link]

    rows = [
        (n, 1, block_ids, np.int64(position).tobytes(), 1 / TILE_POINTS)
        for n, (position, block_ids) in enumerate(zip(positions, blocks, strict=True))
    ]
    schema = "id bigint, n_copies bigint, blocks array<bigint>, payload binary, tile_share double"
    component_by_id = dict(
        connect_within_blocks(
            create_literal_df(spark, rows, schema), find_close_pairs
        ).collect()
    )
    return [component_by_id.get(n, n) for n in range(len(rows))], n_compared.value


def brute_force_components(positions, blocks):
    links = [
        (a, b)
        for a, b in combinations(range(len(positions)), 2)
        if abs(positions[a] - positions[b]) <= 1 and set(blocks[a]) & set(blocks[b])
    ]
    return [row["component_id"] for row in summarise_links(len(positions), links)]


def test_chains_and_dense_clusters_in_overlapping_blocks_match_brute_force(
    spark, no_broadcasts
):
    rng = np.random.default_rng(0)
    positions = rng.permutation([*[0] * 50, *[40] * 30, *range(60), *range(70, 130, 2)])
    blocks = [
        rng.choice(3, rng.integers(1, 3), replace=False).tolist() for _ in positions
    ]
    assert run_linking(spark, positions, blocks)[0] == brute_force_components(
        positions, blocks
    )


@pytest.mark.parametrize("strangers", [[], [5, 6, 9]])
def test_comparison_count_is_linear_for_dense_cluster(spark, strangers):
    positions = [0] * 1000 + strangers
    components, n_compared = run_linking(spark, positions, [[0]] * len(positions))
    assert components == [0] * 1000 + [1000, 1000, 1002][: len(strangers)]
    assert 0 < n_compared < 4 * TILE_POINTS * len(positions)
