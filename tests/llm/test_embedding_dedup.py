"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_by_key
from tests.llm.brute_force import summarise_links
from tickloom.llm import cosine_links
from tickloom.llm.embedding_dedup import group_similar_embeddings
from tickloom.llm.spherical_kmeans import CellIndexConfig
from tickloom.sources.tables import create_literal_df


def embeddings(spark, vectors, ids=None, kind="float"):
    rows = [
        (*row, "x", "x")
        for row in zip(ids or range(len(vectors)), vectors, strict=True)
    ]
    schema = f"vec_id bigint, embedding array<{kind}>, id string, kept string"
    return create_literal_df(spark, rows, schema)


def brute_force_links(points):
    unit = (
        points.astype(np.float64)
        / np.linalg.norm(points.astype(np.float64), axis=1)[:, None]
    )
    return summarise_links(
        len(unit), np.argwhere(np.triu(unit @ unit.T >= 0.9, 1)).tolist()
    )


def brute_force_groups(points):
    return {
        n: {"vec_id": n, **row, "kept": row["component_id"] == n}
        for n, row in enumerate(brute_force_links(points))
    }


def make_pairs_with_cosines(cosines, dimension):
    """Return two arrays of unit vectors with the given row-wise cosine similarities."""
    planes = np.linalg.qr(
        np.random.default_rng(6).normal(size=(len(cosines), dimension, 2))
    ).Q
    base = planes[..., 0]
    orthogonal = planes[..., 1]
    cosines = np.array(cosines)[:, None]
    return base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal


def tile_of(points):
    payloads = [point.tobytes() for point in points]
    record = {
        "ids": list(range(len(points))),
        "n_copies": [1] * len(points),
        "payloads": payloads,
    }
    return cosine_links._Tile(pa.scalar(record), points.dtype.type)


@pytest.fixture
def handed_to_python(spark, monkeypatch):
    """Record the input DataFrame of each ``mapInArrow`` call, in call order."""
    input_dfs, df_class = [], type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, *args):
        input_dfs.append(df)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return input_dfs


@pytest.mark.parametrize("branching", [1024, 12], ids=["one level", "two levels"])
def test_recall_on_pairs_just_above_threshold(spark, branching):
    rng = np.random.default_rng(0)
    bases = rng.normal(size=(1000, 64))
    points = np.vstack([bases, bases + 0.45 * rng.normal(size=bases.shape)]).astype(
        np.float32
    )
    cells = CellIndexConfig(size=64, branching=branching)
    actual = collect_by_key(
        group_similar_embeddings(embeddings(spark, points.tolist()), cells=cells),
        "vec_id",
    )
    n_expected = np.array([row["n_links"] for row in brute_force_links(points)])
    n_actual = np.array([actual[n]["n_links"] for n in range(len(points))])
    assert (n_actual <= n_expected).all()
    assert n_actual.sum() >= 0.9 * n_expected.sum() > 1000


def test_link_counts_are_exact_for_duplicates_and_near_duplicates(spark, no_broadcasts):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=32) + 0.05 * rng.normal(size=(120, 32))
    points = np.vstack(
        [cluster, np.repeat(cluster[:2], 60, axis=0), rng.normal(size=(150, 32))]
    )
    points = rng.permutation(points).astype(np.float32)
    groups = group_similar_embeddings(
        embeddings(spark, points.tolist()), 0.9, CellIndexConfig(size=100), 25
    )
    assert collect_by_key(groups, "vec_id") == {
        n: {"vec_id": n, **row, "kept": row["component_id"] == n}
        for n, row in enumerate(brute_force_links(points))
    }


def test_cluster_spanning_many_cells_keeps_all_links(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=64) + 0.03 * rng.normal(size=(5000, 64))
    points = np.vstack([cluster, rng.normal(size=(500, 64))]).astype(np.float32)
    actual = collect_by_key(
        group_similar_embeddings(embeddings(spark, points.tolist())), "vec_id"
    )
    assert {(actual[n]["n_links"], actual[n]["component_id"]) for n in range(5000)} == {
        (4999, 0)
    }
    assert {(actual[n]["n_links"], actual[n]["kept"]) for n in range(5000, 5500)} == {
        (0, True)
    }


@pytest.mark.parametrize("dimension", [2, 3, 8])
def test_finds_all_links_across_cell_boundaries(spark, dimension):
    points = np.random.default_rng(3).normal(size=(600, dimension)).astype(np.float32)
    cells = CellIndexConfig(size=12, branching=8)
    groups = group_similar_embeddings(
        embeddings(spark, points.tolist()), 0.9, cells, 10
    )
    assert collect_by_key(groups, "vec_id") == {
        n: {"vec_id": n, **row, "kept": row["component_id"] == n}
        for n, row in enumerate(brute_force_links(points))
    }


def test_tile_pairs_are_batched_for_python_workers(spark, handed_to_python):
    points = np.random.default_rng(4).normal(size=(2000, 12)).astype(np.float32)
    groups = group_similar_embeddings(
        embeddings(spark, points.tolist()), 0.9, CellIndexConfig(size=20), 20
    )
    assert collect_by_key(groups, "vec_id") == brute_force_groups(points)
    assert handed_to_python[-1].count() <= 3 * spark.sparkContext.defaultParallelism


def test_handles_edge_case_rows_across_small_bundles(
    spark, handed_to_python, monkeypatch
):
    monkeypatch.setattr(cosine_links, "BUNDLE_BYTES", 500)
    rng = np.random.default_rng(5)
    points_3d = rng.normal(size=(200, 3))
    points_5d = rng.normal(size=(200, 5))
    edge_cases = [
        (None, [1.0] * 3),
        (0, points_3d[0].tolist()),
        (1, None),
        (400, None),
        (401, []),
    ]
    ids, vectors = zip(
        *enumerate(points_3d.tolist() + points_5d.tolist()), *edge_cases, strict=True
    )
    groups = group_similar_embeddings(
        embeddings(spark, vectors, ids, "double"), 0.9, CellIndexConfig(size=40), 8
    )

    # Vectors of different dimensions never link, so pad them onto disjoint axes for the reference.
    points = np.vstack(
        [np.pad(points_3d, [(0, 0), (0, 5)]), np.pad(points_5d, [(0, 0), (3, 0)])]
    )
    singletons = {
        n: {"vec_id": n, "n_links": 0, "component_id": n, "kept": True}
        for n in (400, 401)
    }
    assert collect_by_key(groups, "vec_id") == brute_force_groups(points) | singletons
    assert handed_to_python[-1].select("first.bundle").distinct().count() > 10


def test_cosines_near_threshold_use_double_precision(spark):
    points = np.vstack(make_pairs_with_cosines([0.9 + 1e-11, 0.9 - 1e-11] * 50, 64))
    df = embeddings(spark, points.tolist(), kind="double")
    actual = collect_by_key(
        group_similar_embeddings(df, 0.9, CellIndexConfig(size=20), 10), "vec_id"
    )
    assert [actual[n]["n_links"] for n in range(len(points))] == [1, 0] * 100


@pytest.mark.parametrize("dimension", [2, 64, 1536])
@pytest.mark.parametrize(
    "scale", [*np.float32([1, 1e-40, 3e38]), *np.float64([1e-310, 1e300])]
)
def test_single_precision_does_not_change_links(dimension, scale):
    gaps = np.logspace(-17, -2, 100)
    for pair in zip(
        *make_pairs_with_cosines([*(0.9 - gaps), *(0.9 + gaps)], dimension), strict=True
    ):
        first, second = (
            tile_of((point[None] * scale).astype(scale.dtype)) for point in pair
        )
        assert cosine_links._meets_cosine_threshold(first, second, 0.9) == (
            first.points @ second.points.T >= 0.9
        )


def test_cosines_far_from_threshold_skip_double_precision():
    first, second = map(tile_of, make_pairs_with_cosines([0.89, 0.91, 0.2, 1.0], 64))
    first.points = second.points = None
    assert np.argwhere(
        cosine_links._meets_cosine_threshold(first, second, 0.9)
    ).tolist() == [[1, 1], [3, 3]]


def test_handles_invalid_and_extreme_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid = [[1e300, 1e300], [1e-310, 1e-310], [1, 1], [1, 1], [1, 1, 0], [-1, -1]]
    ids = [*range(12), 20, 21, 22, 22, 23, 24, None]
    df = embeddings(spark, [*invalid, *valid, [1.0, 1.0]], ids, "double")
    groups = collect_by_key(group_similar_embeddings(df), "vec_id")
    actual = {n: (row["n_links"], row["component_id"]) for n, row in groups.items()}
    singletons = {n: (0, n) for n in (*range(12), 23, 24)}
    assert actual == singletons | dict.fromkeys([20, 21, 22], (2, 20))


def test_handles_empty_input(spark):
    groups = group_similar_embeddings(embeddings(spark, []))
    assert groups.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert groups.collect() == []
