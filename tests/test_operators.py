import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_by_key
from tickloom.operators import shards
from tickloom.operators.concurrent import run_concurrently
from tickloom.operators.keyed import (
    BROADCAST_BYTES_SETTING,
    BROADCAST_ROWS_SETTING,
    broadcast_if_small,
    join_lookup,
)
from tickloom.operators.least_squares import fit_per_group, rmse_from_factor
from tickloom.sources.tables import create_literal_df


@pytest.mark.parametrize("broadcast_rows", [2, 1000])
def test_join_lookup_returns_same_rows_with_and_without_broadcast(
    spark, setting, broadcast_rows
):
    setting(BROADCAST_ROWS_SETTING, broadcast_rows)
    df = spark.range(300).withColumn("key", F.greatest(F.col("id") - 280, F.lit(0)))
    lookup_df = spark.range(10).selectExpr("id AS key", "id * 2 AS twice")
    joined = collect_by_key(join_lookup(df, lookup_df, "key"), "id")
    assert {n: row["twice"] for n, row in joined.items()} == {
        n: 2 * max(n - 280, 0) for n in range(290)
    }


@pytest.mark.parametrize(
    ("width", "join"), [(10, "BroadcastHashJoin"), (5000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_byte_threshold(
    spark, setting, capsys, width, join
):
    setting(BROADCAST_BYTES_SETTING, 10_000)
    df = spark.range(30).withColumn("key", F.col("id") % 5)
    lookup_df = spark.range(3).select(
        F.col("id").alias("key"), F.lit("x" * width).alias("title")
    )
    df.join(broadcast_if_small(lookup_df, "titles"), "key", "left").explain()
    assert join in capsys.readouterr().out
    joined = collect_by_key(join_lookup(df, lookup_df, "key"), "id")
    assert set(joined) == {n for n in range(30) if n % 5 < 3}


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def fit(spark, groups):
    rows = [
        (key, x, y)
        for key, (xs, ys) in groups.items()
        for x, y in zip(xs, ys, strict=True)
    ]
    df = create_literal_df(
        spark, rows, "key string, x array<double>, y double"
    ).repartition(3)
    return fit_per_group(df, ["key"], "x", "y")


def test_least_squares_is_accurate_for_nearly_collinear_features(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    rng = np.random.default_rng(2)
    x = 1e6 + rng.normal(size=(400, 1)) + 1e-2 * rng.normal(size=(400, 3))
    y = x @ [1.0, -2.0, 3.0] + 1e-3 * rng.normal(size=400)
    centred_x = x - x.mean(axis=0)
    centred_y = y - y.mean()
    expected = np.linalg.lstsq(centred_x, centred_y)[0]

    other_model_rmse = rmse_from_factor(
        F.col("factor"), F.col("n_rows"), F.lit(5.0), F.lit([2.0, 0.0, 0.0])
    )
    models_df = fit(spark, {"all": (x, y), "half": (x[:200], y[:200])}).withColumn(
        "other", other_model_rmse
    )
    model = collect_by_key(models_df, "key")["all"]
    assert model["n_rows"] == 400
    assert model["coefficients"] == pytest.approx(expected, rel=1e-6)
    assert model["rmse"] == pytest.approx(
        np.std(centred_x @ expected - centred_y), rel=1e-5
    )
    assert model["other"] == pytest.approx(np.sqrt(np.mean((5 + 2 * x[:, 0] - y) ** 2)))


def test_least_squares_fits_intercept_only_for_single_row_or_constant_features(spark):
    groups = {f"one row {n}": ([[1.0, n]], [n]) for n in range(600)}
    groups["frozen"] = [[0.1, 0.1]] * 50, [3.0, 5.0] * 25
    models = collect_by_key(fit(spark, groups), "key")
    assert len(models) == 601
    assert (models["one row 7"]["intercept"], models["one row 7"]["rmse"]) == (7, 0)
    assert models["frozen"]["coefficients"] == [0, 0]
    assert (models["frozen"]["intercept"], models["frozen"]["rmse"]) == pytest.approx(
        (4, 1)
    )


@pytest.mark.parametrize("direct_sum_tasks", [2, 64])
def test_sharded_matrix_aggregates_each_row_once_per_pass(
    spark, monkeypatch, direct_sum_tasks
):
    monkeypatch.setattr(shards, "DIRECT_SUM_TASKS", direct_sum_tasks)

    def sum_columns(block):
        return block.sum(axis=0)

    with shards.ShardedMatrix(
        spark.range(7), ["id"], F.array("id", F.lit(1)), 2, n_tasks=9
    ) as matrix:
        assert (
            list(matrix.total(sum_columns))
            == list(matrix.total(sum_columns))
            == [21, 7]
        )
