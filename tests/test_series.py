"""Check that Series operations match in-memory pandas results regardless of chunking."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickloom.functions.rolling import rolling
from tickloom.operators.keyed import BROADCAST_BYTES_SETTING
from tickloom.operators.pieces import CHUNK_COLUMN, CHUNK_ROWS_SETTING
from tickloom.operators.series import Series


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(1)
    table = pd.DataFrame(
        {
            "key": rng.choice(["hot", "warm", "rare"], 1500, p=[0.8, 0.197, 0.003]),
            "time": rng.choice([0, 1, 2, 10**9], 1500, p=[0.05, 0.85, 0.09, 0.01]),
            "id": rng.permutation(1500),
            "value": np.where(rng.random(1500) < 0.05, np.nan, rng.normal(size=1500)),
        }
    ).sort_values(["key", "time", "id"], ignore_index=True)
    for start, end in [(0, 90), (300, 700), (1100, 1250)]:
        table.loc[start:end, "value"] = np.nan
    return table


CHUNKING_CONFIGS = {
    "pieces of 1": {CHUNK_ROWS_SETTING: 1},
    "pieces of 23": {CHUNK_ROWS_SETTING: 23},
    "pieces of 300": {CHUNK_ROWS_SETTING: 300},
    "pieces of 300 without broadcasts": {
        CHUNK_ROWS_SETTING: 300,
        BROADCAST_BYTES_SETTING: 0,
    },
    "whole": {},
}


@pytest.fixture(params=CHUNKING_CONFIGS)
def rows(request, spark, setting, table):
    for name, value in CHUNKING_CONFIGS[request.param].items():
        setting(name, value)
    return spark.createDataFrame(table.sample(frac=1, random_state=0)).replace(
        np.nan, None
    )


def in_order(series):
    return series.rows.toPandas().sort_values(["key", "time", "id"], ignore_index=True)


def test_windows_span_chunk_boundaries(rows, table):
    series = Series.of(rows, ["key"], ["time", "id"], before=9, after=30)
    result = in_order(
        series.with_columns(
            {
                "mean": rolling(F.avg, "value", series.window, 10),
                "ahead": F.lead("id", 30).over(series.window),
            }
        )
    )
    groups = table.groupby("key")
    np.testing.assert_allclose(result["mean"], groups["value"].rolling(10).mean())
    np.testing.assert_allclose(result["ahead"], groups["id"].shift(-30))


def test_gaps_longer_than_chunk_size_are_filled(rows, table):
    series = Series.of(
        rows.withColumn("carried", F.col("value")), ["key"], ["time", "id"]
    )
    result = in_order(series.forward_filled("carried").interpolated("value"))
    groups = table.groupby("key")["value"]
    np.testing.assert_allclose(result["carried"], groups.ffill())
    np.testing.assert_allclose(result["value"], groups.transform(pd.Series.interpolate))
    np.testing.assert_array_equal(result["position"], groups.cumcount() + 1)


def test_row_numbers_and_aggregates_respect_filter(rows, table):
    non_null = Series.of(rows, ["key"], ["time", "id"], before=5).where(
        F.col("value").isNotNull()
    )
    result = in_order(
        non_null.numbered(total="n").overall("top", F.max, F.col("value"))
    )
    groups = table.dropna().groupby("key")["value"]
    np.testing.assert_array_equal(result["row_no"], groups.cumcount() + 1)
    np.testing.assert_array_equal(result["n"], groups.transform("size"))
    np.testing.assert_array_equal(result["top"], groups.transform("max"))


def test_table_without_keys_is_single_series(rows):
    numbered_df = Series.of(rows, [], ["id"]).numbered().rows
    assert set(numbered_df.columns) == {*rows.columns, "row_no"}
    assert numbered_df.where("row_no = id + 1").count() == rows.count()


def test_series_with_identical_timestamps_is_chunked_evenly(spark, setting):
    setting(CHUNK_ROWS_SETTING, 2000)
    df = spark.range(60_000).withColumns({"key": F.lit("hot"), "time": F.lit(0)})
    series = Series.of(df, ["key"], ["time", "id"], before=30)
    numbered_df = series.with_columns(
        {"in_piece": F.row_number().over(series.window)}
    ).rows
    n_rows, max_chunk_rows = numbered_df.agg(F.count("*"), F.max("in_piece")).first()
    assert n_rows == 60_000
    assert max_chunk_rows < 3000


def test_chunk_boundary_limit_does_not_change_results(spark, setting, monkeypatch):
    setting(CHUNK_ROWS_SETTING, 10)
    monkeypatch.setattr("tickloom.operators.pieces.MAX_CUTS", 3)
    series = Series.of(spark.range(5000), [], ["id"], before=1)
    columns = {
        "step": F.col("id") - F.lag("id").over(series.window),
        "piece": F.col(CHUNK_COLUMN),
    }
    df = series.with_columns(columns).numbered().rows
    assert df.select("piece").distinct().count() <= 4
    assert df.where("step = 1 AND row_no = id + 1").count() == 4999


def test_empty_input_produces_empty_series(spark):
    df = spark.createDataFrame([], "key string, id bigint, value double")
    assert Series.of(df, ["key"], ["id"]).interpolated("value").rows.isEmpty()
