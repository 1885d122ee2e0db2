"""Helpers for comparing Spark results with DuckDB and with each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files)).create_view(table.stem)
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = collect_rows(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    assert_same_rows(collect_rows(df), run_sql(query, data_dir))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that column names, column order and values match, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _row_sort_key(row: dict) -> tuple:
    exact = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact, [
        float(f"{value:.8g}") for value in row.values() if isinstance(value, float)
    ]


def _values_match(ours: object, theirs: object) -> bool:
    if type(ours) is not type(theirs):
        return False
    if isinstance(ours, list):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    if isinstance(ours, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
