from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tickloom.plans.history import daily, minute
from tickloom.sources.files import FileSystemClient
from tickloom.sources.tables import SCHEMAS, read_table, create_literal_df


def bars(spark, *times):
    rows = [("ORE", time, 1.0, 2.0, 3.0, 4.0, 2880) for time in times]
    return create_literal_df(spark, rows, SCHEMAS["daily_bars"])


def test_half_month_partitioning_limits_partitions_per_month(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    daily_bars = bars(
        spark, *(datetime(2024, 1, 1) + timedelta(days=n) for n in range(366))
    )
    history_df = daily.daily_history(daily_bars, by_half_month=True)
    day_partitions = history_df.select("bar_date", F.spark_partition_id()).collect()
    assert (
        len(day_partitions)
        == len({day for day, _ in day_partitions if day.year == 2024})
        == 366
    )
    assert len({(day.month, partition) for day, partition in day_partitions}) <= 2 * 12
    assert len({partition for _, partition in day_partitions}) > 2


@pytest.mark.parametrize("by_half_month", [False, True])
def test_daily_history_keeps_entire_latest_bar_per_day_in_edge_cases(
    spark, by_half_month
):
    def get_daily_values(rows):
        rows = [
            (symbol, time, value, 0.0, 0.0, value, value)
            for symbol, time, value in rows
        ]
        daily_bars = create_literal_df(spark, rows, SCHEMAS["daily_bars"])
        history_df = daily.daily_history(daily_bars, by_half_month=by_half_month)
        return {
            key: {row["open_price"], row["close_price"], row["volume"]}
            for key, row in collect_by_key(history_df, "symbol", "bar_date").items()
        }

    rows = [
        ("ORE", None, 1),
        ("ORE", datetime(2001, 12, 31, 23, 59), 1),
        ("ORE", datetime(2024, 3, 10, 3, 10), 2),
        ("ORE", datetime(2024, 3, 10, 2, 30), 9),
        ("ORE", datetime(2024, 3, 16, 23, 59, 59, 999_999), None),
        ("ORE", datetime(2024, 3, 16, 23, 59, 59, 999_998), 9),
        *[("ORE", datetime(2024, 3, 17), 3)] * 3,
        ("", datetime(2024, 3, 31), 4),
        (None, datetime(2024, 3, 31), 9),
        (None, datetime(2024, 3, 31, 16), 5),
    ]
    assert get_daily_values(rows) == {
        ("ORE", date(2024, 3, 10)): {2},
        ("ORE", date(2024, 3, 16)): {None},
        ("ORE", date(2024, 3, 17)): {3},
        ("", date(2024, 3, 31)): {4},
        (None, date(2024, 3, 31)): {5},
    }
    assert get_daily_values([]) == {}


def test_daily_load_is_idempotent(spark, awkward_dir, tmp_path):
    daily_bars = read_table(spark, awkward_dir, "daily_bars")
    first_load = collect_rows(daily.load_daily_history(daily_bars, str(tmp_path)))
    assert_same_rows(
        collect_rows(daily.load_daily_history(daily_bars, str(tmp_path))), first_load
    )


def test_failed_daily_load_inserts_nothing(spark, awkward_dir, tmp_path):
    failing_column = F.when(
        F.col("symbol") == "ONE", F.raise_error("unreadable")
    ).otherwise(1)
    daily_bars = read_table(spark, awkward_dir, "daily_bars").withColumn(
        "volume", failing_column
    )
    with pytest.raises(PySparkException, match="unreadable"):
        daily.load_daily_history(daily_bars, str(tmp_path))
    assert daily.get_or_create_history_table(spark, str(tmp_path)).read().isEmpty()


def test_initial_daily_load_interrupted_before_commit_inserts_nothing(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(FileSystemClient, "write_line", interrupt)
    with pytest.raises(InterruptedError):
        daily.load_daily_history(
            read_table(spark, awkward_dir, "daily_bars"), str(tmp_path)
        )
    assert list(tmp_path.rglob("*.parquet"))
    assert daily.get_or_create_history_table(spark, str(tmp_path)).read().isEmpty()


def test_minute_load_reports_row_and_duplicate_counts(spark, tmp_path):
    first_minute = datetime(2025, 3, 10, 4)
    first_day = datetime(2024, 3, 9)
    daily_bars = bars(
        spark, datetime(2024, 3, 8), first_day, first_day.replace(hour=16), first_minute
    )
    minute_bars = bars(spark, first_minute, first_minute)
    report = minute.load_minute_history(minute_bars, daily_bars, str(tmp_path))
    assert report == (2 * 1440 + 2, 1440 + 1)

    stored_df = minute.read_minute_history(spark, str(tmp_path))
    assert (
        stored_df.count() - stored_df.select("bar_time").distinct().count()
        == report.n_duplicates
    )
    assert set(stored_df.select("close_price", "volume").collect()) == {
        (40, 2),
        (40, 2880),
    }


def test_minute_load_without_minute_bars_writes_nothing(spark, tmp_path):
    daily_bars = bars(spark, datetime(2024, 3, 8))
    assert minute.load_minute_history(bars(spark), daily_bars, str(tmp_path)) == (0, 0)
    assert not list(tmp_path.iterdir())


def test_large_minute_load_limits_file_size_and_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(minute, "DAYS_PER_TASK", 30)
    days = [datetime(2024, 1, 1) + timedelta(n) for n in range(360)]
    daily_bars = bars(spark, *days, *[days[100]] * 240)
    report = minute.load_minute_history(
        bars(spark, datetime(2025, 1, 1)), daily_bars, str(tmp_path)
    )
    assert report == (600 * 1440 + 1, 240 * 1440)

    rows_per_file = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(rows_per_file) == report.n_rows
    assert max(rows_per_file) <= 2 * 30 * 1440
    n_tasks = max(600 // 30, spark.sparkContext.defaultParallelism)
    n_months = 13
    assert len(rows_per_file) <= n_tasks + n_months
