"""Run the history jobs on a directory of input tables, each writing to a new working directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.history import daily, minute
from tickloom.sources.tables import read_table
from tickloom.sources.workspace import new_work_dir


def daily_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily bars from 2002 onwards and return the history table."""
    bars = read_table(spark, data_dir, "daily_bars")
    return daily.load_daily_history(bars, new_work_dir(spark, "daily-history"))


def minute_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the minute history, then return an hourly summary of the table."""
    path = new_work_dir(spark, "minute-history")
    minute_bars = read_table(spark, data_dir, "minute_bars")
    minute.load_minute_history(
        minute_bars, read_table(spark, data_dir, "daily_bars"), path
    )
    return minute.summarise_by_hour(minute.read_minute_history(spark, path))


def four_hour_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute bars into four-hour slots."""
    return minute.compute_four_hour_totals(read_table(spark, data_dir, "minute_bars"))
