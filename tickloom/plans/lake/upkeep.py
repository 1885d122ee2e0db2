"""Freshness checks and compaction for the partitioned price lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.day_folders import folder_date
from tickloom.sources.outputs import overwrite_output
from tickloom.sources.tick_lake import read_days, read_month

FRESHNESS_SCHEMA = (
    "check_date date, n_rows bigint, n_symbols bigint, last_tick_time timestamp_ntz, "
    "has_data boolean"
)


def check_freshness(
    spark: SparkSession, lake_path: str, first_day: date, last_day: date | None = None
) -> DataFrame:
    """Return daily freshness metrics for a date or date range. Missing days do not raise."""
    last_day = last_day or first_day
    daily_stats = (
        read_days(spark, lake_path, first_day, last_day)
        .groupBy(folder_date().alias("check_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.max("tick_time").alias("last_tick_time"),
        )
    )
    calendar = spark.range((last_day - first_day).days + 1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("check_date")
    )
    report = calendar.join(daily_stats, "check_date", "left").fillna(
        0, ["n_rows", "n_symbols"]
    )
    return report.withColumn("has_data", F.col("n_rows") > 0)


def compact_month(
    spark: SparkSession, lake_path: str, year: int, month: int, output_path: str
) -> DataFrame:
    """Compact a month's daily files into one dataset, sorted by time within and across files."""
    ticks = read_month(spark, lake_path, year, month)
    return overwrite_output(ticks.orderBy("tick_time", "tick_id"), output_path)
