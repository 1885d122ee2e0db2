"""Minute history: recent minute bars, backfilled with a year of daily bars upsampled to minutes."""

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import start_of_day, month_key, slot_of
from tickloom.operators.keyed import join_lookup
from tickloom.sources.files import FileSystemClient
from tickloom.sources.outputs import appending

log = logging.getLogger(__name__)

# One fund share represents about a tenth of the unit in which prices are quoted.
PRICE_FACTOR = 10
LOOKBACK_DAYS = 365
MINUTES_PER_DAY = 1440
# Each write task sorts all its rows by month, using about 200 kB per day of minute rows.
DAYS_PER_TASK = 1_000

_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
_SCHEMA = (
    "symbol string, bar_time timestamp_ntz, open_price double, high_price double, "
    "low_price double, close_price double, volume double, bar_date date, hour_of_day int, "
    "bar_month bigint"
)


class LoadReport(NamedTuple):
    """Counts of appended rows and of duplicates among them by symbol and timestamp."""

    n_rows: int
    n_duplicates: int


def load_minute_history(
    minute_bars: DataFrame,
    daily_bars: DataFrame,
    path: str,
    price_factor: float = PRICE_FACTOR,
) -> LoadReport:
    """Append the minute history of every symbol that has minute bars, keeping duplicates."""
    spark = minute_bars.sparkSession
    FileSystemClient(spark).make_folder(path)
    lookback_bars = _get_lookback_daily_bars(minute_bars, daily_bars)
    n_days, report = _compute_load_counts(minute_bars, lookback_bars)
    log.info("appending %d minute rows, %d of them at a repeated time", *report)
    if report.n_rows:
        upsampled_bars = _explode_to_minutes(_repartition_days(lookback_bars, n_days))
        history = upsampled_bars.unionByName(minute_bars).withColumns(
            {
                **{column: F.col(column) * price_factor for column in _PRICE_COLUMNS},
                "bar_date": F.col("bar_time").cast("date"),
                "hour_of_day": F.hour("bar_time"),
                "bar_month": month_key(F.col("bar_time")),
            }
        )
        appending(history.write).partitionBy("bar_month").parquet(path)
    return report


def read_minute_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the minute history table."""
    return spark.read.schema(_SCHEMA).parquet(path)


def summarise_by_hour(minutes: DataFrame) -> DataFrame:
    """Aggregate row counts, duplicate timestamps, prices and volume by symbol and hour.

    Distinct timestamps are counted with a bitmap of minutes for each sub-minute offset. The
    count is exact, and partial aggregation reduces each hour and offset to one row before the
    shuffle.
    """
    group_keys = ["symbol", "bar_date", "hour_of_day"]
    per_offset = minutes.groupBy(
        *group_keys, F.extract(F.lit("SECOND"), "bar_time")
    ).agg(
        F.count("*").alias("n_rows"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, minute(bar_time))"))).alias(
            "n_times"
        ),
        F.sum("open_price").alias("sum_open"),
        F.count("open_price").alias("n_open"),
        F.max("high_price").alias("max_high"),
        F.min("low_price").alias("min_low"),
        F.sum("close_price").alias("sum_close"),
        F.count("close_price").alias("n_close"),
        F.sum("volume").alias("total_volume"),
    )
    return per_offset.groupBy(*group_keys).agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - F.sum("n_times")).alias("n_duplicates"),
        F.try_divide(F.sum("sum_open"), F.sum("n_open")).alias("mean_open"),
        F.max("max_high").alias("max_high"),
        F.min("min_low").alias("min_low"),
        F.try_divide(F.sum("sum_close"), F.sum("n_close")).alias("mean_close"),
        F.sum("total_volume").alias("total_volume"),
    )


def compute_four_hour_totals(bars: DataFrame) -> DataFrame:
    """Aggregate bars into four-hour slots with mean close price and total volume."""
    return bars.groupBy("symbol", slot_of(F.col("bar_time")).alias("slot")).agg(
        F.count("*").alias("n_bars"),
        F.avg("close_price").alias("mean_price"),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("total_volume"),
    )


def _get_lookback_daily_bars(
    minute_bars: DataFrame, daily_bars: DataFrame
) -> DataFrame:
    """Return daily bars for the year ending the day before each symbol's first minute bar."""
    end_dates = minute_bars.groupBy("symbol").agg(
        F.date_sub(F.min("bar_time"), 1).alias("eve")
    )
    return (
        join_lookup(daily_bars, end_dates, "symbol")
        .where(F.datediff("eve", "bar_time").between(0, LOOKBACK_DAYS))
        .withColumn("bar_time", start_of_day(F.col("bar_time")))
        .drop("eve")
    )


def _compute_load_counts(
    minute_bars: DataFrame, days: DataFrame
) -> tuple[int, LoadReport]:
    """Count daily bars, output rows and duplicates before upsampling.

    A duplicate daily bar duplicates all its minutes, and daily bars never overlap minute bars.
    """
    weighted_bars = minute_bars.withColumn("minutes", F.lit(1)).unionByName(
        days.withColumn("minutes", F.lit(MINUTES_PER_DAY))
    )
    n_bars, minutes = F.col("count"), F.col("minutes")
    totals = (
        weighted_bars.groupBy("symbol", "bar_time", "minutes")
        .count()
        .agg(
            F.sum(F.when(minutes > 1, n_bars)),
            F.sum(n_bars * minutes),
            F.sum((n_bars - 1) * minutes),
        )
    )
    n_days, n_rows, n_duplicates = (total or 0 for total in totals.first())
    return n_days, LoadReport(n_rows, n_duplicates)


def _repartition_days(days: DataFrame, n_days: int) -> DataFrame:
    """Repartition daily bars ahead of the 1,440x explode, which Spark cannot estimate.

    Range partitioning by date lets each task write one or two files instead of one per month.
    Duplicates of a symbol and day are numbered so that they can also be split across tasks.
    """
    parallelism = days.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_days / DAYS_PER_TASK))
    window = Window.partitionBy("bar_time", "symbol").orderBy(*_PRICE_COLUMNS, "volume")
    numbered = days.withColumn("repeat_no", F.row_number().over(window))
    return numbered.repartitionByRange(
        n_partitions, "bar_time", "symbol", "repeat_no"
    ).drop("repeat_no")


def _explode_to_minutes(days: DataFrame) -> DataFrame:
    minute = F.explode(F.sequence(F.lit(0), F.lit(MINUTES_PER_DAY - 1)))
    return days.withColumn("minute", minute).select(
        "symbol",
        (F.col("bar_time") + F.expr("INTERVAL 1 MINUTE") * F.col("minute")).alias(
            "bar_time"
        ),
        *_PRICE_COLUMNS,
        (F.col("volume") / MINUTES_PER_DAY).alias("volume"),
    )
