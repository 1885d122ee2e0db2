"""Daily history table with one bar per symbol and day, used as input to the trend model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import date_key, start_of_day, time_literal
from tickloom.sources.keyed_table import KeyedTable, TableSpec

HISTORY_START = date(2002, 1, 1)
HISTORY_LAYOUT = TableSpec(
    "symbol string, date_id bigint, bar_date date, hour_of_day int, price double, "
    "open_price double, close_price double, volume bigint, day_start timestamp_ntz",
    ("symbol", "bar_date"),
    lambda: F.year("bar_date"),
)

_VALUE_COLUMNS = ("open_price", "close_price", "volume")
_HALF_MONTH_DAYS = 16


def get_or_create_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the history table, creating it if it does not exist."""
    return KeyedTable(spark, path, HISTORY_LAYOUT)


def daily_history(
    daily_bars: DataFrame, since: date = HISTORY_START, *, by_half_month: bool = False
) -> DataFrame:
    """Return the latest bar per symbol and day. Bars with equal timestamps are assumed identical.

    The result is partitioned by symbol and day, the history table's merge key. With
    ``by_half_month``, it is partitioned by symbol and half month instead, so a monthly
    aggregation shuffles at most two rows per symbol and month.
    """
    bar_time = F.col("bar_time")
    bar_date = F.col("bar_date")
    bars = daily_bars.where(bar_time >= time_literal(since))
    latest_bars = (
        _deduplicate_by_half_month(bars) if by_half_month else _deduplicate_by_day(bars)
    )
    return latest_bars.select(
        "symbol",
        date_key(bar_date).alias("date_id"),
        bar_date,
        F.lit(0).alias("hour_of_day"),
        F.col("close_price").alias("price"),
        *_VALUE_COLUMNS,
        start_of_day(bar_date).alias("day_start"),
    )


def load_daily_history(
    daily_bars: DataFrame, path: str, since: date = HISTORY_START
) -> DataFrame:
    """Upsert the provider's bars in one commit and return the table. The load is idempotent."""
    table = get_or_create_history_table(daily_bars.sparkSession, path)
    table.upsert(daily_history(daily_bars, since))
    return table.read()


def _deduplicate_by_half_month(bars: DataFrame) -> DataFrame:
    """Aggregate each half month to an array of each day's latest bar, then explode it by day.

    Spark partially aggregates before the shuffle, whereas a window would send every bar of a
    skewed day to one task. Grouping by whole months would make rows too wide on unsorted input.
    """
    bar_time = F.col("bar_time")
    day_offset = F.col("place")
    bar = F.struct(
        (bar_time - start_of_day(bar_time)).alias("time_of_day"), *_VALUE_COLUMNS
    )
    latest_bars = F.array(
        *(F.max(F.when(day_offset == n, bar)) for n in range(_HALF_MONTH_DAYS))
    )
    return (
        bars.withColumn("place", (F.dayofmonth(bar_time) - 1) % _HALF_MONTH_DAYS)
        .groupBy(
            "symbol", F.date_sub(bar_time.cast("date"), day_offset).alias("first_day")
        )
        .agg(latest_bars.alias("latest"))
        .select("symbol", "first_day", F.posexplode("latest").alias("place", "bar"))
        .where(F.col("bar").isNotNull())
        .select(
            "symbol", F.date_add("first_day", day_offset).alias("bar_date"), "bar.*"
        )
    )


def _deduplicate_by_day(bars: DataFrame) -> DataFrame:
    bar_time = F.col("bar_time")
    by_day = bars.groupBy("symbol", bar_time.cast("date").alias("bar_date"))
    return by_day.agg(
        *(F.max_by(column, bar_time).alias(column) for column in _VALUE_COLUMNS)
    )
