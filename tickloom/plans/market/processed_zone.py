"""Processed zone: daily aligned data stored in Parquet as a fact table and two dimensions."""

import logging
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.errors import NoDataError
from tickloom.functions.times import quarter_label
from tickloom.operators.concurrent import run_concurrently
from tickloom.operators.pieces import SeriesLengths
from tickloom.plans.market.alignment import (
    align_to_calendar,
    summarise_slot_coverage,
    assign_bar_slots,
)
from tickloom.plans.market.raw_zone import Feeds
from tickloom.sources.partitions import (
    truncate_partitions,
    read_partitions,
    with_dynamic_overwrite,
)
from tickloom.sources.tables import create_literal_df

log = logging.getLogger(__name__)

DATE_DIMENSION_SCHEMA = (
    "date_id timestamp_ntz, day_of_month int, month_no int, year_no int, hour_of_day int, "
    "quarter_label string"
)
MARKET_DIMENSION_SCHEMA = (
    "symbol string, market_id bigint, date_id timestamp_ntz, index_volume double"
)
_SCHEMAS = {
    "fact": (
        "symbol string, row_no bigint, date_id timestamp_ntz, price double, volume double, "
        "index_price double, index_volume double, policy_rate double, variation_pct double, "
        "variation_abs double"
    ),
    "dim_date": DATE_DIMENSION_SCHEMA,
    "dim_market": MARKET_DIMENSION_SCHEMA,
}


class Star(NamedTuple):
    """Star schema tables for a set of fetch dates; ``file_date`` holds each row's fetch date."""

    days: list[date]
    fact: DataFrame
    dim_date: DataFrame
    dim_market: DataFrame

    def of_day(self, day: date) -> "Star":
        """Filter all three tables to a single fetch date."""
        return Star(
            [day], *(table.where(F.col("file_date") == day) for table in self[1:])
        )


def build_date_dimension(df: DataFrame, *group_cols: str) -> DataFrame:
    """Derive calendar attributes for each distinct combination of ``group_cols`` and ``date_id``."""
    attributes = {
        "day_of_month": F.dayofmonth("date_id"),
        "month_no": F.month("date_id"),
        "year_no": F.year("date_id"),
        "hour_of_day": F.hour("date_id"),
        "quarter_label": quarter_label(F.col("date_id")),
    }
    return df.select(*group_cols, "date_id").distinct().withColumns(attributes)


class ProcessedZone:
    """Transforms raw feeds into star schema tables partitioned by fetch date."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def transform(self, feeds: Feeds) -> Star:
        """Align the feeds to the calendar and overwrite the partitions for their fetch dates."""
        bars = assign_bar_slots(feeds.raw_bars).persist()
        coverage = summarise_slot_coverage(bars).persist()
        try:
            days, unpriced_days, lengths = _collect_days_and_lengths(coverage)
            calendar_bars = bars.dropna(subset="slot_no")
            lookup_feeds = feeds.index_bars, feeds.policy_rates
            self._write(
                "fact",
                align_to_calendar(
                    calendar_bars, *lookup_feeds, known=(coverage, lengths)
                ),
            )
        finally:
            coverage.unpersist()
            bars.unpersist()

        for day in unpriced_days:
            log.warning("the fetch of %s has no priced bar and is left empty", day)
            for table, schema in _SCHEMAS.items():
                partition_path = f"{self._root}/{table}/file_date={day}"
                truncate_partitions(
                    create_literal_df(self._spark, [], schema),
                    [partition_path],
                    "parquet",
                )
        fact = self._read("fact", days)
        dim_market = fact.select(
            "file_date",
            "symbol",
            F.col("row_no").alias("market_id"),
            "date_id",
            "index_volume",
        )
        run_concurrently(
            self._spark,
            lambda: self._write("dim_date", build_date_dimension(fact, "file_date")),
            lambda: self._write("dim_market", dim_market),
        )
        return self.read(days)

    def read(self, days: Collection[date]) -> Star:
        """Read the star schema tables for the given fetch dates."""
        return Star(
            sorted(days), **{table: self._read(table, days) for table in _SCHEMAS}
        )

    def _write(self, table: str, df: DataFrame) -> None:
        with_dynamic_overwrite(df.write.partitionBy("file_date")).parquet(
            f"{self._root}/{table}"
        )

    def _read(self, table: str, days: Collection[date]) -> DataFrame:
        schema = f"{_SCHEMAS[table]}, file_date date"
        partitions = (f"file_date={day}" for day in days)
        df = read_partitions(self._spark, f"{self._root}/{table}", schema, partitions)
        return df.select("file_date", *df.columns[:-1])


def _collect_days_and_lengths(
    coverage: DataFrame,
) -> tuple[list[date], list[date], SeriesLengths]:
    """Collect fetch dates with prices, fetch dates without, and series lengths in one pass."""
    daily_stats = coverage.groupBy("file_date").agg(
        F.sum("n_prices"), F.sum("n_bars"), F.max("n_bars")
    )
    rows = sorted(daily_stats.collect())
    priced_days = [day for day, n_prices, *_ in rows if n_prices]
    if not priced_days:
        raise NoDataError("no priced bar lies on the calendar")
    days, _, totals, maxima = zip(*rows, strict=True)
    return (
        priced_days,
        [day for day in days if day not in priced_days],
        SeriesLengths(sum(totals), max(maxima)),
    )
