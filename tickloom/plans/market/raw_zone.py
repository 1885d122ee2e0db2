"""Raw zone: feeds stored as CSV, partitioned by fetch date under ``<zone>/<feed>/day=<date>``."""

from collections import defaultdict
from collections.abc import Collection
from datetime import date
from functools import partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.errors import require_columns
from tickloom.operators.concurrent import run_concurrently
from tickloom.sources.csv_files import build_csv_reader, read_folder_header, write_csv
from tickloom.sources.files import FileSystemClient
from tickloom.sources.partitions import (
    truncate_partitions,
    with_dynamic_overwrite,
    collect_partition_values,
)
from tickloom.sources.tables import SCHEMAS, read_table, create_literal_df

# Columns a daily delivery of bars must contain to pass validation.
DELIVERY_COLUMNS = ("raw_date", "ticker_symbol", "close_price", "volume")

# Columns that calendar alignment reads from each feed.
REQUIRED_COLUMNS = {
    "raw_bars": (*DELIVERY_COLUMNS, "ingestion_timestamp"),
    "index_bars": ("raw_date", "index_price", "index_volume"),
    "policy_rates": ("rate_date", "policy_rate"),
}


class Feeds(NamedTuple):
    """The three source feeds; ``file_date`` holds each row's fetch date."""

    raw_bars: DataFrame
    index_bars: DataFrame
    policy_rates: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the feeds from the input tables in ``data_dir``."""
        return cls(*(read_table(spark, data_dir, feed) for feed in cls._fields))


class RawZone:
    """Writes feeds as CSV and reads them back as typed DataFrames."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._files = FileSystemClient(spark)

    def land(self, feeds: Feeds, day: date | None = None) -> None:
        """Write one fetch date, or all by default, overwriting only the matching partitions.

        Each date is overwritten in every feed, including feeds that no longer have rows for it.
        """
        feed_dfs = feeds._replace(
            raw_bars=feeds.raw_bars.fillna({"volume": 0})
        )._asdict()
        is_rerun = not day and self._files.first_matching(self.folder("*", "*"))
        run_concurrently(
            self._spark,
            *(partial(self._write, *feed, day) for feed in feed_dfs.items()),
        )
        if is_rerun:
            days_by_feed = {
                feed: collect_partition_values(df, "file_date")
                for feed, df in feed_dfs.items()
            }
            for feed, feed_days in days_by_feed.items():
                stale_days = set().union(*days_by_feed.values()) - feed_days
                truncate_partitions(
                    feed_dfs[feed],
                    (self.folder(feed, day) for day in stale_days),
                    "csv",
                )

    def read(self, days: Collection[date] | None = None) -> Feeds:
        """Read the given fetch dates, or all by default; raise if a required column is missing."""
        return Feeds(*(self._read_feed(feed, days) for feed in Feeds._fields))

    def check_deliveries(self) -> DataFrame:
        """Validate each day's bars header and report row count and volume for the valid days."""
        checks = []
        valid_dfs = [
            create_literal_df(self._spark, [], "file_date date, volume bigint")
        ]
        for header, days in self._days_by_header("raw_bars", None).items():
            missing_cols = sorted(set(DELIVERY_COLUMNS) - set(header))
            checks += [
                (day, ",".join(sorted(header)), ",".join(missing_cols)) for day in days
            ]
            if not missing_cols:
                batch_df = self._read_days("raw_bars", header, days)
                valid_dfs.append(batch_df.select("file_date", "volume"))

        totals = (
            reduce(DataFrame.unionByName, valid_dfs)
            .groupBy("file_date")
            .agg(F.count("*").alias("n_rows"), F.sum("volume").alias("total_volume"))
        )
        is_valid = F.col("missing") == ""
        metric_cols = [
            F.when(is_valid, F.coalesce(name, F.lit(0))).alias(name)
            for name in ("n_rows", "total_volume")
        ]
        return (
            create_literal_df(
                self._spark, checks, "file_date date, available string, missing string"
            )
            .join(totals, "file_date", "left")
            .select(
                "file_date",
                "available",
                "missing",
                is_valid.alias("accepted"),
                *metric_cols,
            )
        )

    def folder(self, feed: str, day: date | str) -> str:
        """Return the partition path for a feed and fetch date."""
        return f"{self._root}/{feed}/day={day}"

    def _write(self, feed: str, df: DataFrame, day: date | None) -> None:
        if day:
            writer = df.where(F.col("file_date") == day).write.mode("overwrite")
            write_csv(writer, self.folder(feed, day))
        else:
            writer = df.withColumn("day", F.col("file_date")).write.partitionBy("day")
            write_csv(with_dynamic_overwrite(writer), f"{self._root}/{feed}")

    def _read_feed(self, feed: str, days: Collection[date] | None) -> DataFrame:
        df = create_literal_df(self._spark, [], SCHEMAS[feed])
        columns = df.columns
        for header, batch_days in self._days_by_header(feed, days).items():
            require_columns(
                self.folder(feed, batch_days[0]), header, REQUIRED_COLUMNS[feed]
            )
            batch_df = self._read_days(feed, header, batch_days)
            df = df.unionByName(batch_df, allowMissingColumns=True)
        return df.select(columns)

    def _days_by_header(
        self, feed: str, days: Collection[date] | None
    ) -> dict[tuple[str, ...], list[date]]:
        """Group fetch dates by CSV header so each group can be read in one scan."""
        groups = defaultdict(list)
        for path in self._files.matching(self.folder(feed, "*")):
            day = date.fromisoformat(path.rpartition("=")[2])
            if days is None or day in days:
                groups[read_folder_header(self._files, path)].append(day)
        return groups

    def _read_days(
        self, feed: str, header: tuple[str, ...], days: list[date]
    ) -> DataFrame:
        reader = build_csv_reader(self._spark, header, SCHEMAS[feed])
        paths = [self.folder(feed, day) for day in days]
        df = reader.option("basePath", f"{self._root}/{feed}").csv(paths)
        return df.withColumn("file_date", F.col("day").cast("date"))
