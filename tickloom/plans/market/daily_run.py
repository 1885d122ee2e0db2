"""Daily market ETL job: ingest, transform and load one day, then report load metrics."""

from dataclasses import astuple, dataclass
from datetime import date
from itertools import permutations
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.errors import InputError, NoDataError, require_columns
from tickloom.plans.market.processed_zone import ProcessedZone
from tickloom.plans.market.raw_zone import REQUIRED_COLUMNS, Feeds, RawZone
from tickloom.plans.market.warehouse import Warehouse
from tickloom.sources.files import FileSystemClient


@dataclass(frozen=True)
class MarketOutputPaths:
    """Output paths for the daily market job."""

    raw_zone: str
    processed_zone: str
    warehouse: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Build the three output paths as subdirectories of ``root``."""
        return cls(f"{root}/raw", f"{root}/processed", f"{root}/warehouse")


def run_market_day(feeds: Feeds, as_of: date, paths: MarketOutputPaths) -> DataFrame:
    """Load the data fetched on ``as_of`` into the warehouse and return a per-symbol report.

    Each stage reads the previous stage's stored output and overwrites its own output for the day.
    A failure stops downstream stages; rerun the same day to recover.
    """
    spark = feeds.raw_bars.sparkSession
    _validate_inputs(feeds, as_of)
    _validate_output_paths(FileSystemClient(spark), paths)

    raw_zone = RawZone(spark, paths.raw_zone)
    raw_zone.land(feeds, as_of)
    star = ProcessedZone(spark, paths.processed_zone).transform(raw_zone.read([as_of]))

    warehouse = Warehouse(spark, paths.warehouse)
    upsert_counts = _count_upserts(star.fact, replaced=warehouse.load(star))
    return _build_report(feeds.raw_bars, upsert_counts, warehouse.facts.read(), as_of)


def _validate_inputs(feeds: Feeds, as_of: date) -> None:
    for feed, df in feeds._asdict().items():
        require_columns(feed, df.columns, ("file_date", *REQUIRED_COLUMNS[feed]))
    if feeds.raw_bars.where(F.col("file_date") == as_of).isEmpty():
        raise NoDataError(f"no bars were fetched on {as_of}")


def _validate_output_paths(fs: FileSystemClient, paths: MarketOutputPaths) -> None:
    directories = [directory.rstrip("/") + "/" for directory in astuple(paths)]
    for child, parent in permutations(directories, 2):
        if child.startswith(parent):
            raise InputError(f"the job's locations overlap: {child} lies in {parent}")
    for directory in directories:
        fs.make_folder(directory)


def _count_upserts(fact: DataFrame, replaced: DataFrame) -> DataFrame:
    """Count updated and inserted slots per symbol, using the rows the merge replaced."""
    n_slots = F.size(F.collect_set("date_id")).cast("bigint")
    updated = replaced.groupBy("symbol").agg(n_slots.alias("n_updated"))
    aligned = fact.groupBy("symbol").agg(
        F.count("*").alias("n_aligned"), n_slots.alias("n_slots")
    )
    joined = aligned.join(updated, "symbol", "left").fillna({"n_updated": 0})
    return joined.withColumn("n_inserted", F.col("n_slots") - F.col("n_updated"))


def _build_report(
    raw_bars: DataFrame, upsert_counts: DataFrame, facts: DataFrame, as_of: date
) -> DataFrame:
    raw_counts = (
        raw_bars.where(F.col("file_date") == as_of)
        .groupBy(F.col("ticker_symbol").alias("symbol"))
        .agg(F.count("*").alias("n_raw"))
    )
    fact_stats = facts.groupBy("symbol").agg(
        F.count("*").alias("n_facts"),
        F.max("date_id").alias("last_date_id"),
        F.max_by("price", "date_id").alias("last_price"),
    )
    count_cols = ["n_raw", "n_aligned", "n_updated", "n_inserted", "n_facts"]
    return (
        raw_counts.join(upsert_counts, "symbol", "left")
        .join(fact_stats, "symbol", "full")
        .fillna(0, count_cols)
        .select(
            "symbol",
            F.lit(as_of).alias("as_of"),
            *count_cols,
            "last_date_id",
            "last_price",
        )
    )
