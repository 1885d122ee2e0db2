"""Star schema warehouse: a price fact table with date and market dimensions."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.errors import NoDataError
from tickloom.functions.times import month_key
from tickloom.operators.concurrent import run_concurrently
from tickloom.plans.market.processed_zone import (
    DATE_DIMENSION_SCHEMA,
    MARKET_DIMENSION_SCHEMA,
    Star,
    build_date_dimension,
)
from tickloom.sources.commit_log import together
from tickloom.sources.files import FileSystemClient
from tickloom.sources.keyed_table import KeyedTable, TableSpec
from tickloom.sources.tables import SCHEMAS

# A load covers 31 days, so it rewrites at most three monthly partitions regardless of table size.
FACTS_LAYOUT = TableSpec(
    SCHEMAS["warehouse_facts"],
    ("symbol", "date_id"),
    lambda: month_key(F.col("date_id")),
)
DATES_LAYOUT = TableSpec(DATE_DIMENSION_SCHEMA, ("date_id",), lambda: F.year("date_id"))
# Row numbers restart at 1, so each load updates nearly all keys; partitioning would not help.
MARKETS_LAYOUT = TableSpec(
    f"{MARKET_DIMENSION_SCHEMA}, loaded_from date", ("symbol", "market_id")
)


class Warehouse:
    """Manages the three tables under one root, creating missing ones and committing them together."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self.facts = KeyedTable(spark, f"{root}/facts", FACTS_LAYOUT)
        self.dates = KeyedTable(spark, f"{root}/dim_date", DATES_LAYOUT)
        self.markets = KeyedTable(spark, f"{root}/dim_market", MARKETS_LAYOUT)

    def restore(self, facts: DataFrame) -> None:
        """Restore the fact table from an export and rebuild the date dimension from it."""
        with together(FileSystemClient(self._spark), self._root):
            run_concurrently(
                self._spark,
                lambda: self.facts.replace(facts),
                lambda: self.dates.replace(build_date_dimension(facts)),
            )

    def load(self, star: Star) -> DataFrame:
        """Merge processed days into both dimensions, then the facts; return the replaced facts.

        Multiple days are merged in one pass, equivalent to loading them in chronological order.
        """
        dimension_merges = partial(self.merge_dates, star), partial(
            self.merge_markets, star
        )
        with together(FileSystemClient(self._spark), self._root):
            run_concurrently(self._spark, *dimension_merges)
            return self.facts.upsert_last(star.fact, ["file_date", "row_no"])

    def merge_dates(self, star: Star) -> None:
        """Insert new slots into the date dimension; attributes of existing slots are immutable."""
        self.dates.insert_new(star.dim_date.drop("file_date").distinct())

    def merge_markets(self, star: Star) -> None:
        """Upsert index volumes by symbol and row number; later loads change a key's ``date_id``."""
        dim_market = star.dim_market.withColumnRenamed("file_date", "loaded_from")
        self.markets.upsert_last(dim_market, ["loaded_from"])

    def reload(self, star: Star) -> None:
        """Overwrite all tables with one processed day, without deduplicating facts by slot."""
        if star.fact.isEmpty():
            raise NoDataError(
                "refusing to replace the warehouse by a day without facts"
            )
        dim_market = star.dim_market.withColumnRenamed("file_date", "loaded_from")
        with together(FileSystemClient(self._spark), self._root):
            run_concurrently(
                self._spark,
                lambda: self.dates.replace(star.dim_date),
                lambda: self.markets.replace(dim_market),
                lambda: self.facts.replace(star.fact),
            )

    def facts_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read all facts in the months overlapping the date range, pruning other partitions."""
        start_month, end_month = (
            day.year * 100 + day.month for day in (start_date, end_date)
        )
        return self.facts.read(lambda month: month.between(start_month, end_month))

    def dated_facts(self) -> DataFrame:
        """Join the fact table to the date dimension."""
        return self.facts.read().join(self.dates.read(), "date_id")

    def check_keys(self) -> DataFrame:
        """Count duplicate keys and orphaned date references per table; Parquet allows both."""
        date_keys = (
            self.dates.read()
            .select("date_id", F.lit(True).alias("is_known"))
            .distinct()
        )
        tables = {
            "facts": self.facts,
            "dim_date": self.dates,
            "dim_market": self.markets,
        }
        reports = []
        for name, table in tables.items():
            joined = table.read().join(date_keys, "date_id", "left")
            key_counts = joined.groupBy(*table.layout.key).agg(
                F.count("*").alias("n"), F.count("is_known").alias("n_known")
            )
            totals = key_counts.agg(
                F.lit(name).alias("table_name"),
                F.sum("n").alias("n_rows"),
                (F.sum("n") - F.count("*")).alias("n_repeated_keys"),
                (F.sum("n") - F.sum("n_known")).alias("n_unknown_dates"),
            )
            reports.append(totals.fillna(0))
        return reduce(DataFrame.unionByName, reports)
