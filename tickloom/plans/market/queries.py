"""Market job entry points. Each reads input tables and writes any output to a new work directory."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.errors import NoDataError
from tickloom.operators.concurrent import run_concurrently
from tickloom.plans.market import audits
from tickloom.plans.market.daily_run import MarketOutputPaths, run_market_day
from tickloom.plans.market.processed_zone import (
    ProcessedZone,
    Star,
    build_date_dimension,
)
from tickloom.plans.market.raw_zone import Feeds, RawZone
from tickloom.plans.market.warehouse import Warehouse
from tickloom.sources.tables import read_table
from tickloom.sources.workspace import new_work_dir


def raw_zone_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three feeds as date-partitioned CSV and return the rows, empty strings as null."""
    landed = _land_feeds(spark, data_dir)
    bars = landed.raw_bars.selectExpr(
        "'raw_bars'", "file_date", "ticker_symbol", "raw_date", "close_price", "volume"
    )
    index_bars = landed.index_bars.selectExpr(
        "'index_bars'", "file_date", "NULL", "raw_date", "index_price", "index_volume"
    )
    rates = landed.policy_rates.selectExpr(
        "'policy_rates'",
        "file_date",
        "NULL",
        "string(rate_date)",
        "policy_rate",
        "NULL",
    )
    columns = ("feed", "file_date", "symbol", "time_text", "amount", "volume")
    return bars.union(index_bars).union(rates).toDF(*columns).replace("", None)


def market_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and align the feeds for all fetch dates and return the processed fact table."""
    return _build_star_tables(spark, data_dir).fact


def star_warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all processed days into the existing fact table and return it."""
    warehouse, star = _prepare_warehouse_load(spark, data_dir)
    warehouse.load(star)
    return warehouse.facts.read()


def star_dim_date_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the existing facts, then insert any new processed slots."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    warehouse.dates.replace(
        build_date_dimension(read_table(spark, data_dir, "warehouse_facts"))
    )
    warehouse.merge_dates(_build_star_tables(spark, data_dir))
    return warehouse.dates.read()


def star_dim_market_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the processed days sequentially into an empty market dimension."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    zone = ProcessedZone(spark, new_work_dir(spark, "processed-zone"))
    for day in zone.transform(_land_feeds(spark, data_dir)).days:
        warehouse.merge_markets(zone.read([day]))
    return warehouse.markets.read()


def star_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the warehouse with the latest fetch and return the facts with quarter labels."""
    warehouse, star = _prepare_warehouse_load(
        spark, data_dir, _get_fetch_date(spark, data_dir, F.max)
    )
    warehouse.reload(star)
    measures = [
        "price",
        "volume",
        "index_price",
        "policy_rate",
        "variation_pct",
        "variation_abs",
    ]
    return warehouse.dated_facts().select(
        "symbol", "date_id", "quarter_label", *measures
    )


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key integrity after merging all processed days and after reloading the latest day.

    A merge must leave no violations. A reload does not deduplicate facts within a slot, so those
    are reported as duplicate keys.
    """
    warehouse, star = _prepare_warehouse_load(spark, data_dir)
    warehouse.load(star)
    merge_report = warehouse.check_keys().select(F.lit("merge").alias("after"), "*")
    warehouse.reload(star.of_day(star.days[-1]))
    return merge_report.union(warehouse.check_keys().select(F.lit("reload"), "*"))


def market_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for the earliest fetch date and return its load report."""
    paths = MarketOutputPaths.under(new_work_dir(spark, "market"))
    Warehouse(spark, paths.warehouse).restore(
        read_table(spark, data_dir, "warehouse_facts")
    )
    as_of = _get_fetch_date(spark, data_dir, F.min)
    return run_market_day(Feeds.from_tables(spark, data_dir), as_of, paths)


def bar_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw bar's timestamp and derive its slot, month, quarter and date key."""
    return audits.parse_bar_times(read_table(spark, data_dir, "raw_bars"))


def calendar_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calendar coverage for each fetch before gap filling."""
    return audits.audit_calendar_coverage(read_table(spark, data_dir, "raw_bars"))


def bar_snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bars that the provider changed between fetches."""
    return audits.find_revisions(read_table(spark, data_dir, "raw_bars"))


def _land_feeds(spark: SparkSession, data_dir: str, day: date | None = None) -> Feeds:
    zone = RawZone(spark, new_work_dir(spark, "raw-zone"))
    zone.land(Feeds.from_tables(spark, data_dir), day)
    return zone.read()


def _build_star_tables(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> Star:
    zone = ProcessedZone(spark, new_work_dir(spark, "processed-zone"))
    return zone.transform(_land_feeds(spark, data_dir, day))


def _prepare_warehouse_load(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> tuple[Warehouse, Star]:
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    _, star = run_concurrently(
        spark,
        lambda: warehouse.restore(read_table(spark, data_dir, "warehouse_facts")),
        lambda: _build_star_tables(spark, data_dir, day),
    )
    return warehouse, star


def _get_fetch_date(
    spark: SparkSession, data_dir: str, agg_func: Callable[[str], Column]
) -> date:
    (day,) = read_table(spark, data_dir, "raw_bars").agg(agg_func("file_date")).first()
    if day is None:
        raise NoDataError("no bars were fetched")
    return day
