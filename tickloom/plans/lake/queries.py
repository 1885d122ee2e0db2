"""Run the lake jobs on a directory of input tables, first writing the ticks to a new lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.plans.lake.upkeep import FRESHNESS_SCHEMA, check_freshness, compact_month
from tickloom.sources.tables import read_table, create_literal_df
from tickloom.sources.tick_lake import get_latest_month, write_ticks
from tickloom.sources.workspace import new_work_dir


def lake_freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the lake has data for each day from the first tick to the last."""
    ticks = read_table(spark, data_dir, "price_ticks")
    lake_path = new_work_dir(spark, "lake")
    tick_date = F.col("tick_time").cast("date")
    first_day, last_day = ticks.agg(F.min(tick_date), F.max(tick_date)).first()
    if first_day is None:
        return create_literal_df(spark, [], FRESHNESS_SCHEMA)
    write_ticks(ticks, lake_path)
    return check_freshness(spark, lake_path, first_day, last_day)


def lake_month_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake's latest month into one dataset sorted by time."""
    ticks = read_table(spark, data_dir, "price_ticks")
    lake_path = new_work_dir(spark, "lake")
    write_ticks(ticks, lake_path)
    return compact_month(
        spark, lake_path, *get_latest_month(ticks), new_work_dir(spark, "month")
    )
