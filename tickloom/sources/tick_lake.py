"""The price data lake: ticks stored as Parquet, partitioned by tick date.

A lake is written either by the price stream or by :func:`write_ticks`. The stream keeps a metadata
log of its committed files, and Spark ignores any other files in such a directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.errors import InputError, NoDataError
from tickloom.sources.day_folders import (
    DAY_PARTITION_COLUMNS,
    DAY_PARTITION_SCHEMA,
    derive_day_partition_columns,
    folder_date,
    get_partition_paths_for_range,
)
from tickloom.sources.files import FileSystemClient
from tickloom.sources.partitions import (
    build_partitioned_writer,
    read_partitions,
    with_dynamic_overwrite,
)
from tickloom.sources.tables import SCHEMAS

_SCHEMA = f"{SCHEMAS['price_ticks']}, msg_id bigint, {DAY_PARTITION_SCHEMA}"


def write_ticks(ticks_df: DataFrame, lake_path: str) -> None:
    """Write the ticks with a non-null timestamp, overwriting the affected day partitions."""
    fs = FileSystemClient(ticks_df.sparkSession)
    if _has_streaming_metadata(fs, lake_path):
        raise InputError(
            f"{lake_path} belongs to a stream; publish the ticks to its topic instead"
        )
    fs.make_folder(lake_path)
    valid_df = ticks_df.where(F.col("tick_time").isNotNull())
    output_df = valid_df.withColumns(derive_day_partition_columns(F.col("tick_time")))
    with_dynamic_overwrite(
        build_partitioned_writer(output_df, *DAY_PARTITION_COLUMNS)
    ).parquet(lake_path)


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read all ticks, including their partition columns."""
    return _with_tick_ids(spark.read.schema(_SCHEMA).parquet(lake_path))


def read_days(
    spark: SparkSession, lake_path: str, start_date: date, end_date: date
) -> DataFrame:
    """Read a date range, listing only its partitions. A streaming metadata log avoids listing."""
    if _has_streaming_metadata(FileSystemClient(spark), lake_path):
        return read_lake(spark, lake_path).where(
            folder_date().between(start_date, end_date)
        )
    return _with_tick_ids(
        read_partitions(
            spark,
            lake_path,
            _SCHEMA,
            get_partition_paths_for_range(start_date, end_date),
        )
    )


def read_month(spark: SparkSession, lake_path: str, year: int, month: int) -> DataFrame:
    """Read one month of ticks without opening files from other months."""
    fs = FileSystemClient(spark)
    month_dir = f"year={year}/month={month}"
    if not fs.first_matching(f"{lake_path}/{month_dir}/*/*.parquet"):
        raise NoDataError(f"{lake_path} has no files for {year}-{month:02d}")
    if _has_streaming_metadata(fs, lake_path):
        ticks_df = read_lake(spark, lake_path).where(
            (F.col("year") == year) & (F.col("month") == month)
        )
    else:
        ticks_df = _with_tick_ids(
            read_partitions(spark, lake_path, _SCHEMA, [month_dir])
        )
    return ticks_df.drop(*DAY_PARTITION_COLUMNS)


def get_latest_month(ticks_df: DataFrame) -> tuple[int, int]:
    """Return the year and month of the latest tick."""
    (latest_date,) = ticks_df.agg(F.max("tick_time").cast("date")).first()
    if latest_date is None:
        raise NoDataError("no tick has a time")
    return latest_date.year, latest_date.month


def _has_streaming_metadata(fs: FileSystemClient, lake_path: str) -> bool:
    return fs.exists(f"{lake_path}/_spark_metadata")


def _with_tick_ids(ticks_df: DataFrame) -> DataFrame:
    """Use the message ID as the tick ID for streamed ticks."""
    return ticks_df.withColumn("tick_id", F.coalesce("tick_id", "msg_id")).drop(
        "msg_id"
    )
