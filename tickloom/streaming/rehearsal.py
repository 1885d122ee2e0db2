"""Simulate the nightly shutdown on real messages to verify checkpoint recovery."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import time_literal
from tickloom.sources.bus import PRICE_TOPIC, FolderBus
from tickloom.sources.day_folders import DAY_PARTITION_COLUMNS
from tickloom.sources.workspace import materialise
from tickloom.streaming.prices import LAKE_SCHEMA, stream_to_lake
from tickloom.streaming.runner import StreamRunner, await_queries


def simulate_restart(archive: DataFrame, stop_at: datetime, work_dir: str) -> DataFrame:
    """Replay archived messages into a new lake in ``work_dir`` and return daily audit counts.

    The stream runs three times with one checkpoint: on messages that arrived before ``stop_at``,
    on the rest, and with no new input. ``n_rows`` equals ``n_messages`` unless a message was
    duplicated.
    """
    spark = archive.sparkSession
    lake_path = f"{work_dir}/lake"
    bus = FolderBus(f"{work_dir}/bus")
    runner = StreamRunner(f"{work_dir}/checkpoint")

    def run_stream() -> None:
        stream = bus.subscribe(spark, PRICE_TOPIC)
        await_queries(
            *stream_to_lake(stream, lake_path, f"{work_dir}/dead-letters", runner)
        )

    def compute_daily_stats() -> DataFrame:
        by_day = (
            spark.read.schema(LAKE_SCHEMA)
            .parquet(lake_path)
            .groupBy(*DAY_PARTITION_COLUMNS)
        )
        return by_day.agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("msg_id").alias("n_messages"),
            F.max("tick_time").alias("last_tick_time"),
        )

    is_before_stop = F.col("arrived_at") < time_literal(stop_at)
    archive.where(is_before_stop).write.parquet(bus.path)
    run_stream()
    counts_at_stop = materialise(
        compute_daily_stats().selectExpr(
            *DAY_PARTITION_COLUMNS, "n_rows AS n_before_stop"
        ),
        "at-stop",
    )

    archive.where(~is_before_stop).write.mode("append").parquet(bus.path)
    run_stream()
    run_stream()
    daily_stats = (
        compute_daily_stats()
        .join(counts_at_stop, list(DAY_PARTITION_COLUMNS), "left")
        .fillna({"n_before_stop": 0})
    )
    return daily_stats.select(
        *DAY_PARTITION_COLUMNS,
        "n_before_stop",
        "n_rows",
        "n_messages",
        "last_tick_time",
    )
