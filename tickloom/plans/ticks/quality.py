"""Data quality checks and profiling for the tick history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.statistics import QUARTILES

# The relative rank error of an approximate quartile is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1000


def count_duplicate_times(ticks: DataFrame) -> DataFrame:
    """Report each symbol's time range, duplicate timestamps and timestamps with price conflicts."""
    timestamp_stats = ticks.groupBy("symbol", "tick_time").agg(
        F.count("*").alias("n"), (F.min("price") < F.max("price")).alias("conflicts")
    )
    has_timestamp = F.col("tick_time").isNotNull()
    n_ticks = F.col("n")
    return timestamp_stats.groupBy("symbol").agg(
        F.sum(n_ticks).alias("n_rows"),
        F.sum(F.when(has_timestamp, 0).otherwise(n_ticks)).alias("n_untimed"),
        F.min("tick_time").alias("first_time"),
        F.max("tick_time").alias("last_time"),
        F.sum(F.when(has_timestamp, n_ticks - 1).otherwise(0)).alias("n_duplicates"),
        F.count_if(has_timestamp & F.col("conflicts")).alias("n_conflicts"),
    )


def find_range_violations(ticks: DataFrame) -> DataFrame:
    """Find ticks whose price or open falls outside their low-high range."""
    required_high = F.greatest("price", "open_price")
    required_low = F.least("price", "open_price")
    return ticks.select(
        "tick_id",
        "symbol",
        "high_price",
        "low_price",
        required_high.alias("needed_high"),
        required_low.alias("needed_low"),
        F.coalesce(F.col("high_price") < required_high, F.lit(False)).alias(
            "high_too_low"
        ),
        F.coalesce(F.col("low_price") > required_low, F.lit(False)).alias(
            "low_too_high"
        ),
    ).where(F.col("high_too_low") | F.col("low_too_high"))


def profile_prices(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's exact price count, min, max and mean, plus approximate quartiles."""
    quartiles = F.percentile_approx(
        "price", list(QUARTILES.values()), QUARTILE_ACCURACY
    )
    return (
        ticks.where(F.col("price").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_values"),
            F.min("price").alias("min_price"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("price").alias("max_price"),
            F.avg("price").alias("mean_price"),
        )
    )
