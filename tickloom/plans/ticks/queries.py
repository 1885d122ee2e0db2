"""Tick queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.ticks import indicators, quality, resampling
from tickloom.sources.tables import read_table


def series_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null prices."""
    return indicators.forward_fill(_read_ticks(spark, data_dir))


def series_linear_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate nulls in four price columns by row position."""
    return indicators.interpolate(_read_ticks(spark, data_dir))


def series_baseline_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price's change from its symbol's first price."""
    return indicators.compute_baseline_variation(_read_ticks(spark, data_dir))


def series_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-tick and 30-tick moving averages of the price."""
    return indicators.compute_moving_averages(_read_ticks(spark, data_dir))


def series_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling volatility over the last three prices at every tick."""
    return indicators.volatility(_read_ticks(spark, data_dir))


def series_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one OHLC candle per tick."""
    return indicators.build_candles(_read_ticks(spark, data_dir))


def series_chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series chronologically into 80% train and 20% test."""
    return indicators.split_chronologically(_read_ticks(spark, data_dir))


def duplicate_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's time range and duplicate timestamps."""
    return quality.count_duplicate_times(_read_ticks(spark, data_dir))


def tick_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks whose price or open falls outside their low-high range."""
    return quality.find_range_violations(_read_ticks(spark, data_dir))


def tick_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each symbol's prices in one pass."""
    return quality.profile_prices(_read_ticks(spark, data_dir))


def tick_calendar_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the ticks to four-hour slots and join the policy rate."""
    rates = read_table(spark, data_dir, "policy_rates")
    return resampling.resample_to_four_hours(_read_ticks(spark, data_dir), rates)


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_ticks")
