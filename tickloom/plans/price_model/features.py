"""Price model features, shared by training, evaluation and scoring."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.rolling import previous_values
from tickloom.operators.series import Series
from tickloom.plans.ticks.indicators import build_tick_series

N_LAGS = 30
HORIZON = 30
MIN_TICKS = N_LAGS + 1 + HORIZON

_PRICE_COLUMNS = ("price", "close_price", "high_price", "low_price", "open_price")


def lags(window: WindowSpec) -> Column:
    """Return the previous 30 prices, most recent first, or null if any is missing."""
    return F.reverse(previous_values("price", window, N_LAGS))


def build_lag_features(ticks: DataFrame, *group_columns: str) -> Series:
    """Add nullable ``lags`` and ``target`` columns to every tick that has a timestamp."""
    series = build_tick_series(ticks, *group_columns, before=N_LAGS, after=HORIZON)
    target = F.lead("price", HORIZON).over(series.window)
    return series.with_columns({"lags": lags(series.window), "target": target})


def build_training_rows(ticks: DataFrame, *group_columns: str) -> Series:
    """Return the ticks whose five price columns, lags and target are all non-null."""
    is_complete = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in _PRICE_COLUMNS)
    )
    features = build_lag_features(
        ticks.withColumn("is_complete", is_complete), *group_columns
    )
    return features.where(
        F.col("is_complete") & F.col("lags").isNotNull() & F.col("target").isNotNull()
    )
