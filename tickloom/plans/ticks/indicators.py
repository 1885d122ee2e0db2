"""Per-symbol time series indicators over ticks ordered by event time, then arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import rolling
from tickloom.functions.numbers import change_pct, chronological_split
from tickloom.operators.keyed import join_lookup
from tickloom.operators.series import Series

TICK_COLUMNS = ("tick_id", "symbol", "tick_time")
TICK_ORDER = ("tick_time", "tick_id")
VOLATILITY_ROWS = 3


def build_tick_series(
    ticks: DataFrame, *extra_keys: str, before: int = 0, after: int = 0
) -> Series:
    """Build a series of ticks with non-null timestamps, partitioned by symbol and ``extra_keys``."""
    timestamped_ticks = ticks.where(F.col("tick_time").isNotNull())
    return Series.of(
        timestamped_ticks,
        ["symbol", *extra_keys],
        TICK_ORDER,
        before=before,
        after=after,
    )


def is_quote() -> Column:
    """Return a predicate matching ticks with a non-null timestamp and price."""
    return F.col("tick_time").isNotNull() & F.col("price").isNotNull()


def forward_fill(ticks: DataFrame) -> DataFrame:
    """Forward-fill null prices across gaps of any length."""
    series = build_tick_series(ticks).with_columns({"filled_price": F.col("price")})
    was_filled = F.col("price").isNull() & F.col("filled_price").isNotNull()
    filled_ticks = series.forward_filled("filled_price").rows
    return filled_ticks.select(
        *TICK_COLUMNS, "filled_price", was_filled.alias("was_filled")
    )


def interpolate(ticks: DataFrame) -> DataFrame:
    """Linearly interpolate null price, open, high and low values by row position."""
    price_columns = ("price", "open_price", "high_price", "low_price")
    return (
        build_tick_series(ticks)
        .interpolated(*price_columns)
        .rows.select(*TICK_COLUMNS, *price_columns)
    )


def compute_baseline_variation(ticks: DataFrame) -> DataFrame:
    """Compute each price's change from its symbol's first price, without sorting the ticks."""
    quotes = ticks.where(is_quote())
    first_price = F.min_by("price", F.struct(*TICK_ORDER)).alias("base_price")
    price = F.col("price")
    base_price = F.col("base_price")
    return join_lookup(
        quotes, quotes.groupBy("symbol").agg(first_price), "symbol"
    ).select(
        *TICK_COLUMNS,
        price,
        base_price,
        (price - base_price).alias("variation_abs"),
        change_pct(price, base_price).alias("variation_pct"),
    )


def compute_moving_averages(ticks: DataFrame) -> DataFrame:
    """Compute the 7-tick and 30-tick moving averages of the price."""
    series = build_tick_series(ticks, before=rolling.LONG_AVERAGE_ROWS - 1)
    averages = rolling.moving_averages("price", series.window)
    return series.with_columns(averages).rows.select(*TICK_COLUMNS, *averages)


def volatility(ticks: DataFrame) -> DataFrame:
    """Compute the rolling mean and sample standard deviation of the last three prices."""
    series = build_tick_series(ticks, before=VOLATILITY_ROWS - 1)
    rolling_stats = {
        "ma3": rolling.rolling(F.avg, "price", series.window, VOLATILITY_ROWS),
        "volatility": rolling.rolling(
            F.stddev_samp, "price", series.window, VOLATILITY_ROWS
        ),
    }
    return series.with_columns(rolling_stats).rows.select(*TICK_COLUMNS, *rolling_stats)


def build_candles(ticks: DataFrame) -> DataFrame:
    """Build one OHLC candle per tick using only the price column."""
    series = build_tick_series(ticks, before=rolling.CANDLE_ROWS - 1)
    candle_columns = {
        **rolling.candles("price", series.window),
        "candle_close": F.col("price"),
    }
    return series.with_columns(candle_columns).rows.select(
        *TICK_COLUMNS, *candle_columns
    )


def split_chronologically(ticks: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Number the rows of each series and assign the earliest to the training split."""
    split = chronological_split(F.col("row_no"), F.col("n_rows"), train_fraction)
    numbered_ticks = build_tick_series(ticks).numbered(total="n_rows").rows
    return numbered_ticks.select(*TICK_COLUMNS, "row_no", split.alias("split"))
