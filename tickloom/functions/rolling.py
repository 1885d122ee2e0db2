"""Expressions over ordered windows. Frames are row-based, not time-based."""

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

SHORT_AVERAGE_ROWS = 7
LONG_AVERAGE_ROWS = 30
CANDLE_ROWS = 5


def rolling(
    agg_func: Callable[[str], Column], column: str, window: WindowSpec, n: int
) -> Column:
    """Aggregate the ``n`` rows ending at the current row; null if fewer than ``n`` are non-null."""
    frame = window.rowsBetween(1 - n, 0)
    return F.when(F.count(column).over(frame) == n, agg_func(column).over(frame))


def previous_values(column: str, window: WindowSpec, n: int) -> Column:
    """Collect the previous ``n`` values, oldest first; null if fewer than ``n`` are non-null."""
    frame = window.rowsBetween(-n, -1)
    return F.when(F.count(column).over(frame) == n, F.collect_list(column).over(frame))


def previous_non_null(column: str, window: WindowSpec) -> Column:
    """Return the last non-null value before the current row, with unbounded lookback."""
    frame = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.last(column, ignorenulls=True).over(frame)


def next_non_null(column: str, window: WindowSpec) -> Column:
    """Return the first non-null value after the current row.

    Uses ``lead`` because an unbounded following frame takes quadratic time.
    """
    return F.expr(f"lead(`{column}`) IGNORE NULLS").over(window)


def moving_averages(column: str, window: WindowSpec) -> dict[str, Column]:
    """Return the short and long moving averages shown on every chart."""
    return {
        "ma7": rolling(F.avg, column, window, SHORT_AVERAGE_ROWS),
        "ma30": rolling(F.avg, column, window, LONG_AVERAGE_ROWS),
    }


def candles(column: str, window: WindowSpec) -> dict[str, Column]:
    """Derive candlesticks: open is the previous price, high and low are its rolling max and min."""
    return {
        "candle_open": F.lag(column).over(window),
        "candle_high": rolling(F.max, column, window, CANDLE_ROWS),
        "candle_low": rolling(F.min, column, window, CANDLE_ROWS),
    }
