"""DuckDB reference SQL for the price model's training rows."""

from tickloom.plans.ticks.sql import FROM_TICK_SERIES, TICK_COLUMNS

_LAGS = ", ".join(f"lag(price, {offset}) OVER w" for offset in range(1, 31))

TRAINING_ROWS = f"""
SELECT {TICK_COLUMNS}, [{_LAGS}] AS lags, lead(price, 30) OVER w AS target
{FROM_TICK_SERIES}
QUALIFY list_count(lags) = 30 AND target IS NOT NULL
    AND price + close_price + high_price + low_price + open_price IS NOT NULL
"""
