"""DuckDB reference SQL for the tick queries."""

from tickloom.functions.sql import change_pct, interpolated, rolling, slot

TICK_COLUMNS = "tick_id, symbol, tick_time"
_WINDOW = "WINDOW w AS (PARTITION BY symbol ORDER BY tick_time, tick_id)"
FROM_TICK_SERIES = f"FROM price_ticks WHERE tick_time IS NOT NULL {_WINDOW}"
_FROM_QUOTES = "FROM price_ticks WHERE tick_time IS NOT NULL AND price IS NOT NULL"

FORWARD_FILLED = f"""
SELECT {TICK_COLUMNS}, last_value(price IGNORE NULLS) OVER w AS filled_price,
       price IS NULL AND filled_price IS NOT NULL AS was_filled
{FROM_TICK_SERIES}
"""

INTERPOLATED = f"""
SELECT {TICK_COLUMNS}, {interpolated("price")} AS price, {interpolated("open_price")} AS open_price,
       {interpolated("high_price")} AS high_price, {interpolated("low_price")} AS low_price
FROM (SELECT *, row_number() OVER w AS pos {FROM_TICK_SERIES}) {_WINDOW}
"""

BASELINE_VARIATION = f"""
SELECT {TICK_COLUMNS}, price, first_value(price) OVER w AS base_price, price - base_price AS variation_abs,
       {change_pct("price", "base_price")} AS variation_pct
{_FROM_QUOTES} {_WINDOW}
"""

MOVING_AVERAGES = f"""
SELECT {TICK_COLUMNS}, {rolling("avg", "price", 7)} AS ma7, {rolling("avg", "price", 30)} AS ma30 {FROM_TICK_SERIES}
"""

VOLATILITY = f"""
SELECT {TICK_COLUMNS}, {rolling("avg", "price", 3)} AS ma3,
       {rolling("stddev_samp", "price", 3)} AS volatility
{FROM_TICK_SERIES}
"""

CANDLES = f"""
SELECT {TICK_COLUMNS}, lag(price) OVER w AS candle_open, {rolling("max", "price", 5)} AS candle_high,
       {rolling("min", "price", 5)} AS candle_low, price AS candle_close
{FROM_TICK_SERIES}
"""

CHRONOLOGICAL_SPLIT = f"""
SELECT {TICK_COLUMNS}, row_number() OVER w AS row_no,
       if(row_no <= count(*) OVER (PARTITION BY symbol) * 4 // 5, 'train', 'test') AS split
{FROM_TICK_SERIES}
"""

DUPLICATE_TIMES = """
SELECT symbol, count(*) AS n_rows, count(*) - count(tick_time) AS n_untimed,
       min(tick_time) AS first_time, max(tick_time) AS last_time,
       count(tick_time) - count(DISTINCT tick_time) AS n_duplicates,
       count(DISTINCT tick_time) FILTER (n_prices > 1) AS n_conflicts
FROM (
    SELECT *, count(DISTINCT price) OVER (PARTITION BY symbol, tick_time) AS n_prices
    FROM price_ticks
) GROUP BY symbol
"""

RANGE_VIOLATIONS = """
SELECT tick_id, symbol, high_price, low_price,
       greatest(price, open_price) AS needed_high, least(price, open_price) AS needed_low,
       coalesce(high_price < needed_high, false) AS high_too_low,
       coalesce(low_price > needed_low, false) AS low_too_high
FROM price_ticks WHERE high_too_low OR low_too_high
"""

FOUR_HOUR_CALENDAR = f"""
WITH slots AS (
    SELECT symbol, {slot("tick_time")} AS date_id, count(*) AS n_ticks, avg(price) AS price
    {_FROM_QUOTES} GROUP BY 1, 2
), calendar AS (
    SELECT symbol, unnest(generate_series(min(date_id), max(date_id), INTERVAL 4 HOURS)) AS date_id
    FROM slots GROUP BY symbol
), filled AS (
    SELECT symbol, date_id, coalesce(n_ticks, 0) AS n_ticks, {interpolated("price")} AS price
    FROM (SELECT *, epoch(date_id) AS pos FROM calendar LEFT JOIN slots USING (symbol, date_id))
    WINDOW w AS (PARTITION BY symbol ORDER BY date_id)
), rates AS (
    SELECT rate_date::TIMESTAMP AS since, policy_rate FROM policy_rates
    WHERE policy_rate IS NOT NULL AND file_date = (SELECT max(file_date) FROM policy_rates)
)
SELECT filled.*, policy_rate, {rolling("avg", "price", 7)} AS ma7
FROM filled ASOF LEFT JOIN rates ON date_id >= since
WINDOW w AS (PARTITION BY symbol ORDER BY date_id)
"""

DAILY_CLOSES = f"""
SELECT *, {change_pct("last_price", "lag(last_price) OVER w")} AS change_pct
FROM (
    SELECT symbol, tick_time::DATE AS trade_date,
           last(price ORDER BY tick_time, tick_id) AS last_price
    {_FROM_QUOTES} GROUP BY 1, 2
) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
"""
