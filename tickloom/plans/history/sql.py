"""DuckDB SQL equivalents of the history jobs, run against the input tables."""

from tickloom.functions.sql import slot

DAILY_HISTORY = """
SELECT symbol, strftime(bar_time, '%Y%m%d')::BIGINT AS date_id, bar_time::DATE AS bar_date,
       0 AS hour_of_day, close_price AS price, open_price, close_price, volume,
       bar_date::TIMESTAMP AS day_start
FROM daily_bars WHERE bar_time >= '2002-01-01'
QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY bar_time DESC) = 1
"""

MINUTE_HISTORY_BY_HOUR = """
WITH eves AS (SELECT symbol, min(bar_time)::DATE - 1 AS eve FROM minute_bars GROUP BY symbol),
minutes AS (
    SELECT symbol, bar_time::DATE + to_minutes(unnest(range(1440))) AS bar_time,
           open_price, high_price, low_price, close_price, volume / 1440 AS volume
    FROM daily_bars JOIN eves USING (symbol) WHERE bar_time::DATE BETWEEN eve - 365 AND eve
    UNION ALL BY NAME SELECT * FROM minute_bars
)
SELECT symbol, bar_time::DATE AS bar_date, hour(bar_time)::INT AS hour_of_day,
       count(*) AS n_rows, count(*) - count(DISTINCT bar_time) AS n_duplicates,
       avg(open_price * 10) AS mean_open, max(high_price * 10) AS max_high,
       min(low_price * 10) AS min_low, avg(close_price * 10) AS mean_close,
       sum(volume) AS total_volume
FROM minutes GROUP BY 1, 2, 3
"""

FOUR_HOUR_TOTALS = f"""
SELECT symbol, {slot("bar_time")} AS slot, count(*) AS n_bars, avg(close_price) AS mean_price,
       coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM minute_bars GROUP BY 1, 2
"""
