"""DuckDB SQL equivalents of the lake jobs, run against the input tables."""

FRESHNESS = """
SELECT check_date, count(tick_id) AS n_rows, count(DISTINCT symbol) AS n_symbols,
       max(tick_time) AS last_tick_time, n_rows > 0 AS has_data
FROM (
    SELECT unnest(generate_series(
        min(tick_time)::DATE, max(tick_time)::DATE, INTERVAL 1 DAY))::DATE AS check_date
    FROM price_ticks
) LEFT JOIN price_ticks ON tick_time::DATE = check_date
GROUP BY check_date
"""

LATEST_MONTH = """
SELECT * FROM price_ticks
WHERE tick_time >= (SELECT date_trunc('month', max(tick_time)) FROM price_ticks)
"""
