"""DuckDB reference queries that compute the market jobs' expected output from the input tables."""

from tickloom.functions.sql import (
    BAR_TIME_PATTERN,
    interpolated,
    quarter_label,
    slot,
    wall_time,
)

_WALL_TIME = wall_time("raw_date", BAR_TIME_PATTERN)
_SLOT = slot(_WALL_TIME)
_MEASURES = "price, volume, index_price, policy_rate, variation_pct, variation_abs"
_CALENDAR = """
SELECT file_date, symbol, unnest(generate_series(
    file_date - INTERVAL 30 DAYS, file_date + INTERVAL 20 HOURS, INTERVAL 4 HOURS)) AS date_id
FROM (SELECT DISTINCT file_date, ticker_symbol AS symbol FROM raw_bars)
"""

LANDED_ROWS = """
SELECT 'raw_bars' AS feed, file_date, nullif(ticker_symbol, '') AS symbol,
       nullif(raw_date, '') AS time_text, close_price AS amount, coalesce(volume, 0) AS volume
FROM raw_bars
UNION ALL
SELECT 'index_bars', file_date, NULL, nullif(raw_date, ''), index_price, index_volume
FROM index_bars
UNION ALL
SELECT 'policy_rates', file_date, NULL, rate_date::VARCHAR, policy_rate, NULL FROM policy_rates
"""

ALIGNED_ROWS = f"""
WITH bars AS (
    SELECT file_date, ticker_symbol AS symbol, {_SLOT} AS date_id, ingestion_timestamp,
           close_price AS price, coalesce(volume, 0)::DOUBLE AS volume
    FROM raw_bars
), index_slots AS (
    SELECT file_date, {_SLOT} AS date_id, avg(index_price) AS index_price,
           coalesce(sum(index_volume), 0)::DOUBLE AS index_volume
    FROM index_bars GROUP BY 1, 2
), joined AS (
    SELECT *, row_number() OVER (
        PARTITION BY file_date, symbol ORDER BY date_id, ingestion_timestamp) AS pos
    FROM (SELECT *, date_trunc('month', date_id)::DATE AS rate_date FROM ({_CALENDAR}))
    LEFT JOIN bars USING (file_date, symbol, date_id)
    LEFT JOIN index_slots USING (file_date, date_id)
    LEFT JOIN policy_rates USING (file_date, rate_date)
), filled AS (
    SELECT file_date, symbol, pos, date_id,
           {interpolated("price")} AS price,
           {interpolated("volume")} AS volume,
           {interpolated("index_price")} AS index_price,
           {interpolated("index_volume")} AS index_volume,
           last_value(policy_rate IGNORE NULLS) OVER w AS policy_rate
    FROM joined WINDOW w AS (PARTITION BY file_date, symbol ORDER BY pos)
), priced AS (
    SELECT *, row_number() OVER w AS row_no, first_value(price) OVER w AS base,
           if(abs(price - base) <= 1e-9, 0, price - base) AS variation_abs
    FROM filled WHERE price IS NOT NULL WINDOW w AS (PARTITION BY file_date, symbol ORDER BY pos)
)
SELECT file_date, symbol, row_no, date_id, price, volume, index_price, index_volume, policy_rate,
       variation_abs / nullif(base, 0) * 100 AS variation_pct, variation_abs
FROM priced
"""

MERGED_FACTS = f"""
WITH incoming AS (
    SELECT symbol, date_id, {_MEASURES} FROM ({ALIGNED_ROWS})
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date_id ORDER BY file_date DESC, row_no DESC) = 1
)
SELECT * FROM incoming
UNION ALL SELECT * FROM warehouse_facts ANTI JOIN incoming USING (symbol, date_id)
"""

MERGED_DATES = f"""
SELECT date_id, day(date_id)::INT AS day_of_month, month(date_id)::INT AS month_no,
       year(date_id)::INT AS year_no, hour(date_id)::INT AS hour_of_day,
       {quarter_label("date_id")} AS quarter_label
FROM (SELECT date_id FROM warehouse_facts UNION SELECT date_id FROM ({ALIGNED_ROWS}))
"""

MERGED_MARKETS = f"""
SELECT symbol, row_no AS market_id, date_id, index_volume, file_date AS loaded_from
FROM ({ALIGNED_ROWS})
QUALIFY row_number() OVER (PARTITION BY symbol, row_no ORDER BY file_date DESC) = 1
"""

KEY_VIOLATIONS = f"""
WITH aligned AS ({ALIGNED_ROWS}),
latest AS (SELECT * FROM aligned WHERE file_date = (SELECT max(file_date) FROM aligned)),
stored AS (
    SELECT 'merge' AS after, 'facts' AS table_name, symbol, epoch_us(date_id) AS id, date_id
    FROM ({MERGED_FACTS})
    UNION ALL SELECT 'merge', 'dim_date', '', epoch_us(date_id), date_id FROM ({MERGED_DATES})
    UNION ALL SELECT 'merge', 'dim_market', symbol, market_id, date_id FROM ({MERGED_MARKETS})
    UNION ALL SELECT 'reload', 'facts', symbol, epoch_us(date_id), date_id FROM latest
    UNION ALL SELECT DISTINCT 'reload', 'dim_date', '', epoch_us(date_id), date_id FROM latest
    UNION ALL SELECT 'reload', 'dim_market', symbol, row_no, date_id FROM latest
),
dates AS (SELECT DISTINCT after, date_id, true AS known FROM stored WHERE table_name = 'dim_date')
SELECT after, table_name, count(*) AS n_rows,
       count(*) - count(DISTINCT (symbol, id)) AS n_repeated_keys,
       count(*) - count(known) AS n_unknown_dates
FROM stored LEFT JOIN dates USING (after, date_id) GROUP BY after, table_name
"""

RELOADED_FACTS = f"""
SELECT symbol, date_id, {quarter_label("date_id")} AS quarter_label, {_MEASURES}
FROM ({ALIGNED_ROWS}) WHERE file_date = (SELECT max(file_date) FROM raw_bars)
"""

FIRST_LOAD_REPORT = f"""
WITH due AS (SELECT min(file_date) AS file_date FROM raw_bars),
aligned AS (SELECT * FROM ({ALIGNED_ROWS}) SEMI JOIN due USING (file_date)),
incoming AS (
    SELECT symbol, date_id, count(*) AS n, arg_max(price, row_no) AS price
    FROM aligned GROUP BY symbol, date_id
), loaded AS (
    SELECT symbol, sum(n) AS n_aligned,
           count(n) FILTER (held.price IS NOT NULL) AS n_updated,
           count(n) FILTER (held.price IS NULL) AS n_inserted,
           count(*) AS n_facts, max(date_id) AS last_date_id,
           arg_max(coalesce(incoming.price, held.price), date_id) AS last_price
    FROM incoming FULL JOIN warehouse_facts held USING (symbol, date_id) GROUP BY symbol
), fetched AS (
    SELECT ticker_symbol AS symbol, count(*) AS n_raw
    FROM raw_bars SEMI JOIN due USING (file_date) GROUP BY 1
)
SELECT symbol, (SELECT file_date FROM due) AS as_of, coalesce(n_raw, 0) AS n_raw,
       coalesce(n_aligned, 0)::BIGINT AS n_aligned, coalesce(n_updated, 0) AS n_updated,
       coalesce(n_inserted, 0) AS n_inserted, coalesce(n_facts, 0) AS n_facts,
       last_date_id, last_price
FROM fetched FULL JOIN loaded USING (symbol)
"""

BAR_TIMES = f"""
SELECT file_date, ticker_symbol AS symbol, ingestion_timestamp, {_WALL_TIME} AS wall_time,
       {slot("wall_time")} AS slot, date_trunc('month', wall_time)::DATE AS month_start,
       (month_start - INTERVAL 1 MONTH)::DATE AS previous_month,
       (month_start + INTERVAL 1 MONTH)::DATE AS next_month,
       {quarter_label("wall_time")} AS quarter_label,
       strftime(wall_time, '%Y%m%d')::BIGINT AS date_key
FROM raw_bars
"""

CALENDAR_COVERAGE = f"""
WITH bars AS (
    SELECT file_date, ticker_symbol AS symbol, {_SLOT} AS date_id, close_price, 1 AS bar
    FROM raw_bars
), slots AS (
    SELECT file_date, symbol, count(bar) AS n, count(close_price) = 0 AS is_gap,
           sum(count(close_price)) OVER (PARTITION BY file_date, symbol ORDER BY date_id) AS run
    FROM ({_CALENDAR}) LEFT JOIN bars USING (file_date, symbol, date_id)
    GROUP BY file_date, symbol, date_id
), runs AS (
    SELECT file_date, symbol, sum(n) AS n_inside, sum(greatest(n - 1, 0)) AS n_surplus,
           count(*) FILTER (is_gap) AS n_gaps
    FROM slots GROUP BY file_date, symbol, run
), counts AS (
    SELECT file_date, symbol, count(*) AS n_bars, count(date_id) AS n_readable
    FROM bars GROUP BY file_date, symbol
)
SELECT file_date, symbol, n_bars, n_bars - n_readable AS n_unreadable,
       (n_readable - sum(n_inside))::BIGINT AS n_outside, sum(n_surplus)::BIGINT AS n_surplus,
       sum(n_gaps)::BIGINT AS n_gaps, max(n_gaps) AS longest_gap
FROM counts JOIN runs USING (file_date, symbol) GROUP BY file_date, symbol, n_bars, n_readable
"""

REVISIONS = f"""
WITH kept AS (
    SELECT file_date, ticker_symbol AS symbol, {_SLOT} AS slot, close_price, volume
    FROM raw_bars WHERE slot IS NOT NULL AND contains(raw_date, ':')
    QUALIFY row_number() OVER (
        PARTITION BY file_date, symbol, slot ORDER BY ingestion_timestamp DESC) = 1
)
SELECT file_date, symbol, slot, lag(file_date) OVER w AS previous_file_date,
       lag(close_price) OVER w AS old_close, close_price AS new_close,
       lag(volume) OVER w AS old_volume, volume AS new_volume
FROM kept WINDOW w AS (PARTITION BY symbol, slot ORDER BY file_date)
QUALIFY previous_file_date IS NOT NULL
    AND (old_close IS DISTINCT FROM new_close OR old_volume IS DISTINCT FROM new_volume)
"""
