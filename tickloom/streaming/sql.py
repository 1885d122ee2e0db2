"""DuckDB batch queries that reproduce the streaming jobs' outputs from the input tables."""

from tickloom.functions.sql import (
    PUBLISHED_TIME_PATTERN,
    QUOTE_TIME_PATTERN,
    ascii_lower,
    change_pct,
    rolling,
    slot,
    wall_time,
)
from tickloom.streaming.messages import NEWS_FIELDS, PRICE_FIELDS

_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"


def _topic_messages_sql(topic: str) -> str:
    parsed = "try_cast(payload AS JSON)"
    return f"""
    SELECT *, if(json_type({parsed}) = 'OBJECT', {parsed}, NULL) AS doc
    FROM bus_messages WHERE topic = '{topic}'"""


def _json_field_sql(name: str, json_types: str = "'VARCHAR'") -> str:
    return f"if(json_type(doc, '{name}') IN ({json_types}), doc ->> '{name}', NULL)"


def _json_number_sql(name: str) -> str:
    return _json_field_sql(name, f"{_JSON_INTEGER_TYPES}, 'DOUBLE'") + "::DOUBLE"


_PRICES = f"""
SELECT *, msg_key AS symbol, {wall_time(_json_field_sql("Datetime"), QUOTE_TIME_PATTERN)} AS tick_time,
       {", ".join(f"{_json_number_sql(field)} AS {column}" for field, column in PRICE_FIELDS.items())}
FROM ({_topic_messages_sql("prices")})
"""
_ACCEPTED = (
    f"SELECT * FROM ({_PRICES}) WHERE symbol IS NOT NULL AND tick_time IS NOT NULL"
)
TICKS = f"{_ACCEPTED} AND price IS NOT NULL"
_DAY_PARTITION_EXPRS = "year(tick_time)::INT AS year, month(tick_time)::INT AS month, day(tick_time)::INT AS day"
_NEWS = f"""
SELECT msg_id, arrived_at, {", ".join(f"{_json_field_sql(name)} AS {name}" for name in NEWS_FIELDS)}
FROM ({_topic_messages_sql("news")})
"""

LAKE_ROWS = f"""
SELECT msg_id, symbol, tick_time, {", ".join(PRICE_FIELDS.values())}, {_DAY_PARTITION_EXPRS} FROM ({_ACCEPTED})
"""

DEAD_LETTERS = f"""
SELECT msg_id, msg_key, payload, CASE
           WHEN doc IS NULL THEN 'not_json'
           WHEN (doc ->> 'Datetime') IS NULL THEN 'no_time'
           WHEN tick_time IS NULL THEN 'bad_time'
           WHEN msg_key IS NULL THEN 'no_symbol' END AS reason
FROM ({_PRICES}) WHERE reason IS NOT NULL
"""

LAKE_DAYS_AROUND_STOP = f"""
SELECT {_DAY_PARTITION_EXPRS}, count(*) FILTER (arrived_at < '2025-04-06') AS n_before_stop, count(*) AS n_rows,
       count(DISTINCT msg_id) AS n_messages, max(tick_time) AS last_tick_time
FROM ({_ACCEPTED}) GROUP BY 1, 2, 3
"""

LIVE_QUOTES = f"""
SELECT msg_id, symbol, 'current' AS payload_form, tick_time, price
FROM ({_PRICES}) WHERE tick_time IS NOT NULL AND price IS NOT NULL
UNION ALL
SELECT msg_id, symbol, 'older', sent, quoted FROM (
    SELECT *, try(epoch_ms({_json_field_sql("timestamp", _JSON_INTEGER_TYPES)}::BIGINT)) AS sent,
           {_json_number_sql("price")} AS quoted
    FROM ({_PRICES}) WHERE tick_time IS NULL OR price IS NULL
) WHERE year(sent) BETWEEN 1 AND 9999 AND quoted IS NOT NULL
"""

DISTINCT_TICKS = f"""
SELECT symbol, tick_time, msg_id, price, arrived_at FROM ({TICKS})
QUALIFY row_number() OVER (PARTITION BY symbol, tick_time ORDER BY msg_id) = 1
"""

FOUR_HOUR_BARS = f"""
SELECT symbol, {slot("tick_time")} AS slot, count(*) AS n_ticks, avg(price) AS mean_price,
       first(price ORDER BY tick_time, msg_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY tick_time, msg_id) AS close_price
FROM ({TICKS}) GROUP BY 1, 2
"""

LATEST_QUOTES = f"""
SELECT symbol, count(*) AS n_ticks, first(price ORDER BY tick_time, msg_id) AS first_price,
       max(tick_time) AS last_time, last(price ORDER BY tick_time, msg_id) AS last_price,
       {change_pct("last_price", "first_price")} AS change_pct
FROM ({TICKS}) GROUP BY symbol
"""

MOVING_AVERAGES = f"""
SELECT msg_id, symbol, tick_time, price, row_number() OVER w AS seq_no,
       {rolling("avg", "price", 7)} AS ma7, {rolling("avg", "price", 30)} AS ma30
FROM ({TICKS}) WINDOW w AS (PARTITION BY symbol ORDER BY msg_id)
"""

RAW_NEWS = f"""
SELECT id, msg_id, title, source, published_at, description, url, ingestion_time
FROM ({_NEWS}) WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_id DESC) = 1
"""

STORIES = f"""
SELECT published_at, title, msg_id AS first_msg_id, source, url, count(*) OVER s AS n_messages,
       max(arrived_at) OVER s AS last_arrived_at
FROM ({_NEWS}) WHERE title IS NOT NULL AND published_at <> ''
WINDOW s AS (PARTITION BY published_at, title) QUALIFY msg_id = min(msg_id) OVER s
"""

# Omits the impact columns, which depend on the sentiment scorer.
WINDOW_COUNTS = f"""
SELECT {slot(wall_time("published_at", PUBLISHED_TIME_PATTERN))} AS window_start, count(*) AS n_messages,
       count(DISTINCT (published_at, title)) AS n_stories
FROM ({_NEWS}) WHERE title IS NOT NULL AND window_start IS NOT NULL GROUP BY 1
"""

ERROR_COUNTS = f"""
SELECT log_path, keyword, count(*) AS n_lines, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no, arg_max(line_text, line_no) AS last_line_text
FROM (SELECT *, unnest(['error', 'exception', 'traceback']) AS keyword FROM job_logs)
WHERE contains({ascii_lower("line_text")}, keyword) GROUP BY log_path, keyword
"""
