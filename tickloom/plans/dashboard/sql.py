"""DuckDB reference queries that build the default dashboard tables from the input tables."""

from tickloom.functions.sql import (
    PUBLISHED_TIME_PATTERN,
    change_pct,
    quarter_label,
    rolling,
    wall_time,
)
from tickloom.plans.news.sql import STORED_ARTICLES, STORIES_FROM_PAGES

_WINDOW = "WINDOW w AS (PARTITION BY symbol ORDER BY date_id)"

CHART_ROWS = f"""
SELECT symbol, date_id, price, index_price, policy_rate, variation_pct, ma7, ma30,
       lag(price) OVER w AS candle_open, {rolling("max", "price", 5)} AS candle_high,
       {rolling("min", "price", 5)} AS candle_low
FROM (
    SELECT *, {rolling("avg", "price", 7)} AS ma7, {rolling("avg", "price", 30)} AS ma30,
           max(date_id) OVER (PARTITION BY symbol) AS latest
    FROM warehouse_facts {_WINDOW}
) WHERE year(date_id) = year(latest) AND date_id <= latest::DATE {_WINDOW}
"""

HEADLINE_METRICS = f"""
SELECT symbol, date_id AS last_date_id, price, variation_pct, index_price, policy_rate,
       first_value(price) OVER w AS first_price, {change_pct("price", "first_price")} AS change_pct
FROM ({CHART_ROWS}) {_WINDOW} QUALIFY lead(date_id) OVER w IS NULL
"""

CORRELATIONS = f"""
WITH cells AS (
    FROM (SELECT symbol, date_id, price, index_price, policy_rate FROM ({CHART_ROWS}))
    UNPIVOT INCLUDE NULLS (v FOR metric IN (price, index_price, policy_rate))
), pairs AS (
    SELECT symbol, a.metric AS metric_x, b.metric AS metric_y,
           if(b.v IS NULL, NULL, a.v) AS x, if(a.v IS NULL, NULL, b.v) AS y
    FROM cells a JOIN cells b USING (symbol, date_id)
)
SELECT symbol, metric_x, metric_y, count(x) AS n_pairs,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM pairs GROUP BY 1, 2, 3
"""

STATISTICS = f"""
SELECT symbol, metric, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM ({CHART_ROWS})
UNPIVOT INCLUDE NULLS (v FOR metric IN (price, index_price, policy_rate, variation_pct, ma7, ma30))
GROUP BY symbol, metric
"""

PERIOD_OPTIONS = """
SELECT symbol, year_no, row_number() OVER (s ORDER BY year_no DESC)::INT AS year_rank,
       count(*) AS n_rows, (min(min(date_id)) OVER s)::DATE AS first_day,
       (max(max(date_id)) OVER s)::DATE AS last_day
FROM (SELECT *, year(date_id)::INT AS year_no FROM warehouse_facts)
GROUP BY symbol, year_no WINDOW s AS (PARTITION BY symbol)
"""

QUARTER_SUMMARY = f"""
SELECT symbol, quarter_label, count(*) AS n_rows, arg_min(price, date_id) AS first_price,
       arg_max(price, date_id) AS last_price,
       {change_pct("last_price", "first_price")} AS change_pct, avg(price) AS mean_price,
       avg(index_price) AS mean_index_price, avg(policy_rate) AS mean_policy_rate,
       sum(volume) AS total_volume
FROM warehouse_facts JOIN (
    SELECT DISTINCT date_id, {quarter_label("date_id")} AS quarter_label FROM warehouse_facts
) USING (date_id)
GROUP BY symbol, quarter_label
"""

_SELECT_NEWEST_FIRST = f"""
SELECT row_number() OVER (ORDER BY published_time DESC NULLS LAST, title, published_at) AS list_no,
       published_at, title, source, published_time,
       strftime(published_time, '%d/%m/%Y %H:%M') AS date_text,
       coalesce('<a href="' || url || '" target="_blank">Consulter</a>', '') AS link
FROM (SELECT *, {wall_time("published_at", PUBLISHED_TIME_PATTERN)} AS published_time FROM stories)
"""

NEWS_LIST = f"WITH stories AS ({STORED_ARTICLES}) {_SELECT_NEWEST_FIRST}"

# Excludes the impact column, whose text depends on the scorer.
IMPACT_LIST = f"WITH stories AS ({STORIES_FROM_PAGES}) {_SELECT_NEWEST_FIRST}"

SOURCE_COUNTS = f"""
SELECT source, count(*) AS n_articles, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, source) AS source_rank
FROM ({STORED_ARTICLES}) WHERE source IS NOT NULL GROUP BY source
"""
