"""DuckDB SQL queries that compute the trend model's inputs from the input tables."""

from tickloom.functions.sql import rolling
from tickloom.plans.history.sql import DAILY_HISTORY
from tickloom.plans.trend_model.features import FEATURE_COLUMNS

_WINDOWS = (
    "WINDOW s AS (PARTITION BY symbol), w AS (PARTITION BY symbol ORDER BY month_start)"
)


def _mean_sql(column: str, over_clause: str = "") -> str:
    """Build a SQL mean expression that avoids rounding error when all values are equal."""
    low, high, mean = (
        f"{aggregate}({column}) {over_clause}" for aggregate in ("min", "max", "avg")
    )
    return f"if({low} = {high}, {low}, {mean})"


def _min_max_scale_sql(column: str) -> str:
    low = f"min({column}) OVER s"
    high = f"max({column}) OVER s"
    return f"({column} - {low}) / if({high} = {low}, 1, {high} - {low})"


MONTHLY_FEATURES = f"""
WITH means AS (
    SELECT symbol, date_trunc('month', bar_date)::DATE AS month_start,
           {_mean_sql("open_price")} AS open_price, {_mean_sql("close_price")} AS close_price,
           {_mean_sql("volume")} AS volume
    FROM ({DAILY_HISTORY}) GROUP BY 1, 2
), smoothed AS (
    SELECT *, {rolling("avg", "close_price", 3)} AS close_ma3,
           {rolling("avg", "volume", 3)} AS volume_ma3,
           {rolling("stddev_samp", "close_price", 3)} AS close_volatility
    FROM means {_WINDOWS}
)
SELECT symbol, month_start,
       {", ".join(f"coalesce({name}, {_mean_sql(name, 'OVER s')}) AS {name}" for name in FEATURE_COLUMNS)}
FROM smoothed {_WINDOWS}
"""

_LABELLED = f"""
SELECT *, lead(close_price) OVER w AS next_close, if(next_close > close_price, 1, 0) AS label
FROM ({MONTHLY_FEATURES}) {_WINDOWS} QUALIFY month_start < max(month_start) OVER s
"""

LABEL_SHARES = f"""
SELECT symbol, month_start, close_price, next_close, label,
       count(*) OVER (PARTITION BY symbol, label) / count(*) OVER s AS label_share
FROM ({_LABELLED}) {_WINDOWS}
"""

_SCALED = f"""
SELECT symbol, month_start, {", ".join(f"{_min_max_scale_sql(name)} AS {name}" for name in FEATURE_COLUMNS)}, label
FROM ({_LABELLED}) {_WINDOWS}
"""

SCALED_MONTHS = f"SELECT * EXCLUDE label FROM ({_SCALED})"

_VECTORS = f"""
SELECT symbol, month_start, label, [{", ".join(FEATURE_COLUMNS)}] AS vector
FROM ({_SCALED}) {_WINDOWS} QUALIFY min(list_count(vector)) OVER s = 6
"""

SEQUENCES = f"""
SELECT *, if(row_number() OVER w <= count(*) OVER s * 4 // 5, 'train', 'test') AS split
FROM (
    SELECT symbol, month_start,
           flatten(list(vector) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)) AS features,
           label
    FROM ({_VECTORS}) {_WINDOWS} QUALIFY row_number() OVER w > 6
) {_WINDOWS}
"""

LATEST_SEQUENCES = f"""
SELECT symbol, min(month_start) AS first_month, max(month_start) AS last_month,
       flatten(list(vector ORDER BY month_start)) AS features
FROM (
    SELECT * FROM ({_VECTORS})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY month_start DESC) <= 6
) GROUP BY symbol HAVING count(*) = 6
"""

CLASS_WEIGHTS = f"""
SELECT label, count(*) AS n_sequences, count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM ({SEQUENCES}) WHERE split = 'train' GROUP BY label
"""
