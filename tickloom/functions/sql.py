"""DuckDB SQL fragments shared by the jobs' ``sql`` modules."""

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})"

BAR_TIME_PATTERN = f"{_DATE_PATTERN}([ T]{_TIME_PATTERN}{_ZONE_PATTERN}?)?"
QUOTE_TIME_PATTERN = rf"{_DATE_PATTERN} {_TIME_PATTERN}\+00:00"
PUBLISHED_TIME_PATTERN = f"{_DATE_PATTERN}T{_TIME_PATTERN}{_ZONE_PATTERN}"
DAY_PATTERN = _DATE_PATTERN


def wall_time(text: str, pattern: str) -> str:
    """Parse a timestamp, ignoring its time zone; null unless it fully matches ``pattern``."""
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast(left({text}, 19) AS TIMESTAMP), NULL)"


def slot(time: str) -> str:
    """Floor a timestamp to the start of its four-hour slot."""
    return f"time_bucket(INTERVAL 4 HOURS, {time})"


def quarter_label(time: str) -> str:
    """Format a timestamp as a quarter label, e.g. ``2025Q2``."""
    return f"year({time}) || 'Q' || quarter({time})"


def change_pct(value: str, base: str) -> str:
    """Compute the percentage change from ``base``, or null if ``base`` is zero."""
    return f"({value} - {base}) / nullif({base}, 0) * 100"


def rolling(agg_func: str, column: str, n: int) -> str:
    """Aggregate the trailing ``n`` rows of window ``w``; null if fewer than ``n`` are non-null."""
    frame = f"OVER (w ROWS {n - 1} PRECEDING)"
    return f"if(count({column}) {frame} = {n}, {agg_func}({column}) {frame}, NULL)"


def interpolated(column: str) -> str:
    """Linearly interpolate nulls over ``pos`` in window ``w``, forward-filling trailing nulls."""
    preceding = "UNBOUNDED PRECEDING"
    following = "BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    known_pos = f"if({column} IS NULL, NULL, pos)"
    y0, x0 = (
        f"last_value({expr} IGNORE NULLS) OVER (w ROWS {preceding})"
        for expr in (column, known_pos)
    )
    y1, x1 = (
        f"first_value({expr} IGNORE NULLS) OVER (w ROWS {following})"
        for expr in (column, known_pos)
    )
    return (
        f"coalesce({column}, {y0} + ({y1} - {y0}) * (pos - {x0}) / ({x1} - {x0}), {y0})"
    )


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return f"translate({text}, '{letters.upper()}', '{letters}')"
