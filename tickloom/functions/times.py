"""Parsing, truncation and formatting of market timestamps.

All market timestamps are wall-clock times (``timestamp_ntz``). Spark's ``date_trunc`` and
``date_format`` convert these through the session time zone, which shifts times that fall in a
daylight-saving gap. The expressions here are independent of the session time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_HOURS = 4
SLOTS_PER_DAY = 24 // SLOT_HOURS

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
_ZONE_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for timestamping runs and messages."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def _parse_timestamp_ntz(text: Column, pattern: str) -> Column:
    return F.when(
        text.rlike(rf"\A{pattern}\z"),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def parse_bar_time(text: Column) -> Column:
    """Parse a feed's date or timestamp, ignoring any time zone offset."""
    return _parse_timestamp_ntz(
        text, f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}{_ZONE_PATTERN}?)?"
    )


def parse_exported_time(text: Column) -> Column:
    """Parse like :func:`parse_bar_time`, but accept and preserve fractional seconds."""
    is_valid = text.rlike(
        rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.\d+)?{_ZONE_PATTERN}?)?\z"
    )
    return F.when(
        is_valid,
        F.regexp_replace(text, f"{_ZONE_PATTERN}$", "").try_cast("timestamp_ntz"),
    )


def parse_quote_time(text: Column) -> Column:
    """Parse a quote timestamp in the exact format ``yyyy-MM-dd HH:mm:ss+00:00``."""
    return _parse_timestamp_ntz(text, rf"{_DATE_PATTERN} {_TIME_PATTERN}\+00:00")


def parse_published_time(text: Column) -> Column:
    """Parse an article's ``yyyy-MM-ddTHH:mm:ss`` timestamp. An offset is required but ignored."""
    return _parse_timestamp_ntz(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}{_ZONE_PATTERN}")


def parse_date_prefix(text: Column) -> Column:
    """Parse the first ten characters as a date, ignoring the rest."""
    return _parse_timestamp_ntz(F.substring(text, 1, 10), _DATE_PATTERN).cast("date")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp; null outside the years 1 to 9999."""
    since_epoch = F.expr("INTERVAL '0.001' SECOND") * millis
    epoch = time_literal(date(1970, 1, 1))
    return F.when(millis.between(*_EPOCH_MILLIS_RANGE), epoch + since_epoch)


def quote_time_text(time: Column) -> Column:
    """Format a timestamp as :func:`parse_quote_time` expects, truncating fractional seconds."""
    return F.concat(F.substring(time.cast("string"), 1, 19), F.lit("+00:00"))


def display_time_text(time: Column) -> Column:
    """Format a timestamp as ``dd/MM/yyyy HH:mm``."""
    return F.regexp_replace(
        time.cast("string"), r"^(\d+)-(\d+)-(\d+) (\d+:\d+).*", "$3/$2/$1 $4"
    )


def start_of_day(time: Column) -> Column:
    """Truncate a date or timestamp to midnight."""
    return time.cast("date").cast("timestamp_ntz")


def slot_of(time: Column) -> Column:
    """Floor a timestamp to the start of its four-hour slot (00:00, 04:00, ..., 20:00)."""
    return add_slots(start_of_day(time), _slot_of_day(time))


def add_slots(time: Column, n_slots: Column) -> Column:
    """Add ``n_slots`` four-hour slots to a timestamp."""
    return time + F.expr(f"INTERVAL {SLOT_HOURS} HOURS") * n_slots


def slots_between(start: Column, end: Column) -> Column:
    """Return the number of slots from the slot of ``start`` to the slot of ``end``."""
    return (
        F.datediff(end, start) * SLOTS_PER_DAY + _slot_of_day(end) - _slot_of_day(start)
    )


def _slot_of_day(time: Column) -> Column:
    return (F.hour(time) / SLOT_HOURS).cast("int")


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(time.cast("date"), "month")


def quarter_label(time: Column) -> Column:
    """Format a timestamp as a quarter label, e.g. ``2025Q2``."""
    return F.concat(
        F.year(time).cast("string"), F.lit("Q"), F.quarter(time).cast("string")
    )


def month_key(time: Column) -> Column:
    """Return the month as an integer key in yyyymm format."""
    return F.year(time).cast("bigint") * 100 + F.month(time)


def date_key(time: Column) -> Column:
    """Return the date as an integer key in yyyymmdd format."""
    return month_key(time) * 100 + F.dayofmonth(time)
