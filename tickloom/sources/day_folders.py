"""Helpers for the ``year=2025/month=4/day=1`` partition layout (integers, no zero padding)."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PARTITION_COLUMNS = ("year", "month", "day")
DAY_PARTITION_SCHEMA = "year int, month int, day int"


def derive_day_partition_columns(timestamp: Column) -> dict[str, Column]:
    """Derive the year, month and day partition columns from a timestamp."""
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": F.dayofmonth(timestamp),
    }


def get_day_partition_path(day: date) -> str:
    """Return the relative partition path for a date."""
    return f"year={day.year}/month={day.month}/day={day.day}"


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        date.fromordinal(day)
        for day in range(start_date.toordinal(), end_date.toordinal() + 1)
    ]


def get_partition_paths_for_range(start_date: date, end_date: date) -> list[str]:
    """Return the partition paths that cover exactly the date range.

    To keep the list short, only the first and last months use day-level paths; the months in
    between use month-level paths.
    """
    boundary_months = {(day.year, day.month) for day in (start_date, end_date)}
    paths = (
        (
            get_day_partition_path(day)
            if (day.year, day.month) in boundary_months
            else get_day_partition_path(day).rpartition("/")[0]
        )
        for day in date_range(start_date, end_date)
    )
    return list(dict.fromkeys(paths))


def folder_date() -> Column:
    """Return each row's partition date. Filtering on it enables partition pruning."""
    return F.make_date(*DAY_PARTITION_COLUMNS)
