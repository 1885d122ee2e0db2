"""Log checks that append alert records for a downstream notifier."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import json_object
from tickloom.functions.times import time_literal
from tickloom.plans.logs.scan import build_error_excerpts, count_errors_per_file
from tickloom.sources.outputs import appending
from tickloom.sources.workspace import materialise


def monitor_logs(lines: DataFrame, alerts_path: str, now: datetime) -> DataFrame:
    """Write one summary alert per file with error keywords and return results for all files."""
    error_counts = materialise(count_errors_per_file(lines), "log-scan")
    content = F.format_string(
        "%s: %d lines mention trouble, first line %d",
        "log_path",
        "n_matches",
        "first_line_no",
    )
    _append_alerts(
        error_counts.where("alert"), json_object(content=content), alerts_path, now
    )
    return error_counts


def raise_error_context_alerts(
    lines: DataFrame, alerts_path: str, now: datetime
) -> DataFrame:
    """Write and return one alert per file with errors, including the surrounding lines."""
    content = F.format_string(
        "%d error lines in %s:\n\n%s", "n_matches", "log_path", "excerpt"
    )
    excerpts = build_error_excerpts(lines).withColumn(
        "payload", json_object(content=content)
    )
    alerts = materialise(excerpts, "log-excerpts")
    _append_alerts(alerts, F.col("payload"), alerts_path, now)
    return alerts


def _append_alerts(
    alerts: DataFrame, payload: Column, alerts_path: str, now: datetime
) -> None:
    records = alerts.select(
        time_literal(now).alias("raised_at"),
        "log_path",
        "n_matches",
        payload.alias("payload"),
    )
    appending(records.write).parquet(alerts_path)
