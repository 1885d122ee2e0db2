"""Run the log checks on a directory of input tables, writing alerts to a new working directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import utc_now
from tickloom.plans.logs.alerts import monitor_logs, raise_error_context_alerts
from tickloom.plans.logs.scan import extract_error_context
from tickloom.sources.tables import read_table
from tickloom.sources.workspace import new_work_dir


def log_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every log for errors, exceptions and tracebacks and alert per affected file."""
    lines = read_table(spark, data_dir, "job_logs")
    return monitor_logs(lines, new_work_dir(spark, "alerts"), utc_now())


def log_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one size-limited alert per log, containing the lines around its errors."""
    lines = read_table(spark, data_dir, "job_logs")
    return raise_error_context_alerts(lines, new_work_dir(spark, "alerts"), utc_now())


def log_error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 20 lines before and after every error."""
    return extract_error_context(read_table(spark, data_dir, "job_logs"))
