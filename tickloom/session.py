"""SparkSession setup for the CLI. The jobs themselves can run in any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single job or micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per column costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tickloom", config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying ``config_overrides`` on top of the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**SPARK_CONFIG, **(config_overrides or {})}
    ).getOrCreate()
