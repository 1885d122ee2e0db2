"""Model registry jobs that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.tracking.registry import ModelRegistry, select_best_runs
from tickloom.sources.tables import read_table
from tickloom.sources.workspace import new_work_dir


def best_run_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the price model run with the lowest RMSE for each symbol."""
    return select_best_runs(read_table(spark, data_dir, "model_runs"))


def run_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record all runs in a new registry and return their parameters and metrics in long format."""
    registry = ModelRegistry(spark, new_work_dir(spark, "registry"))
    registry.record(read_table(spark, data_dir, "model_runs"))
    return registry.entries.read()
