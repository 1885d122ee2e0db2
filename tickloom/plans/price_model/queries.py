"""Price model jobs that run on a directory of input tables, each with a new registry."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import utc_now
from tickloom.operators.concurrent import run_concurrently
from tickloom.plans.price_model import evaluation, training
from tickloom.plans.price_model.features import build_training_rows
from tickloom.plans.price_model.models import (
    fit_models,
    write_historical_forecasts,
    save_models,
)
from tickloom.plans.price_model.promotion import retrain_and_promote
from tickloom.plans.ticks.indicators import TICK_COLUMNS
from tickloom.plans.tracking.registry import ModelRegistry
from tickloom.sources.csv_files import write_csv
from tickloom.sources.tables import read_table
from tickloom.sources.tick_lake import get_latest_month, write_ticks
from tickloom.sources.workspace import new_work_dir


def lag_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows with 30 lagged prices and the price 30 rows ahead as the target."""
    return build_training_rows(_read_ticks(spark, data_dir)).rows.select(
        *TICK_COLUMNS, "lags", "target"
    )


def lag_regression_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as CSV, train on the export, record the runs and return the models."""
    export_dir = new_work_dir(spark, "tick-export")
    write_csv(_read_ticks(spark, data_dir).write, export_dir)
    models = training.train_from_csv(export_dir, _create_registry(spark))
    return models.select("symbol", "n_rows", "intercept", "coefficients", "rmse")


def lag_regression_month_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ticks to a lake and refit on the latest month."""
    ticks = _read_ticks(spark, data_dir)
    lake_path = new_work_dir(spark, "lake")
    write_ticks(ticks, lake_path)
    return training.refit_month(
        lake_path, *get_latest_month(ticks), _create_registry(spark)
    )


def model_retrain_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on the latest month and deploy each symbol's best existing or new run."""
    ticks = _read_ticks(spark, data_dir)
    registry = _create_registry(spark)
    lake_path = new_work_dir(spark, "lake")
    deployments_dir = new_work_dir(spark, "deployments")
    run_concurrently(
        spark,
        lambda: write_ticks(ticks, lake_path),
        lambda: registry.record(read_table(spark, data_dir, "model_runs")),
    )
    return retrain_and_promote(
        lake_path,
        *get_latest_month(ticks),
        registry,
        deployments_dir,
        utc_now(),
        also_report=ticks
    )


def lag_regression_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch score the full history with models reloaded from storage."""
    ticks = _read_ticks(spark, data_dir)
    models = save_models(fit_models(ticks), _create_registry(spark), "table")
    return write_historical_forecasts(ticks, models, new_work_dir(spark, "forecasts"))


def lag_regression_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each symbol's model on a holdout of the last 20% of its rows."""
    return evaluation.evaluate_holdout(_read_ticks(spark, data_dir))


def lag_regression_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of monthly refitting and promotion."""
    return evaluation.evaluate_walk_forward(
        _read_ticks(spark, data_dir), _create_registry(spark)
    )


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_ticks")


def _create_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, new_work_dir(spark, "registry"))
