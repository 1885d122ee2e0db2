"""Fit, save, load and apply price models, represented as a DataFrame with one row per model."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import dot
from tickloom.operators.keyed import join_lookup
from tickloom.operators.least_squares import fit_per_group
from tickloom.plans.price_model.features import (
    HORIZON,
    N_LAGS,
    build_lag_features,
    build_training_rows,
)
from tickloom.plans.ticks.indicators import TICK_COLUMNS
from tickloom.plans.tracking.registry import (
    PRICE_EXPERIMENT_ID,
    ModelRegistry,
    TrainingExecution,
)
from tickloom.sources.files import FileSystemClient
from tickloom.sources.outputs import overwrite_output
from tickloom.sources.partitions import collect_partition_values
from tickloom.sources.tables import create_literal_df

MODEL_SCHEMA = (
    "run_id string, symbol string, fine_tune_month string, base_run_id string, n_rows bigint, "
    "intercept double, coefficients array<double>, rmse double"
)
_SAVED = "_SAVED"


def fit_models(ticks: DataFrame, *group_columns: str) -> DataFrame:
    """Fit one least-squares model per combination of symbol and any ``group_columns``."""
    return fit_per_group(
        build_training_rows(ticks, *group_columns).rows,
        ["symbol", *group_columns],
        "lags",
        "target",
    )


def save_models(
    fits: DataFrame,
    registry: ModelRegistry,
    data_source: str,
    month: Column | str | None = None,
    base_run_id: Column | str | None = None,
    training_id: str | None = None,
) -> DataFrame:
    """Save fitted models, record a run for each, and return them as loaded from the registry.

    ``month`` (yyyy-MM) and ``base_run_id`` identify a refit's training data and parent run.
    Idempotent per ``training_id``: if it is already saved, nothing is refitted or recorded twice.
    """
    training = TrainingExecution(PRICE_EXPERIMENT_ID, training_id or uuid.uuid4().hex)
    month = F.lit(month).cast("string")
    base_run_id = F.lit(base_run_id).cast("string")
    model_key_hash = F.substring(F.md5(F.concat_ws("/", month, "symbol")), 1, 16)
    model_records = fits.select(
        F.concat(F.lit(f"{training.id}-"), model_key_hash).alias("run_id"),
        "symbol",
        month.alias("fine_tune_month"),
        base_run_id.alias("base_run_id"),
        "n_rows",
        "intercept",
        "coefficients",
        "rmse",
    )
    fs = FileSystemClient(registry.spark)
    model_dir = registry.models_folder(PRICE_EXPERIMENT_ID, training.id)
    if not fs.exists(f"{model_dir}/{_SAVED}"):
        overwrite_output(model_records, model_dir)
        fs.write_line(f"{model_dir}/{_SAVED}", "")

    models = load_models(registry, training.id)
    hyperparameters = {
        "window_size": F.lit(str(N_LAGS)),
        "target_shift": F.lit(str(HORIZON)),
    }
    registry.record(
        models.withColumns(
            training.run_columns({"data_source": data_source}) | hyperparameters
        )
    )
    return models


def load_models(registry: ModelRegistry, training_id: str = "") -> DataFrame:
    """Load the models saved under ``training_id``, or all saved models if it is omitted."""
    reader = registry.spark.read.schema(MODEL_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(registry.models_folder(PRICE_EXPERIMENT_ID, training_id))


def load_models_for_runs(runs: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Load all models saved under the training IDs parsed from the runs' ``run_id`` prefixes."""
    parsed_ids = runs.select(
        F.regexp_extract("run_id", r"^([0-9a-f]{32})-", 1).alias("training_id")
    )
    training_ids = collect_partition_values(parsed_ids, "training_id") - {""}
    model_dirs = (
        registry.models_folder(PRICE_EXPERIMENT_ID, training_id)
        for training_id in training_ids
    )
    existing_dirs = list(filter(FileSystemClient(registry.spark).exists, model_dirs))
    if not existing_dirs:
        return create_literal_df(registry.spark, [], MODEL_SCHEMA)
    return registry.spark.read.schema(MODEL_SCHEMA).parquet(*existing_dirs)


def with_forecast(features: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``forecast`` to the rows that have ``lags`` and a model for their symbol."""
    weights = models.select("symbol", "intercept", "coefficients")
    joined = join_lookup(features.where(F.col("lags").isNotNull()), weights, "symbol")
    forecast = F.col("intercept") + dot("lags", "coefficients", N_LAGS)
    return joined.select(*features.columns, forecast.alias("forecast"))


def write_historical_forecasts(
    ticks: DataFrame, models: DataFrame, output_path: str
) -> DataFrame:
    """Write the forecast and the actual target for every tick with 30 preceding prices."""
    forecasts = with_forecast(build_lag_features(ticks).rows, models).select(
        *TICK_COLUMNS, F.col("lags")[0].alias("lag_1"), "target", "forecast"
    )
    return overwrite_output(forecasts, output_path)
