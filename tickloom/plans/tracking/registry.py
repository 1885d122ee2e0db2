"""Model registry: a runs table, a long-format table of parameters and metrics, and saved models."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import time_literal, utc_now
from tickloom.operators.concurrent import run_concurrently
from tickloom.sources.keyed_table import KeyedTable, TableSpec, hash_partitioner
from tickloom.sources.tables import SCHEMAS, create_literal_df

PRICE_EXPERIMENT_ID = "0"
TREND_EXPERIMENT_ID = "1"
# Placeholder run ID used when there is no base run.
DEFAULT_RUN_ID = "default"

RUNS_LAYOUT = TableSpec(
    f"{SCHEMAS['model_runs']}, other_parameters map<string, string>",
    ("run_id",),
    lambda: F.year("started_at"),
)
ENTRIES_LAYOUT = TableSpec(
    "run_id string, name string, step int, kind string, text_value string, number_value double",
    ("run_id", "name", "step"),
    hash_partitioner("run_id", buckets=8),
)

_PARAMETER_COLUMNS = ("window_size", "target_shift", "fine_tune_month")


@dataclass(frozen=True)
class TrainingExecution:
    """A single execution of a training job, which records one run per fitted model."""

    experiment_id: str
    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=utc_now)

    def run_columns(self, other_parameters: Mapping[str, object]) -> dict[str, Column]:
        """Return the registry columns shared by all runs in this execution."""
        parameter_literals = {
            name: F.lit(str(value)) for name, value in other_parameters.items()
        }
        return {
            "experiment_id": F.lit(self.experiment_id),
            "started_at": time_literal(self.started_at),
            "status": F.lit("FINISHED"),
            "other_parameters": _to_map_column(parameter_literals),
        }


class ModelRegistry:
    """A model registry stored under ``root``, created if it does not exist."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.runs = KeyedTable(spark, f"{root}/runs", RUNS_LAYOUT)
        self.entries = KeyedTable(spark, f"{root}/entries", ENTRIES_LAYOUT)

    def record(self, runs: DataFrame) -> None:
        """Append runs idempotently, leaving existing runs unchanged. Missing columns become null."""
        aligned_runs = create_literal_df(
            self.spark, [], RUNS_LAYOUT.schema
        ).unionByName(runs, allowMissingColumns=True)
        run_concurrently(
            self.spark,
            lambda: self.runs.insert_new(aligned_runs),
            lambda: self.entries.insert_new(_entries(aligned_runs)),
        )

    def models_folder(self, experiment_id: str, training_id: str = "") -> str:
        """Return the model directory for an experiment or one of its training executions."""
        return f"{self.root}/models/{experiment_id}/{training_id}".rstrip("/")


def select_best_runs(runs: DataFrame) -> DataFrame:
    """Select each symbol's lowest-RMSE price model run, breaking ties by latest start, then ID."""
    is_candidate = F.col("experiment_id") == PRICE_EXPERIMENT_ID
    is_scored = is_candidate & F.col("rmse").isNotNull() & ~F.isnan("rmse")
    age = time_literal(datetime.max) - F.col("started_at")
    sort_key = F.when(is_scored, F.struct("rmse", age, "run_id", "fine_tune_month"))
    best_run = F.min(sort_key)
    # Trend model runs cover all symbols, so their symbol is null.
    runs_by_symbol = runs.where(F.col("symbol").isNotNull()).groupBy("symbol")
    return runs_by_symbol.agg(
        F.count_if(is_candidate).alias("n_runs"),
        F.count_if(is_scored).alias("n_scored"),
        F.coalesce(best_run["run_id"], F.lit(DEFAULT_RUN_ID)).alias("best_run_id"),
        best_run["rmse"].alias("best_rmse"),
        best_run["fine_tune_month"].alias("fine_tune_month"),
    )


def _entries(runs: DataFrame) -> DataFrame:
    core_parameters = _to_map_column({name: F.col(name) for name in _PARAMETER_COLUMNS})
    all_parameters = F.coalesce(
        F.map_concat(core_parameters, "other_parameters"), core_parameters
    )
    parameters = (
        runs.select("run_id", F.explode(all_parameters).alias("name", "text_value"))
        .dropna(subset="text_value")
        .withColumns({"step": F.lit(0), "kind": F.lit("param")})
    )
    metric_histories = _to_map_column(
        {
            "rmse": F.array("rmse"),
            "accuracy": F.array("accuracy"),
            "train_loss": F.col("train_loss"),
            "val_loss": F.col("val_loss"),
        }
    )
    value = F.col("number_value")
    metrics = (
        runs.select("run_id", F.explode(metric_histories).alias("name", "history"))
        .select("run_id", "name", F.posexplode("history").alias("step", "number_value"))
        .where(value.isNotNull())
        .withColumns(
            {"kind": F.lit("metric"), "number_value": F.when(~F.isnan(value), value)}
        )
    )
    return parameters.unionByName(metrics, allowMissingColumns=True)


def _to_map_column(values: Mapping[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.array(*values.values()))
