"""The monthly retraining job: prepare, refit, select and deploy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.errors import NoDataError
from tickloom.operators.keyed import first_per_key
from tickloom.plans.price_model.models import (
    fit_models,
    load_models_for_runs,
    save_models,
)
from tickloom.plans.price_model.training import format_month_label
from tickloom.plans.tracking.registry import (
    DEFAULT_RUN_ID,
    ModelRegistry,
    select_best_runs,
)
from tickloom.sources.files import FileSystemClient
from tickloom.sources.tick_lake import read_month
from tickloom.sources.workspace import materialise

_DEPLOYMENT_SCHEMA = "symbol string, run_id string, rmse double, intercept double, coefficients array<double>"
_READY = "_READY"


def retrain_and_promote(
    lake_path: str,
    year: int,
    month: int,
    registry: ModelRegistry,
    deployments_dir: str,
    now: datetime,
    also_report: DataFrame | None = None,
) -> DataFrame:
    """Refit on one month and deploy each symbol's best existing or new run, versioned by ``now``.

    Returns the promotion decision for every symbol that has a run or appears in ``also_report``.
    """
    best_runs = select_best_runs(registry.runs.read()).select(
        "symbol", "best_run_id", "best_rmse"
    )
    base_runs = materialise(
        best_runs.toDF("symbol", "base_run_id", "base_rmse"), "base-runs"
    )

    fitted_models = fit_models(read_month(registry.spark, lake_path, year, month)).join(
        base_runs, "symbol", "left"
    )
    base_run_id = F.coalesce("base_run_id", F.lit(DEFAULT_RUN_ID))
    new_models = save_models(
        fitted_models, registry, "lake", format_month_label(year, month), base_run_id
    )

    # The refits are the latest runs, so they take precedence on ties without rereading the registry.
    candidates = base_runs.selectExpr(
        "symbol", "base_rmse AS rmse", "1 AS age", "base_run_id AS run_id"
    )
    candidates = candidates.union(
        new_models.selectExpr("symbol", "rmse", "0", "run_id")
    )
    if candidates.isEmpty():
        raise NoDataError("there is no run to select from")
    selected_runs = first_per_key(
        candidates.dropna(subset="rmse"), ["symbol"], ["rmse", "age"]
    )
    # A run with no saved model is still deployed, with its run ID and null weights.
    weights = load_models_for_runs(candidates, registry).select(
        "run_id", "intercept", "coefficients"
    )
    deployed_models = deploy_models(
        selected_runs.join(weights, "run_id", "left"), deployments_dir, now
    )

    if also_report is not None:
        base_runs = base_runs.join(
            also_report.select("symbol").distinct(), "symbol", "full"
        )
    return _build_promotion_decisions(base_runs, new_models, deployed_models)


def deploy_models(models: DataFrame, deployments_dir: str, now: datetime) -> DataFrame:
    """Write one model per symbol to a timestamped directory, mark it ready and read it back."""
    spark = models.sparkSession
    path = f"{deployments_dir}/{now:%Y%m%dT%H%M%S%f}"
    models.select(StructType.fromDDL(_DEPLOYMENT_SCHEMA).names).write.parquet(path)
    FileSystemClient(spark).write_line(f"{path}/{_READY}", "")
    return spark.read.schema(_DEPLOYMENT_SCHEMA).parquet(path)


def load_deployed_models(spark: SparkSession, deployments_dir: str) -> DataFrame:
    """Load the latest complete deployment, excluding models with null coefficients."""
    markers = FileSystemClient(spark).matching(f"{deployments_dir}/*/{_READY}")
    if not markers:
        raise NoDataError(f"nothing is deployed in {deployments_dir}")
    latest_models = spark.read.schema(_DEPLOYMENT_SCHEMA).parquet(
        markers[-1].removesuffix(_READY)
    )
    return latest_models.where(F.col("coefficients").isNotNull())


def _build_promotion_decisions(
    base_runs: DataFrame, new_models: DataFrame, deployed_models: DataFrame
) -> DataFrame:
    new_runs = new_models.selectExpr(
        "symbol", "run_id AS new_run_id", "rmse AS new_rmse"
    )
    promoted = (
        F.when(F.col("run_id") == F.col("new_run_id"), "new")
        .when(F.col("run_id").isNotNull(), "base")
        .otherwise("none")
    )
    return (
        base_runs.join(new_runs, "symbol", "full")
        .join(deployed_models, "symbol", "left")
        .select(
            "symbol",
            F.coalesce("base_run_id", F.lit(DEFAULT_RUN_ID)).alias("base_run_id"),
            "base_rmse",
            F.col("new_run_id").isNotNull().alias("refitted"),
            "new_rmse",
            promoted.alias("promoted"),
            F.col("rmse").alias("best_rmse"),
        )
    )
