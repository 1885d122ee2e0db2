"""End-to-end price model pipeline: train on history, stream into the lake, refit and deploy."""

from dataclasses import dataclass
from datetime import datetime
from hashlib import md5
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.least_squares import rmse_from_factor
from tickloom.plans.price_model.models import fit_models, save_models
from tickloom.plans.price_model.promotion import deploy_models, load_deployed_models
from tickloom.plans.price_model.training import read_exported_ticks, format_month_label
from tickloom.plans.tracking.registry import DEFAULT_RUN_ID, ModelRegistry
from tickloom.sources.bus import PRICE_TOPIC, Bus
from tickloom.sources.files import FileSystemClient
from tickloom.sources.provider_csv import ProviderCsv
from tickloom.sources.tick_lake import get_latest_month, read_lake, read_month
from tickloom.sources.workspace import materialise
from tickloom.streaming.prices import stream_to_lake
from tickloom.streaming.runner import StreamRunner, await_queries


@dataclass(frozen=True)
class PriceOutputPaths:
    """Output paths for the monthly price model job."""

    lake: str
    dead_letters: str
    checkpoint: str
    registry: str
    deployments: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Build all five paths as subdirectories of ``root``."""
        return cls(*(f"{root}/{name}" for name in cls.__dataclass_fields__))


def run_price_month(
    spark: SparkSession,
    history: ProviderCsv,
    bus: Bus,
    paths: PriceOutputPaths,
    now: datetime,
    month: tuple[int, int] | None = None,
) -> DataFrame:
    """Train on history, refit on one month of the lake and deploy each symbol's lower-RMSE model.

    ``month`` is a (year, month) tuple and defaults to the latest month in the lake. A failure
    aborts the downstream stages. Training IDs are hashes of the inputs, so a restart detects
    completed trainings and does not record duplicate runs.
    Returns each symbol's RMSEs, promotion decision, and deployed model's RMSE on that month.
    """
    registry = ModelRegistry(spark, paths.registry)
    historical_ticks = read_exported_ticks(spark, history)
    export_hash = _hash_inputs(
        "csv", sorted(FileSystemClient(spark).sizes(history.path))
    )
    base_models = save_models(
        fit_models(historical_ticks), registry, "csv", training_id=export_hash
    )

    stream = bus.subscribe(spark, PRICE_TOPIC)
    runner = StreamRunner(paths.checkpoint)
    await_queries(*stream_to_lake(stream, paths.lake, paths.dead_letters, runner))
    lake_ticks = read_lake(spark, paths.lake)
    month = month or get_latest_month(lake_ticks)
    month_ticks = read_month(spark, paths.lake, *month)
    month_label = format_month_label(*month)

    fitted_models = materialise(fit_models(month_ticks), "month-fits")
    new_models = save_models(
        fitted_models.join(
            base_models.select("symbol", F.col("run_id").alias("base")),
            "symbol",
            "left",
        ),
        registry,
        "lake",
        month_label,
        F.coalesce("base", F.lit(DEFAULT_RUN_ID)),
        training_id=_hash_inputs(
            export_hash, paths.lake, month_label, month_ticks.count()
        ),
    )
    candidates = base_models.withColumn("promoted", F.lit("base")).union(
        new_models.select("*", F.lit("new"))
    )
    best_model = F.min_by(F.struct("*"), F.struct("rmse", F.col("promoted") != "new"))
    selected_models = (
        candidates.groupBy("symbol").agg(best_model.alias("best")).select("best.*")
    )
    deploy_models(selected_models, paths.deployments, now)

    report = (
        historical_ticks.select("symbol").union(lake_ticks.select("symbol")).distinct()
    )
    deployed_models = load_deployed_models(spark, paths.deployments)
    deployed_rmse = rmse_from_factor(
        *map(F.col, ("factor", "n_rows", "intercept", "coefficients"))
    )
    for symbol_stats in (
        month_ticks.groupBy("symbol").agg(F.count("*").alias("n_ticks")),
        base_models.select("symbol", F.col("rmse").alias("base_rmse")),
        new_models.select("symbol", F.col("rmse").alias("new_rmse")),
        selected_models.select("symbol", "promoted"),
        fitted_models.select("symbol", "n_rows", "factor")
        .join(deployed_models, "symbol")
        .select("symbol", "n_rows", deployed_rmse.alias("deployed_rmse")),
    ):
        report = report.join(symbol_stats, "symbol", "left")
    return report.fillna({"n_ticks": 0, "n_rows": 0, "promoted": "none"}).select(
        "symbol",
        F.lit(month_label).alias("fine_tune_month"),
        "n_ticks",
        "n_rows",
        "base_rmse",
        "new_rmse",
        "promoted",
        "deployed_rmse",
    )


def _hash_inputs(*inputs: object) -> str:
    return md5(repr(inputs).encode(), usedforsecurity=False).hexdigest()
