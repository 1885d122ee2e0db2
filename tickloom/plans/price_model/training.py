"""Training jobs: the initial fit on the full history and the monthly refit on the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.errors import require_columns
from tickloom.plans.price_model.features import MIN_TICKS
from tickloom.plans.price_model.models import fit_models, save_models
from tickloom.plans.tracking.registry import DEFAULT_RUN_ID, ModelRegistry
from tickloom.sources.csv_files import build_csv_reader, read_folder_header
from tickloom.sources.files import FileSystemClient
from tickloom.sources.provider_csv import ProviderCsv
from tickloom.sources.tables import SCHEMAS
from tickloom.sources.tick_lake import read_month
from tickloom.sources.workspace import materialise


def format_month_label(year: int, month: int) -> str:
    """Format a month as the yyyy-MM label recorded on runs."""
    return f"{year:04d}-{month:02d}"


def train_from_csv(csv_dir: str, registry: ModelRegistry) -> DataFrame:
    """Fit a model per symbol on a directory of tick CSV files and return the saved models."""
    header = read_folder_header(FileSystemClient(registry.spark), csv_dir)
    schema = SCHEMAS["price_ticks"]
    require_columns(csv_dir, header, StructType.fromDDL(schema).names)
    # Sizing and splitting long series take extra passes, so materialise to parse the CSV only once.
    ticks = materialise(
        build_csv_reader(registry.spark, header, schema).csv(csv_dir), "ticks"
    )
    return save_models(fit_models(ticks), registry, data_source="csv")


def train_from_export(export: ProviderCsv, registry: ModelRegistry) -> DataFrame:
    """Fit a model per symbol on tick files with provider headers and return the saved models."""
    return save_models(
        fit_models(read_exported_ticks(registry.spark, export)), registry, "csv"
    )


def read_exported_ticks(spark: SparkSession, export: ProviderCsv) -> DataFrame:
    """Read and materialise a provider's ticks, replacing null symbols with an empty string."""
    return materialise(
        export.read(spark, "price_ticks").fillna({"symbol": ""}), "ticks"
    )


def refit_month(
    lake_path: str,
    year: int,
    month: int,
    registry: ModelRegistry,
    base_run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Refit each symbol from scratch on one month of the lake and report why any were skipped.

    Least squares has no warm start, so ``base_run_id`` is only recorded for lineage.
    """
    ticks = read_month(registry.spark, lake_path, year, month)
    month_label = format_month_label(year, month)
    models = save_models(fit_models(ticks), registry, "lake", month_label, base_run_id)
    status = (
        F.when(F.col("n_ticks") < MIN_TICKS, "too_few_ticks")
        .when(F.col("n_rows").isNull(), "no_usable_rows")
        .otherwise("fitted")
    )
    tick_counts = ticks.groupBy("symbol").agg(F.count("*").alias("n_ticks"))
    return tick_counts.join(models, "symbol", "left").select(
        "symbol",
        F.lit(month_label).alias("fine_tune_month"),
        "n_ticks",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        status.alias("status"),
        "rmse",
    )
