"""Schemas and readers for the input tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.files import FileSystemClient

BATCH_BYTES = 32 * 1024**3

_BARS_SCHEMA = (
    "symbol string, bar_time timestamp_ntz, open_price double, high_price double, "
    "low_price double, close_price double, volume bigint"
)

SCHEMAS = {
    "price_ticks": (
        "tick_id bigint, symbol string, tick_time timestamp_ntz, price double, "
        "close_price double, high_price double, low_price double, open_price double"
    ),
    "bus_messages": (
        "msg_id bigint, topic string, msg_key string, arrived_at timestamp_ntz, payload string"
    ),
    "raw_bars": (
        "file_date date, raw_date string, source_name string, ticker_symbol string, "
        "open_price double, close_price double, volume bigint, ingestion_timestamp string"
    ),
    "index_bars": "file_date date, raw_date string, index_price double, index_volume bigint",
    "policy_rates": "file_date date, row_label string, rate_date date, policy_rate double",
    "warehouse_facts": (
        "symbol string, date_id timestamp_ntz, price double, volume double, index_price double, "
        "policy_rate double, variation_pct double, variation_abs double"
    ),
    "daily_bars": _BARS_SCHEMA,
    "minute_bars": _BARS_SCHEMA,
    "news_pages": (
        "page_id bigint, fetch_id bigint, fetched_at timestamp_ntz, page_no int, status string, "
        "message string, total_results int, articles array<struct<"
        "source struct<id string, name string>, title string, description string, url string, "
        "published_at string, content string>>"
    ),
    "news_files": "file_id bigint, landed_at timestamp_ntz, body string",
    "model_runs": (
        "run_id string, experiment_id string, symbol string, started_at timestamp_ntz, "
        "status string, window_size string, target_shift string, fine_tune_month string, "
        "rmse double, accuracy double, train_loss array<double>, val_loss array<double>"
    ),
    "job_logs": "log_path string, line_no bigint, line_text string",
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return a table's path in ``data_dir``, which may be a Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))


def stream_files(
    spark: SparkSession,
    path: str,
    table: str,
    max_batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream an input table, reading up to ``max_batch_bytes`` per batch (unlimited if None)."""
    if FileSystemClient(spark).is_file(path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows. Arrow embeds them in the plan, avoiding a job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
