"""Streaming jobs over a lookback window of each symbol's ticks, in arrival order.

A per-key stateful function would send a hot symbol's entire batch through one task. Instead, each
batch is unioned with the last few ticks per symbol and processed as a regular series. This lookback
state alternates between two directories next to the checkpoint: each batch reads the previous
batch's state and writes to the other directory, so its input is intact if it is replayed.

Messages may arrive in any order within a batch. A message older than a tick from an earlier batch
would change rows that are already written, so it fails the stream before anything is written.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.errors import InputError
from tickloom.functions.rolling import LONG_AVERAGE_ROWS, moving_averages
from tickloom.operators.concurrent import run_concurrently
from tickloom.operators.keyed import last_per_key
from tickloom.operators.series import Series
from tickloom.plans.price_model.features import N_LAGS, lags
from tickloom.plans.price_model.models import with_forecast
from tickloom.sources.files import FileSystemClient
from tickloom.sources.outputs import overwrite_output
from tickloom.streaming.messages import decode_ticks
from tickloom.streaming.runner import StreamRunner

_TICK_COLUMNS = ("msg_id", "symbol", "tick_time")
_TICK_SCHEMA = "msg_id bigint, symbol string, tick_time timestamp_ntz"
AVERAGES_SCHEMA = (
    f"{_TICK_SCHEMA}, price double, seq_no bigint, ma7 double, ma30 double"
)
FORECASTS_SCHEMA = f"{_TICK_SCHEMA}, lag_1 double, lag_30 double, forecast double"

_ARRIVAL_ORDER_COLUMNS = ("batch_id", "msg_id")
_LOOKBACK_STATE_SCHEMA = (
    "symbol string, batch_id bigint, msg_id bigint, price double, stands_for bigint"
)


def stream_moving_averages(
    messages_df: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Append every tick with its sequence number and its 7- and 30-tick moving average prices."""

    def compute_averages(series: Series) -> DataFrame:
        averaged_series = series.with_columns(moving_averages("price", series.window))
        numbered_df = averaged_series.running_sum("seq_no", F.col("stands_for")).rows
        return numbered_df.select(
            "batch_id", *_TICK_COLUMNS, "price", "seq_no", "ma7", "ma30"
        )

    return _stream_with_lookback(
        "averages", messages_df, LONG_AVERAGE_ROWS - 1, compute_averages, path, runner
    )


def stream_forecasts(
    messages_df: DataFrame, models_df: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Append a forecast for every tick that has 30 preceding ticks and a model for its symbol."""

    def compute_forecasts(series: Series) -> DataFrame:
        lagged_df = series.with_columns({"lags": lags(series.window)}).rows
        lag_columns = (F.element_at("lags", n).alias(f"lag_{n}") for n in (1, N_LAGS))
        return with_forecast(lagged_df, models_df).select(
            "batch_id", *_TICK_COLUMNS, *lag_columns, "forecast"
        )

    return _stream_with_lookback(
        "forecasts", messages_df, N_LAGS, compute_forecasts, path, runner
    )


def read_results(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job's output so far; ``schema`` is ``AVERAGES_SCHEMA`` or ``FORECASTS_SCHEMA``."""
    return spark.read.schema(schema).parquet(path).drop("batch_id")


def _stream_with_lookback(
    name: str,
    messages_df: DataFrame,
    lookback_rows: int,
    transform: Callable[[Series], DataFrame],
    path: str,
    runner: StreamRunner,
) -> StreamingQuery:
    """Apply ``transform`` to each batch and append the result, which must retain ``batch_id``."""

    def get_state_path(batch_id: int) -> str:
        return (
            f"{runner.checkpoint}/{name}-last-ticks/{'odd' if batch_id % 2 else 'even'}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        ticks_df = batch_df.selectExpr(
            "*", f"{batch_id}L AS batch_id", "1L AS stands_for"
        )
        if batch_id:
            state_df = spark.read.schema(_LOOKBACK_STATE_SCHEMA).parquet(
                get_state_path(batch_id - 1)
            )
            _validate_message_order(batch_df, state_df)
            ticks_df = ticks_df.unionByName(state_df, allowMissingColumns=True)
        results_df = transform(
            Series.of(
                ticks_df, ["symbol"], _ARRIVAL_ORDER_COLUMNS, before=lookback_rows
            )
        )
        output_df = results_df.where(F.col("batch_id") == batch_id).drop("batch_id")
        run_concurrently(
            spark,
            lambda: overwrite_output(output_df, f"{path}/batch_id={batch_id}"),
            lambda: overwrite_output(
                _build_lookback_state(ticks_df, lookback_rows), get_state_path(batch_id)
            ),
        )

    FileSystemClient(messages_df.sparkSession).make_folder(path)
    return runner.each_batch(name, decode_ticks(messages_df), process_batch)


def _validate_message_order(batch_df: DataFrame, state_df: DataFrame) -> None:
    batch_min_df = batch_df.groupBy("symbol").agg(F.min("msg_id").alias("arrived"))
    state_max_df = state_df.groupBy("symbol").agg(F.max("msg_id").alias("written"))
    if (
        late_row := batch_min_df.join(state_max_df, "symbol")
        .where("arrived <= written")
        .first()
    ):
        raise InputError(
            f"messages are out of order: {late_row.arrived} of {late_row.symbol} came after {late_row.written}"
        )


def _build_lookback_state(ticks_df: DataFrame, lookback_rows: int) -> DataFrame:
    """Keep each symbol's latest ticks; the oldest also counts evicted ones to preserve numbering."""
    totals_df = ticks_df.groupBy("symbol").agg(F.sum("stands_for").alias("n_ticks"))
    latest_df = last_per_key(
        ticks_df, ["symbol"], _ARRIVAL_ORDER_COLUMNS, lookback_rows
    ).join(totals_df, "symbol")
    symbol_window = Window.partitionBy("symbol")
    is_oldest = F.row_number().over(symbol_window.orderBy(*_ARRIVAL_ORDER_COLUMNS)) == 1
    evicted_count = F.col("n_ticks") - F.count("*").over(symbol_window)
    row_weight = F.when(is_oldest, evicted_count + 1).otherwise(1)
    return latest_df.select(
        "symbol", *_ARRIVAL_ORDER_COLUMNS, "price", row_weight.alias("stands_for")
    )
