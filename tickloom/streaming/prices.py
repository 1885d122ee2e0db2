"""Streaming jobs on the price topic whose results do not depend on message arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.numbers import change_pct
from tickloom.functions.times import date_key, slot_of
from tickloom.operators.keyed import first_per_key
from tickloom.sources.day_folders import (
    DAY_PARTITION_COLUMNS,
    DAY_PARTITION_SCHEMA,
    derive_day_partition_columns,
)
from tickloom.sources.keyed_table import KeyedTable, TableSpec
from tickloom.sources.workspace import materialise
from tickloom.streaming.messages import (
    PRICE_FIELDS,
    decode_prices,
    decode_quotes,
    decode_ticks,
)
from tickloom.streaming.runner import StreamRunner

_TICK_STRUCT_TYPE = "struct<tick_time timestamp_ntz, msg_id bigint, price double>"

LAKE_SCHEMA = (
    "msg_id bigint, symbol string, tick_time timestamp_ntz, price double, close_price double, "
    f"high_price double, low_price double, open_price double, {DAY_PARTITION_SCHEMA}"
)
DEAD_LETTERS_SCHEMA = "msg_id bigint, msg_key string, payload string, reason string"
LIVE_FEED_SCHEMA = "msg_id bigint, symbol string, payload_form string, tick_time timestamp_ntz, price double"
DISTINCT_TICKS_SPEC = TableSpec(
    "symbol string, tick_time timestamp_ntz, msg_id bigint, price double, arrived_at timestamp_ntz",
    ("symbol", "tick_time"),
    lambda: date_key(F.col("tick_time")),
)
BARS_SPEC = TableSpec(
    "symbol string, slot timestamp_ntz, n_ticks bigint, sum_price double, high_price double, "
    f"low_price double, first_tick {_TICK_STRUCT_TYPE}, last_tick {_TICK_STRUCT_TYPE}, batch_id bigint",
    ("symbol", "slot"),
    lambda: date_key(F.col("slot")),
)
LATEST_QUOTES_SPEC = TableSpec(
    "symbol string, n_ticks bigint, first_price double, last_time timestamp_ntz, "
    "last_price double, change_pct double",
    ("symbol",),
    newest="n_ticks",
)


def stream_to_lake(
    messages: DataFrame, lake: str, dead_letters: str, runner: StreamRunner
) -> list[StreamingQuery]:
    """Write each message exactly once, to its event-date lake partition or as a dead letter."""
    ticks = (
        decode_prices(messages)
        .where(F.col("reason").isNull())
        .select("msg_id", "symbol", "tick_time", *PRICE_FIELDS.values())
        .withColumns(derive_day_partition_columns(F.col("tick_time")))
    )
    return [
        runner.append("lake", ticks, lake, *DAY_PARTITION_COLUMNS),
        stream_dead_letters(messages, dead_letters, runner),
    ]


def stream_dead_letters(
    messages: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Append invalid messages to the dead-letter table, unchanged, with the rejection reason."""
    rejected = decode_prices(messages, numbers=()).where(F.col("reason").isNotNull())
    dead_letters = rejected.select("msg_id", "msg_key", "payload", "reason")
    return runner.append("dead-letters", dead_letters, path)


def stream_live_feed(
    messages: DataFrame, path: str, runner: StreamRunner, console: bool = False
) -> list[StreamingQuery]:
    """Append valid quotes to the live chart's table and optionally print them to the console."""
    quotes = decode_quotes(messages)
    queries = [runner.append("live-feed", quotes, path)]
    if console:
        queries.append(
            runner.each_batch("console", quotes, lambda batch, _: batch.show())
        )
    return queries


def stream_distinct_ticks(
    messages: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Deduplicate ticks against the target table, keeping the first per symbol and timestamp.

    Each batch is joined once with the stored ticks in its time range, and new ticks are appended.
    A day partition is rewritten only if a duplicate has a lower ``msg_id`` than the stored row,
    which never happens with in-order delivery.
    """
    key_columns = list(DISTINCT_TICKS_SPEC.key)

    def write_batch(ticks: DataFrame, _: int) -> None:
        table = KeyedTable(ticks.sparkSession, path, DISTINCT_TICKS_SPEC)
        stored = _read_overlapping_ticks(ticks, table).select(
            *key_columns, F.col("msg_id").alias("stored_id")
        )
        candidates = first_per_key(ticks, key_columns, ["msg_id"]).join(
            stored, key_columns, "left"
        )
        changes = materialise(
            candidates.where("stored_id IS NULL OR msg_id < stored_id"), "new-ticks"
        )
        if changes.where("stored_id IS NOT NULL").isEmpty():
            table.append(changes)
        else:
            table.upsert(changes)

    return runner.each_batch("distinct-ticks", decode_ticks(messages), write_batch)


def _read_overlapping_ticks(ticks: DataFrame, table: KeyedTable) -> DataFrame:
    """Read ticks in the batch's time range, using partition pruning and min/max file skipping."""
    tick_time = F.col("tick_time")
    bound_exprs = (agg_func(tick_time).cast("string") for agg_func in (F.min, F.max))
    days, *bounds = ticks.agg(F.collect_set(date_key(tick_time)), *bound_exprs).first()
    min_time, max_time = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    return table.read(lambda day: day.isin(days)).where(
        tick_time.between(min_time, max_time)
    )


def stream_bars(messages: DataFrame, path: str, runner: StreamRunner) -> StreamingQuery:
    """Incrementally aggregate ticks into one OHLC bar per symbol and four-hour window."""
    tick = F.struct("tick_time", "msg_id", "price")
    single_tick_bars = decode_ticks(messages).select(
        "symbol",
        slot_of(F.col("tick_time")).alias("slot"),
        F.lit(1).alias("n_ticks"),
        *(
            F.col("price").alias(name)
            for name in ("sum_price", "high_price", "low_price")
        ),
        tick.alias("first_tick"),
        tick.alias("last_tick"),
    )
    aggregations = {
        "n_ticks": F.sum,
        "sum_price": F.sum,
        "high_price": F.max,
        "low_price": F.min,
        "first_tick": F.min,
        "last_tick": F.max,
    }

    def write_batch(bars: DataFrame, batch_id: int) -> None:
        KeyedTable(bars.sparkSession, path, BARS_SPEC).accumulate(
            bars, aggregations, batch_id
        )

    return runner.each_batch("bars", single_tick_bars, write_batch)


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read the four-hour OHLC bars, including those whose window is still open."""
    bars = KeyedTable(spark, path, BARS_SPEC).read()
    return bars.select(
        "symbol",
        "slot",
        "n_ticks",
        (F.col("sum_price") / F.col("n_ticks")).alias("mean_price"),
        F.col("first_tick.price").alias("open_price"),
        "high_price",
        "low_price",
        F.col("last_tick.price").alias("close_price"),
    )


def stream_latest_quotes(
    messages: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Maintain each symbol's latest price and percent change since its earliest streamed tick."""
    ticks = decode_ticks(messages)
    tick = F.struct("tick_time", "msg_id", "price")
    first_tick, last_tick = F.min(tick), F.max(tick)
    quotes = ticks.groupBy("symbol").agg(
        F.count("*").alias("n_ticks"),
        first_tick["price"].alias("first_price"),
        last_tick["tick_time"].alias("last_time"),
        last_tick["price"].alias("last_price"),
        change_pct(last_tick["price"], first_tick["price"]).alias("change_pct"),
    )
    return runner.mirror("latest-quotes", quotes, path, LATEST_QUOTES_SPEC)
