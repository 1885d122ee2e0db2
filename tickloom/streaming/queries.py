"""Run the streaming jobs on a directory of input tables until all available data is processed.

Each function writes to a new working directory and returns the job's output table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import utc_now
from tickloom.plans.news.pages import articles
from tickloom.plans.price_model.models import fit_models, save_models
from tickloom.plans.tracking.registry import ModelRegistry
from tickloom.sources.bus import NEWS_TOPIC, PRICE_TOPIC, FolderBus
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.tables import read_table, stream_files, get_table_path
from tickloom.sources.workspace import new_work_dir
from tickloom.streaming import indicators, logs, messages, news, prices
from tickloom.streaming.rehearsal import simulate_restart
from tickloom.streaming.runner import StreamRunner, await_queries

SIMULATED_STOP_TIME = datetime(2025, 4, 6)


def price_stream_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price topic into a lake partitioned by day and return the lake table."""
    stream, (lake_path, runner) = _subscribe_to_topic(
        spark, data_dir, PRICE_TOPIC
    ), _prepare_job(spark)
    await_queries(
        *prices.stream_to_lake(
            stream, lake_path, new_work_dir(spark, "dead-letters"), runner
        )
    )
    return spark.read.schema(prices.LAKE_SCHEMA).parquet(lake_path)


def price_stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route invalid price messages to a dead-letter table and return that table."""
    path, runner = _prepare_job(spark)
    await_queries(
        prices.stream_dead_letters(
            _subscribe_to_topic(spark, data_dir, PRICE_TOPIC), path, runner
        )
    )
    return spark.read.schema(prices.DEAD_LETTERS_SCHEMA).parquet(path)


def price_stream_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = SIMULATED_STOP_TIME
) -> DataFrame:
    """Stop the lake stream at ``stop_at``, restart it, and count rows and messages per day."""
    archive = read_table(spark, data_dir, "bus_messages")
    return simulate_restart(archive, stop_at, new_work_dir(spark, "rehearsal"))


def price_stream_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append quotes in the current and legacy payload formats to the live feed table."""
    path, runner = _prepare_job(spark)
    await_queries(
        *prices.stream_live_feed(
            _subscribe_to_topic(spark, data_dir, PRICE_TOPIC), path, runner
        )
    )
    return spark.read.schema(prices.LIVE_FEED_SCHEMA).parquet(path)


def price_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks by symbol and timestamp, keeping the first arrival."""
    path, runner = _prepare_job(spark)
    await_queries(
        prices.stream_distinct_ticks(
            _subscribe_to_topic(spark, data_dir, PRICE_TOPIC), path, runner
        )
    )
    return KeyedTable(spark, path, prices.DISTINCT_TICKS_SPEC).read()


def price_stream_four_hour_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the price stream into four-hour OHLC bars."""
    path, runner = _prepare_job(spark)
    await_queries(
        prices.stream_bars(
            _subscribe_to_topic(spark, data_dir, PRICE_TOPIC), path, runner
        )
    )
    return prices.read_bars(spark, path)


def price_stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's latest price and percent change since its earliest tick."""
    path, runner = _prepare_job(spark)
    await_queries(
        prices.stream_latest_quotes(
            _subscribe_to_topic(spark, data_dir, PRICE_TOPIC), path, runner
        )
    )
    return KeyedTable(spark, path, prices.LATEST_QUOTES_SPEC).read()


def price_stream_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add moving averages to each streamed tick, preserving state across batches."""
    path, runner = _prepare_job(spark)
    await_queries(
        indicators.stream_moving_averages(
            _subscribe_to_ordered_prices(spark, data_dir), path, runner
        )
    )
    return indicators.read_results(spark, path, indicators.AVERAGES_SCHEMA)


def price_stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the price models on historical ticks and score the stream with the saved models."""
    registry = ModelRegistry(spark, new_work_dir(spark, "registry"))
    models = save_models(
        fit_models(read_table(spark, data_dir, "price_ticks")), registry, "table"
    )
    path, runner = _prepare_job(spark)
    await_queries(
        indicators.stream_forecasts(
            _subscribe_to_ordered_prices(spark, data_dir), models, path, runner
        )
    )
    return indicators.read_results(spark, path, indicators.FORECASTS_SCHEMA)


def price_publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored ticks onto a new bus and return the decoded messages."""
    bus = FolderBus(new_work_dir(spark, "bus"))
    bus.publish(
        messages.encode_ticks(read_table(spark, data_dir, "price_ticks")), PRICE_TOPIC
    )
    published = spark.read.schema(
        "sequence bigint, msg_key string, payload string"
    ).parquet(bus.path)
    decoded = messages.decode_prices(published).withColumnRenamed("sequence", "tick_id")
    price_columns = messages.PRICE_FIELDS.values()
    return decoded.select(
        "tick_id", "msg_key", "payload", "datetime_text", *price_columns
    )


def news_publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fetched articles to a new bus and return the decoded messages."""
    bus = FolderBus(new_work_dir(spark, "bus"))
    fetched_articles = articles(read_table(spark, data_dir, "news_pages"))
    bus.publish(messages.encode_articles(fetched_articles, utc_now()), NEWS_TOPIC)
    published = spark.read.schema(
        "page_id bigint, article_no int, payload string"
    ).parquet(bus.path)
    decoded = messages.decode_news(published)
    return decoded.select("page_id", "article_no", *messages.NEWS_FIELDS, "payload")


def news_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the news topic into the raw news table."""
    stream, (path, runner) = _subscribe_to_topic(
        spark, data_dir, NEWS_TOPIC
    ), _prepare_job(spark)
    await_queries(
        *news.stream_raw_news(stream, path, new_work_dir(spark, "rejects"), runner)
    )
    return KeyedTable(spark, path, news.RAW_NEWS_SPEC).read()


def news_stream_distinct_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stories that are resent with new ids."""
    path, runner = _prepare_job(spark)
    await_queries(
        news.stream_stories(
            _subscribe_to_topic(spark, data_dir, NEWS_TOPIC), path, runner
        )
    )
    return news.read_stories(spark, path)


def news_stream_impact_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a news impact score per four-hour window."""
    path, runner = _prepare_job(spark)
    await_queries(
        news.stream_impact_windows(
            _subscribe_to_topic(spark, data_dir, NEWS_TOPIC), path, runner
        )
    )
    return KeyedTable(spark, path, news.IMPACT_WINDOWS_SPEC).read()


def log_error_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of errors, exceptions and tracebacks per log file."""
    path, runner = _prepare_job(spark)
    lines = stream_files(spark, get_table_path(data_dir, "job_logs"), "job_logs")
    await_queries(logs.stream_error_counts(lines, path, runner))
    return KeyedTable(spark, path, logs.ERROR_COUNTS_SPEC).read()


def _subscribe_to_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return FolderBus(get_table_path(data_dir, "bus_messages")).subscribe(spark, topic)


def _subscribe_to_ordered_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        FolderBus(get_table_path(data_dir, "bus_messages"))
        .in_order()
        .subscribe(spark, PRICE_TOPIC)
    )


def _prepare_job(spark: SparkSession) -> tuple[str, StreamRunner]:
    work_dir = new_work_dir(spark, "stream")
    return f"{work_dir}/output", StreamRunner(f"{work_dir}/checkpoint")
