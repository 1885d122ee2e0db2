"""Job entry points for schedulers. Jobs take paths and dates, and may return a report.

``tables`` is always a directory of input tables. ``column_maps`` is a JSON file that defines the
``columns`` and ``constants`` of a :class:`ProviderCsv` per table; those tables are then read from
the CSV files in ``<tables>/<name>``.

This is the only module that defaults a job's day or month to the current date.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tickloom.catalog import discover_queries
from tickloom.errors import InputError, NoDataError
from tickloom.functions.times import utc_now
from tickloom.plans.dashboard import news as news_dashboard
from tickloom.plans.dashboard import technical
from tickloom.plans.history import daily, minute
from tickloom.plans.lake import inventory, upkeep
from tickloom.plans.logs import alerts as log_checks
from tickloom.plans.market.daily_run import MarketOutputPaths, run_market_day
from tickloom.plans.market.processed_zone import ProcessedZone
from tickloom.plans.market.raw_zone import Feeds
from tickloom.plans.market.warehouse import Warehouse
from tickloom.plans.news.documents import convert_to_parquet
from tickloom.plans.news.impact import (
    get_or_create_impact_table,
    run_news_days,
    score_documents,
)
from tickloom.plans.news.json_store import write_typed_documents
from tickloom.plans.news.landing import DateRange, NewsZone
from tickloom.plans.news.pages import articles
from tickloom.plans.news.replies import ingest_responses, read_responses
from tickloom.plans.news.services import get_configured_scorer
from tickloom.plans.price_model.models import write_historical_forecasts
from tickloom.plans.price_model.monthly_run import PriceOutputPaths, run_price_month
from tickloom.plans.price_model.promotion import (
    load_deployed_models,
    retrain_and_promote,
)
from tickloom.plans.price_model.training import (
    refit_month,
    train_from_csv,
    train_from_export,
)
from tickloom.plans.tracking.registry import DEFAULT_RUN_ID, ModelRegistry
from tickloom.plans.trend_model.learners import LEARNERS
from tickloom.plans.trend_model.training import (
    TrendModel,
    predict_next_month,
    train_trend_model,
)
from tickloom.sources.bus import NEWS_TOPIC, PRICE_TOPIC, StartingOffsets, open_bus
from tickloom.sources.commit_log import CommitLog
from tickloom.sources.documents import read_documents
from tickloom.sources.external import ExternalTable
from tickloom.sources.files import FileSystemClient
from tickloom.sources.keyed_table import KeyedTable, read_stored_table
from tickloom.sources.log_files import read_logs
from tickloom.sources.outputs import overwrite_output
from tickloom.sources.provider_csv import DEFAULT_HEADER_MAPPINGS, ProviderCsv
from tickloom.sources.tables import read_table, stream_files
from tickloom.sources.tick_lake import read_lake
from tickloom.streaming import indicators, messages, news, prices
from tickloom.streaming.logs import stream_error_counts, watch_log_files
from tickloom.streaming.runner import StreamRunner, await_queries

log = logging.getLogger(__name__)

COMMANDS: list[Callable[..., DataFrame | None]] = []


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand."""
    COMMANDS.append(function)
    return function


@command
def market_day(
    spark: SparkSession,
    tables: str,
    lake: str,
    warehouse: str,
    as_of: date | None = None,
    column_maps: str | None = None,
) -> DataFrame:
    """Ingest, align and load the bar, index and rate feeds for one day (default: today)."""
    output_paths = MarketOutputPaths(f"{lake}/raw", f"{lake}/processed", warehouse)
    feeds = Feeds(
        *(_read_input(spark, tables, feed, column_maps) for feed in Feeds._fields)
    )
    return run_market_day(feeds, as_of or _today(), output_paths)


@command
def market_reload(
    spark: SparkSession, lake: str, warehouse: str, day: date
) -> DataFrame:
    """Overwrite the entire warehouse with one day of processed data."""
    target = Warehouse(spark, warehouse)
    target.reload(ProcessedZone(spark, f"{lake}/processed").read([day]))
    return target.check_keys()


@command
def import_csv(spark: SparkSession, files: str, column_maps: str, tables: str) -> None:
    """Import provider CSV files (one directory per table under --files) as typed input tables."""
    for name, export in _load_provider_exports(files, column_maps).items():
        export.import_as(spark, name, tables)


@command
def daily_history(
    spark: SparkSession, tables: str, history: str, column_maps: str | None = None
) -> None:
    """Load the provider's daily bars into the history table."""
    daily.load_daily_history(
        _read_input(spark, tables, "daily_bars", column_maps), history
    )


@command
def minute_history(
    spark: SparkSession, tables: str, history: str, column_maps: str | None = None
) -> None:
    """Append recent minute bars, plus the preceding year of daily bars upsampled to minutes."""
    bar_dfs = (
        _read_input(spark, tables, name, column_maps)
        for name in ("minute_bars", "daily_bars")
    )
    minute.load_minute_history(*bar_dfs, history)


@command
def news_ingest(spark: SparkSession, replies: str, zone: str) -> DataFrame:
    """Ingest articles from a directory of provider response files and count files by outcome."""
    return (
        ingest_responses(spark, replies, NewsZone(spark, zone))
        .groupBy("outcome")
        .count()
    )


@command
def news_days(
    spark: SparkSession,
    zone: str,
    impact: str,
    tables: str | None = None,
    replies: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Ingest, score and store the articles fetched on a date or in a date range (default: today).

    Pages are read from --tables, or from --replies, a directory of provider response files.
    """
    if replies:
        pages_df = read_responses(spark, replies)
    else:
        pages_df = read_table(
            spark, _require_option("tables or --replies", tables), "news_pages"
        )
    first = first or _today()
    date_range = DateRange(first, last or first)
    impact_table = get_or_create_impact_table(spark, impact)
    run_news_days(
        pages_df,
        date_range,
        NewsZone(spark, zone),
        impact_table,
        get_configured_scorer(spark),
    )


@command
def news_score(spark: SparkSession, documents: str, impact: str, rejects: str) -> None:
    """Score ingested JSON documents and store their impact; this run's rejects go to --rejects."""
    documents_df = read_documents(spark, documents)
    score_documents(
        documents_df,
        rejects,
        get_or_create_impact_table(spark, impact),
        get_configured_scorer(spark),
    )


@command
def news_convert(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Convert ingested JSON documents to Parquet, preserving all fields."""
    return convert_to_parquet(spark, documents, output)


@command
def json_store(
    spark: SparkSession, documents: str, output: str, rejects: str
) -> DataFrame:
    """Write JSON objects of any schema as typed Parquet and report their fields."""
    return write_typed_documents(
        read_documents(spark, documents), output, rejects
    ).fields


@command
def price_train(
    spark: SparkSession, csv: str, registry: str, column_maps: str | None = None
) -> DataFrame:
    """Train a price model for each symbol from a directory of tick CSV files."""
    if column_maps:
        return train_from_export(
            _resolve_tick_export(csv, column_maps), ModelRegistry(spark, registry)
        )
    return train_from_csv(csv, ModelRegistry(spark, registry))


@command
def price_month(
    spark: SparkSession,
    csv: str,
    bus: str,
    root: str,
    year: int | None = None,
    month: int | None = None,
    column_maps: str | None = None,
) -> DataFrame:
    """Train on CSV history, stream into the lake, refit on a month and deploy, all under --root."""
    sources = _resolve_tick_export(csv, column_maps), open_bus(bus)
    year_month = _resolve_year_month(year, month) if year or month else None
    return run_price_month(
        spark, *sources, PriceOutputPaths.under(root), utc_now(), year_month
    )


@command
def price_refit(
    spark: SparkSession,
    lake: str,
    registry: str,
    year: int | None = None,
    month: int | None = None,
    base_run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Refit the price models on one month of lake data (default: current month)."""
    return refit_month(
        lake,
        *_resolve_year_month(year, month),
        ModelRegistry(spark, registry),
        base_run_id,
    )


@command
def price_retrain(
    spark: SparkSession,
    lake: str,
    registry: str,
    deployments: str,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Refit on one month (default: current month) and deploy each symbol's best run."""
    model_registry = ModelRegistry(spark, registry)
    return retrain_and_promote(
        lake, *_resolve_year_month(year, month), model_registry, deployments, utc_now()
    )


@command
def price_forecast(
    spark: SparkSession, lake: str, deployments: str, output: str
) -> DataFrame:
    """Write forecasts for the lake's full history using the deployed price models."""
    return write_historical_forecasts(
        read_lake(spark, lake), load_deployed_models(spark, deployments), output
    )


@command
def trend_train(
    spark: SparkSession,
    history: str,
    registry: str,
    learner: Literal["recurrent", "logistic"] = "recurrent",
    strict_scaling: bool = False,
) -> DataFrame:
    """Train the monthly trend classifier on the daily history.

    With --strict-scaling, the test months are excluded when fitting the feature scaler.
    """
    bars_df = _read_non_empty(daily.get_or_create_history_table(spark, history))
    result = train_trend_model(
        bars_df, ModelRegistry(spark, registry), LEARNERS[learner], strict_scaling
    )
    if result.model is None:
        raise NoDataError(f"no symbol in {history} has enough months to train on")
    log.info("saved the model in %s", result.folder)
    return result.scored.groupBy("split", "accuracy").count()


@command
def trend_predict(
    spark: SparkSession,
    history: str,
    model: str,
    predictions: str,
    today: date | None = None,
) -> DataFrame:
    """Append each symbol's predicted trend for next month."""
    bars_df = _read_non_empty(daily.get_or_create_history_table(spark, history))
    return predict_next_month(
        bars_df, TrendModel.load(spark, model), today or _today(), predictions
    )


@command
def technical_tables(
    spark: SparkSession,
    warehouse: str,
    output: str,
    year: int | None = None,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Refresh the tables that the technical dashboard reads."""
    source = Warehouse(spark, warehouse)
    period = technical.Period(year, first, last)
    facts_df = _read_non_empty(source.facts)
    period_df = source.facts_between(*period.days())
    # Moving averages use row-based windows, so the lookback can extend into any earlier month.
    with_lookback_df = source.facts_between(date.min, period.days()[1])
    _overwrite_tables(
        output,
        chart=technical.build_chart_rows(with_lookback_df, period),
        headline=technical.compute_headline_metrics(period_df, period),
        correlations=technical.compute_period_correlations(period_df, period),
        statistics=technical.compute_period_statistics(with_lookback_df, period),
        periods=technical.get_period_options(facts_df),
        quarters=technical.summarise_by_quarter(facts_df),
    )


@command
def news_tables(spark: SparkSession, impact: str, output: str) -> None:
    """Refresh the tables that the news dashboard reads."""
    impact_df = _read_non_empty(get_or_create_impact_table(spark, impact))
    news_df = news_dashboard.news_list(impact_df, "impact")
    _overwrite_tables(
        output, news=news_df, sources=news_dashboard.count_articles_by_source(impact_df)
    )


@command
def lake_freshness(
    spark: SparkSession,
    lake: str,
    first: date | None = None,
    last: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report price lake freshness per day; with --strict, fail if any day has no data."""
    freshness_df = upkeep.check_freshness(spark, lake, first or _today(), last)
    if strict and (n_missing := freshness_df.where("NOT has_data").count()):
        raise NoDataError(f"{lake} has no data on {n_missing} of the checked days")
    return freshness_df.orderBy("has_data", "check_date")


@command
def lake_compact(
    spark: SparkSession, lake: str, year: int, month: int, output: str
) -> None:
    """Compact one month of the price lake into a time-ordered dataset."""
    upkeep.compact_month(spark, lake, year, month, output)


@command
def lake_inventory(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """List the files in the raw and processed zones, with shapes and previews."""
    return inventory.build_inventory(spark, lake, output)


@command
def log_monitor(spark: SparkSession, logs: str, alerts: str) -> DataFrame:
    """Write an alert for every log file that mentions an error, exception or traceback."""
    return log_checks.monitor_logs(read_logs(spark, logs), alerts, utc_now())


@command
def log_alerts(spark: SparkSession, logs: str, alerts: str) -> DataFrame:
    """Write an alert for every log file with errors, including the surrounding context lines."""
    return log_checks.raise_error_context_alerts(
        read_logs(spark, logs), alerts, utc_now()
    )


@command
def publish_prices(
    spark: SparkSession, tables: str, bus: str, topic: str = PRICE_TOPIC
) -> None:
    """Replay stored ticks to the message bus (kafka://host:port or a directory)."""
    open_bus(bus).publish(
        messages.encode_ticks(read_table(spark, tables, "price_ticks")), topic
    )


@command
def publish_news(
    spark: SparkSession, tables: str, bus: str, topic: str = NEWS_TOPIC
) -> None:
    """Publish fetched articles to the message bus (kafka://host:port or a directory)."""
    articles_df = articles(read_table(spark, tables, "news_pages"))
    open_bus(bus).publish(messages.encode_articles(articles_df, utc_now()), topic)


@command
def stream_prices(
    spark: SparkSession,
    into: Literal[
        "lake", "live-feed", "distinct", "bars", "latest", "averages", "forecasts"
    ],
    bus: str,
    output: str,
    checkpoint: str,
    topic: str = PRICE_TOPIC,
    start: StartingOffsets = "earliest",
    rejects: str | None = None,
    deployments: str | None = None,
    console: bool = False,
    once: bool = False,
    fail_on_data_loss: bool = False,
) -> None:
    """Consume the price topic in one-minute micro-batches or, with --once, until caught up.

    The lake sink requires --rejects, forecasts requires --deployments, and live-feed accepts
    --console.
    """
    source = open_bus(bus, fail_on_data_loss)
    source = source.in_order() if into in ("averages", "forecasts") else source
    stream = source.subscribe(spark, topic, start, checkpoint)
    runner = StreamRunner(checkpoint, continuous=not once)
    match into:
        case "lake":
            await_queries(
                *prices.stream_to_lake(
                    stream, output, _require_option("rejects", rejects), runner
                )
            )
        case "live-feed":
            await_queries(*prices.stream_live_feed(stream, output, runner, console))
        case "distinct":
            await_queries(prices.stream_distinct_ticks(stream, output, runner))
        case "bars":
            await_queries(prices.stream_bars(stream, output, runner))
        case "latest":
            await_queries(prices.stream_latest_quotes(stream, output, runner))
        case "averages":
            await_queries(indicators.stream_moving_averages(stream, output, runner))
        case "forecasts":
            models_df = load_deployed_models(
                spark, _require_option("deployments", deployments)
            )
            await_queries(
                indicators.stream_forecasts(stream, models_df, output, runner)
            )


@command
def stream_news(
    spark: SparkSession,
    into: Literal["raw", "stories", "impact"],
    bus: str,
    output: str,
    checkpoint: str,
    topic: str = NEWS_TOPIC,
    start: StartingOffsets = "earliest",
    rejects: str | None = None,
    once: bool = False,
    fail_on_data_loss: bool = False,
) -> None:
    """Consume the news topic in one-minute micro-batches or, with --once, until caught up.

    The raw sink requires --rejects.
    """
    stream = open_bus(bus, fail_on_data_loss).subscribe(spark, topic, start, checkpoint)
    runner = StreamRunner(checkpoint, continuous=not once)
    match into:
        case "raw":
            await_queries(
                *news.stream_raw_news(
                    stream, output, _require_option("rejects", rejects), runner
                )
            )
        case "stories":
            await_queries(news.stream_stories(stream, output, runner))
        case "impact":
            await_queries(news.stream_impact_windows(stream, output, runner))


@command
def stream_logs(
    spark: SparkSession, lines: str, output: str, checkpoint: str, once: bool = False
) -> None:
    """Stream numbered log lines from a Parquet directory and maintain error counts per file."""
    stream = stream_files(spark, lines, "job_logs")
    await_queries(
        stream_error_counts(
            stream, output, StreamRunner(checkpoint, continuous=not once)
        )
    )


@command
def watch_logs(
    spark: SparkSession, logs: str, output: str, checkpoint: str, once: bool = False
) -> None:
    """Tail a directory of plain-text log files and record each new line with an error keyword."""
    await_queries(
        watch_log_files(
            spark, logs, output, StreamRunner(checkpoint, continuous=not once)
        )
    )


@command
def table_leftovers(spark: SparkSession, table: str) -> None:
    """List a keyed table's unreferenced data directories without deleting them."""
    for data_dir in CommitLog(FileSystemClient(spark), table).leftovers():
        print(data_dir)


@command
def export_table(
    spark: SparkSession, table: str, connector: str, options_file: str
) -> None:
    """Append a stored table to an external table, using connector options from a JSON file."""
    _load_external_table(connector, options_file).append(
        read_stored_table(spark, table)
    )


@command
def import_table(
    spark: SparkSession, table: str, connector: str, options_file: str
) -> None:
    """Copy an external table to a new Parquet path, using connector options from a JSON file."""
    _load_external_table(connector, options_file).read(spark).write.parquet(table)


@command
def list_queries(_: SparkSession) -> None:
    """List the reports and jobs that the query command can run."""
    for name, function in discover_queries().items():
        print(f"{name:30} {function.__doc__.splitlines()[0]}")


@command
def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a query on a directory of input tables, optionally writing the result to --output."""
    queries = discover_queries()
    if name not in queries:
        raise InputError(f"there is no query {name}; see list-queries")
    result_df = queries[name](spark, tables)
    return overwrite_output(result_df, output) if output else result_df


def _today() -> date:
    return utc_now().date()


def _resolve_year_month(year: int | None, month: int | None) -> tuple[int, int]:
    return year or _today().year, month or _today().month


def _load_provider_exports(base_dir: str, column_maps: str) -> dict[str, ProviderCsv]:
    configs = json.loads(Path(column_maps).read_text())
    return {
        name: ProviderCsv(f"{base_dir}/{name}", **config)
        for name, config in configs.items()
    }


def _read_input(
    spark: SparkSession, tables: str, name: str, column_maps: str | None
) -> DataFrame:
    export = (
        _load_provider_exports(tables, column_maps).get(name) if column_maps else None
    )
    return export.read(spark, name) if export else read_table(spark, tables, name)


def _resolve_tick_export(csv: str, column_maps: str | None) -> ProviderCsv:
    if column_maps:
        return replace(
            _load_provider_exports(csv, column_maps)["price_ticks"], path=csv
        )
    return ProviderCsv(csv, DEFAULT_HEADER_MAPPINGS["price_ticks"])


def _require_option(option: str, value: str | None) -> str:
    if not value:
        raise InputError(f"this job needs --{option}")
    return value


def _read_non_empty(table: KeyedTable) -> DataFrame:
    """Read a table, raising ``NoDataError`` if it is empty.

    A mistyped path reads as an empty table, which must not overwrite downstream outputs.
    """
    df = table.read()
    if df.isEmpty():
        raise NoDataError(f"{table.path} holds no rows")
    return df


def _overwrite_tables(output_dir: str, **tables: DataFrame) -> None:
    for name, df in tables.items():
        overwrite_output(df, f"{output_dir}/{name}")


def _load_external_table(connector: str, options_file: str) -> ExternalTable:
    return ExternalTable(connector, json.loads(Path(options_file).read_text()))
