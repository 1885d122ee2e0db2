"""Technical dashboard: chart rows, headline metrics and statistics for a period."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import rolling
from tickloom.functions.numbers import change_pct
from tickloom.functions.times import start_of_day, quarter_label, time_literal
from tickloom.operators import statistics
from tickloom.operators.keyed import join_lookup, last_per_key
from tickloom.operators.series import Series
from tickloom.sources.workspace import materialise

CORRELATION_METRICS = ("price", "index_price", "policy_rate")
CHART_METRICS = (*CORRELATION_METRICS, "variation_pct")
SUMMARY_METRICS = (*CHART_METRICS, "ma7", "ma30")


@dataclass(frozen=True)
class Period:
    """Date filter for rows in ``year`` from 00:00 on ``first_day`` to 00:00 on ``last_day``.

    Unset fields default to each symbol's latest year, first day and last day.
    """

    year: int | None = None
    first_day: date | None = None
    last_day: date | None = None

    def days(self) -> tuple[date, date]:
        """Return the date range the filter depends on, open-ended if the year or end is unset."""
        if not self.year:
            return date.min, date.max
        start = max(date(self.year, 1, 1), self.first_day or date.min)
        return start, (
            min(date(self.year, 12, 31), self.last_day) if self.last_day else date.max
        )


LATEST_PERIOD = Period()


def build_chart_rows(facts: DataFrame, period: Period = LATEST_PERIOD) -> DataFrame:
    """Return the period's rows with moving averages and candlesticks.

    Moving averages look back before the period; candlesticks do not. Earlier rows are shuffled
    only if the averages need them.
    """
    lookback_rows = rolling.LONG_AVERAGE_ROWS - 1
    history = _filter_to_period_end(period, facts)
    in_view = F.col("in_view")
    period_df = history.where(in_view)
    lookback_df = last_per_key(
        history.where(~in_view), ["symbol"], ["date_id"], lookback_rows
    )
    rows = period_df.unionByName(lookback_df).withColumn(
        "viewed_price", F.when(in_view, F.col("price"))
    )

    series = Series.of(
        rows, ["symbol"], ["date_id"], before=lookback_rows, measure=period_df
    )
    indicators = {
        **rolling.moving_averages("price", series.window),
        **rolling.candles("viewed_price", series.window),
    }
    chart = series.with_columns(indicators).rows.where(in_view)
    return chart.select("symbol", "date_id", *CHART_METRICS, *indicators)


def compute_headline_metrics(
    facts: DataFrame, period: Period = LATEST_PERIOD
) -> DataFrame:
    """Return each symbol's latest values in the period and its price change over the period."""
    metrics = ("price", "variation_pct", "index_price", "policy_rate")
    return (
        _filter_to_period(period, facts)
        .groupBy("symbol")
        .agg(
            F.max("date_id").alias("last_date_id"),
            *(F.max_by(column, "date_id").alias(column) for column in metrics),
            F.min_by("price", "date_id").alias("first_price"),
        )
        .withColumn("change_pct", change_pct(F.col("price"), F.col("first_price")))
    )


def compute_period_correlations(
    facts: DataFrame, period: Period = LATEST_PERIOD
) -> DataFrame:
    """Compute correlations between price, index price and policy rate over the period."""
    return statistics.compute_correlations(
        _filter_to_period(period, facts), ["symbol"], CORRELATION_METRICS
    )


def compute_period_statistics(
    facts: DataFrame, period: Period = LATEST_PERIOD
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per chart metric."""
    chart = build_chart_rows(facts, period).select(
        "symbol", "date_id", *SUMMARY_METRICS
    )
    return statistics.compute_summary_statistics(
        materialise(chart, "chart"), ["symbol"], "date_id", SUMMARY_METRICS
    )


def get_period_options(facts: DataFrame) -> DataFrame:
    """Return each symbol's selectable years, ranked latest first, and its date bounds."""
    years = facts.groupBy("symbol", F.year("date_id").alias("year_no")).agg(
        F.count("*").alias("n_rows"),
        F.min("date_id").cast("date").alias("first_day"),
        F.max("date_id").cast("date").alias("last_day"),
    )
    symbol_window = Window.partitionBy("symbol")
    return years.select(
        "symbol",
        "year_no",
        F.row_number()
        .over(symbol_window.orderBy(F.desc("year_no")))
        .alias("year_rank"),
        "n_rows",
        F.min("first_day").over(symbol_window).alias("first_day"),
        F.max("last_day").over(symbol_window).alias("last_day"),
    )


def summarise_by_quarter(facts: DataFrame) -> DataFrame:
    """Aggregate facts by symbol and quarter.

    The quarter label matches the date dimension but is derived from ``date_id`` to avoid a join.
    """
    first_price = F.min_by("price", "date_id")
    last_price = F.max_by("price", "date_id")
    return facts.groupBy(
        "symbol", quarter_label(F.col("date_id")).alias("quarter_label")
    ).agg(
        F.count("*").alias("n_rows"),
        first_price.alias("first_price"),
        last_price.alias("last_price"),
        change_pct(last_price, first_price).alias("change_pct"),
        *(F.avg(column).alias(f"mean_{column}") for column in CORRELATION_METRICS),
        F.sum("volume").alias("total_volume"),
    )


def _filter_to_period(period: Period, facts: DataFrame) -> DataFrame:
    return _filter_to_period_end(period, facts).where("in_view")


def _filter_to_period_end(period: Period, facts: DataFrame) -> DataFrame:
    """Return facts up to the period's end, with ``in_view`` false for rows before its start."""
    date_id = F.col("date_id")
    latest = F.col("latest")
    if not (period.year and period.last_day):
        latest_per_symbol = facts.groupBy("symbol").agg(F.max(date_id).alias("latest"))
        facts = join_lookup(facts, latest_per_symbol, "symbol")
    year = F.lit(period.year) if period.year else F.year(latest)
    end = time_literal(period.last_day) if period.last_day else start_of_day(latest)
    start = time_literal(period.first_day or date.min)
    # Range filters on date_id allow predicate pushdown; a filter on year(date_id) would not.
    year_start, next_year_start = (
        start_of_day(F.make_date(year + n, F.lit(1), F.lit(1))) for n in (0, 1)
    )
    return facts.where((date_id <= end) & (date_id < next_year_start)).withColumn(
        "in_view", (date_id >= start) & (date_id >= year_start)
    )
