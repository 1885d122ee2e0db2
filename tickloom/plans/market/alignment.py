"""Align each fetch's bars, index and policy rate to a common four-hour calendar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    SLOTS_PER_DAY,
    add_slots,
    start_of_day,
    month_start,
    parse_bar_time,
    slots_between,
)
from tickloom.operators.columns import compute_once
from tickloom.operators.pieces import SeriesLengths
from tickloom.operators.series import Series

LOOKBACK_DAYS = 30
CALENDAR_SLOTS = (LOOKBACK_DAYS + 1) * SLOTS_PER_DAY
# Interpolated prices can differ from the base price by a rounding error; treat that as zero.
VARIATION_EPSILON = 1e-9

_SERIES_KEYS = ("file_date", "symbol")
_INTERPOLATED_COLUMNS = ("price", "volume", "index_price", "index_volume")


def with_slot_number(feed: DataFrame) -> DataFrame:
    """Add ``slot_no``, counted from 0 at 00:00, 30 days before the fetch; null if unparseable."""
    parsed = compute_once(feed, {"wall_time": parse_bar_time(F.col("raw_date"))})
    return parsed.withColumn(
        "slot_no", slots_between(_calendar_start(), F.col("wall_time"))
    )


def is_on_calendar(slot_no: Column) -> Column:
    """Check whether a slot falls between the calendar start and 20:00 on the fetch date."""
    return slot_no.between(0, CALENDAR_SLOTS - 1)


def assign_bar_slots(raw_bars: DataFrame) -> DataFrame:
    """Assign each bar a ``slot_no``, which is null unless its time is on its fetch's calendar."""
    slot_no = F.col("slot_no")
    return with_slot_number(raw_bars).select(
        "file_date",
        F.col("ticker_symbol").alias("symbol"),
        F.when(is_on_calendar(slot_no), slot_no).alias("slot_no"),
        "ingestion_timestamp",
        F.col("close_price").alias("price"),
        F.coalesce("volume", F.lit(0)).cast("double").alias("volume"),
    )


def get_calendar_bars(raw_bars: DataFrame) -> DataFrame:
    """Return bars with a parseable timestamp within their fetch's calendar."""
    return assign_bar_slots(raw_bars).dropna(subset="slot_no")


def summarise_slot_coverage(bars: DataFrame) -> DataFrame:
    """Return calendar ``n_bars``, ``n_prices`` and empty slots (``free``) per fetch and symbol.

    Collecting at most 186 slot numbers per series avoids a large join with the calendar.
    """
    return bars.groupBy(*_SERIES_KEYS).agg(
        F.count("slot_no").alias("n_bars"),
        F.expr("count(slot_no, price)").alias("n_prices"),
        F.array_except(_slot_sequence_from(F.lit(0)), F.collect_set("slot_no")).alias(
            "free"
        ),
    )


def align_to_calendar(
    bars: DataFrame,
    index_bars: DataFrame,
    policy_rates: DataFrame,
    known: tuple[DataFrame, SeriesLengths] | None = None,
) -> DataFrame:
    """Build a gap-filled series per fetch and symbol, from its first price to the calendar end.

    ``bars`` must be on the calendar. ``known`` optionally supplies their precomputed
    :func:`summarise_slot_coverage` result and series lengths. Bars in the same slot are all kept,
    in ingestion order. Interpolation uses row positions, so these duplicates affect its results.
    """
    coverage, lengths = known or (summarise_slot_coverage(bars), None)
    empty_slots = coverage.where("n_prices > 0").select(
        *_SERIES_KEYS, F.explode("free").alias("slot_no")
    )
    rows = bars.unionByName(empty_slots, allowMissingColumns=True)
    # Safe to broadcast: the market context has at most 186 rows per fetch date.
    market_context = F.broadcast(_build_market_context(index_bars, policy_rates))
    rows = rows.join(market_context, ["file_date", "slot_no"], "left")
    order_by = ["slot_no", "ingestion_timestamp"]
    series = Series.of(rows, _SERIES_KEYS, order_by, measure=bars, lengths=lengths)
    interpolated = series.interpolated(*_INTERPOLATED_COLUMNS).rows.where(
        F.col("price").isNotNull()
    )

    first_price = F.col("first_price")
    change = F.col("price") - first_price["value"]
    variation = F.when(F.abs(change) <= VARIATION_EPSILON, 0.0).otherwise(change)
    return interpolated.select(
        *_SERIES_KEYS,
        (F.col("position") - first_price["position"] + 1).alias("row_no"),
        add_slots(_calendar_start(), F.col("slot_no")).alias("date_id"),
        *_INTERPOLATED_COLUMNS,
        "policy_rate",
        (F.try_divide(variation, first_price["value"]) * 100).alias("variation_pct"),
        variation.alias("variation_abs"),
    )


def _calendar_start() -> Column:
    return start_of_day(F.date_sub("file_date", LOOKBACK_DAYS))


def _slot_sequence_from(first_slot: Column) -> Column:
    return F.sequence(first_slot, F.lit(CALENDAR_SLOTS - 1))


def _filter_to_calendar(feed: DataFrame) -> DataFrame:
    return with_slot_number(feed).where(is_on_calendar(F.col("slot_no")))


def _build_market_context(index_bars: DataFrame, policy_rates: DataFrame) -> DataFrame:
    """Return the index values and policy rate shared by all symbols, per fetch and slot.

    Each rate is forward-filled from its month's first slot until a later month has a rate. Rates
    for months before the calendar are ignored.
    """
    rate_date = F.col("rate_date")
    first_slot = F.greatest(
        slots_between(_calendar_start(), start_of_day(rate_date)), F.lit(0)
    )
    rates = policy_rates.where(
        F.col("policy_rate").isNotNull()
        & (rate_date == month_start(rate_date))
        & rate_date.between(month_start(_calendar_start()), F.col("file_date"))
    ).withColumn("slot_no", F.explode(_slot_sequence_from(first_slot)))
    index_df = _filter_to_calendar(index_bars).fillna({"index_volume": 0})
    return (
        index_df.unionByName(rates, allowMissingColumns=True)
        .groupBy("file_date", "slot_no")
        .agg(
            F.avg("index_price").alias("index_price"),
            F.sum(F.col("index_volume").cast("double")).alias("index_volume"),
            F.max_by("policy_rate", "rate_date").alias("policy_rate"),
        )
    )
