"""Data quality reports on raw bars, before gaps are filled or rows are overwritten."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    date_key,
    month_start,
    parse_bar_time,
    quarter_label,
    slot_of,
)
from tickloom.operators.keyed import last_per_key
from tickloom.plans.market.alignment import (
    CALENDAR_SLOTS,
    is_on_calendar,
    with_slot_number,
)


def parse_bar_times(raw_bars: DataFrame) -> DataFrame:
    """Parse each bar's wall-clock time and derive its calendar periods; null if unparseable."""
    wall_time = F.col("wall_time")
    return raw_bars.withColumn("wall_time", parse_bar_time(F.col("raw_date"))).select(
        "file_date",
        F.col("ticker_symbol").alias("symbol"),
        "ingestion_timestamp",
        wall_time,
        slot_of(wall_time).alias("slot"),
        month_start(wall_time).alias("month_start"),
        F.add_months(month_start(wall_time), -1).alias("previous_month"),
        F.add_months(month_start(wall_time), 1).alias("next_month"),
        quarter_label(wall_time).alias("quarter_label"),
        date_key(wall_time).alias("date_key"),
    )


def audit_calendar_coverage(raw_bars: DataFrame) -> DataFrame:
    """Count unparseable, out-of-range and duplicate bars and price gaps per fetch and symbol."""
    slot_no = F.col("slot_no")
    calendar_slot = F.when(is_on_calendar(slot_no), slot_no)
    priced_slots = F.collect_set(
        F.when(F.col("close_price").isNotNull(), calendar_slot)
    )
    return (
        with_slot_number(raw_bars)
        .groupBy("file_date", F.col("ticker_symbol").alias("symbol"))
        .agg(
            F.count("*").alias("n_bars"),
            F.count_if(slot_no.isNull()).alias("n_unreadable"),
            F.count_if(~is_on_calendar(slot_no)).alias("n_outside"),
            # Both sets are bounded by the calendar's 186 slots.
            (F.count(calendar_slot) - F.size(F.collect_set(calendar_slot))).alias(
                "n_surplus"
            ),
            (CALENDAR_SLOTS - F.size(priced_slots)).cast("bigint").alias("n_gaps"),
            _longest_gap(F.sort_array(priced_slots))
            .cast("bigint")
            .alias("longest_gap"),
        )
    )


def _longest_gap(sorted_slots: Column) -> Column:
    left_bounds = F.array_prepend(sorted_slots, -1)
    right_bounds = F.array_append(sorted_slots, CALENDAR_SLOTS)
    return F.array_max(
        F.zip_with(left_bounds, right_bounds, lambda left, right: right - left - 1)
    )


def find_revisions(raw_bars: DataFrame) -> DataFrame:
    """Return bars whose close or volume changed since the previous fetch of the same slot."""
    has_time_of_day = F.length("raw_date") > len("yyyy-MM-dd")
    bars = raw_bars.where(has_time_of_day).select(
        "file_date",
        F.col("ticker_symbol").alias("symbol"),
        slot_of(parse_bar_time(F.col("raw_date"))).alias("slot"),
        "ingestion_timestamp",
        F.col("close_price").alias("new_close"),
        F.col("volume").alias("new_volume"),
    )
    key_columns = ["file_date", "symbol", "slot"]
    snapshots = last_per_key(
        bars.dropna(subset="slot"), key_columns, ["ingestion_timestamp"]
    )
    slot_window = Window.partitionBy("symbol", "slot").orderBy("file_date")
    with_previous = snapshots.select(
        *key_columns,
        F.lag("file_date").over(slot_window).alias("previous_file_date"),
        F.lag("new_close").over(slot_window).alias("old_close"),
        "new_close",
        F.lag("new_volume").over(slot_window).alias("old_volume"),
        "new_volume",
    )
    is_unchanged = F.equal_null("old_close", "new_close") & F.equal_null(
        "old_volume", "new_volume"
    )
    return with_previous.where(F.col("previous_file_date").isNotNull() & ~is_unchanged)
