"""Resample the tick history to regular intervals.

Ticks are aggregated to slots or days first. This bounds each symbol's row count by its time range,
so windows partitioned only by symbol are safe here.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import change_pct
from tickloom.functions.rolling import SHORT_AVERAGE_ROWS, rolling
from tickloom.functions.times import add_slots, slot_of, slots_between
from tickloom.plans.ticks.indicators import TICK_ORDER, is_quote


def resample_to_four_hours(ticks: DataFrame, policy_rates: DataFrame) -> DataFrame:
    """Average prices by symbol and slot, interpolate gaps, and add policy rate and moving average."""
    slots = (
        ticks.where(is_quote())
        .groupBy("symbol", slot_of(F.col("tick_time")).alias("date_id"))
        .agg(F.count("*").alias("n_ticks"), F.avg("price").alias("price"))
    )
    window = Window.partitionBy("symbol").orderBy("date_id")
    date_id, price, step, span = (
        F.col(name) for name in ("date_id", "price", "step", "span")
    )
    segments = slots.withColumns(
        {
            "span": F.coalesce(
                slots_between(date_id, F.lead(date_id).over(window)), F.lit(1)
            ),
            "rise": F.coalesce(F.lead(price).over(window) - price, F.lit(0.0)),
        }
    )
    filled_slots = segments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), span - 1))
    ).select(
        "symbol",
        add_slots(date_id, step).alias("date_id"),
        F.when(step == 0, F.col("n_ticks")).otherwise(0).alias("n_ticks"),
        (price + F.col("rise") * step / span).alias("price"),
    )
    slots_with_ma = filled_slots.withColumn(
        "ma7", rolling(F.avg, "price", window, SHORT_AVERAGE_ROWS)
    )
    return _with_policy_rate(slots_with_ma, policy_rates).select(
        *filled_slots.columns, "policy_rate", "ma7"
    )


def compute_daily_closes(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's daily close and its percent change from the previous trading day."""
    closes = (
        ticks.where(is_quote())
        .groupBy("symbol", F.col("tick_time").cast("date").alias("trade_date"))
        .agg(F.max_by("price", F.struct(*TICK_ORDER)).alias("last_price"))
    )
    previous_close = F.lag("last_price").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return closes.withColumn(
        "change_pct", change_pct(F.col("last_price"), previous_close)
    )


def _with_policy_rate(slots: DataFrame, policy_rates: DataFrame) -> DataFrame:
    """Join the policy rate in effect on each slot's date, using the latest snapshot.

    Rates are exploded to one row per calendar day, which turns the as-of join into a small equi-join.
    """
    effective_date = F.when(F.col("policy_rate").isNotNull(), F.col("rate_date"))
    (latest_dates,) = policy_rates.agg(
        F.max(F.struct("file_date", effective_date))
    ).first()
    snapshot_date, last_rate_date = (
        F.lit(day).cast("date") for day in latest_dates or (None, None)
    )

    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("file_date").orderBy("rate_date")
    )
    daily_rates = (
        policy_rates.where(
            (F.col("file_date") == snapshot_date) & effective_date.isNotNull()
        )
        .withColumn("last_day", F.coalesce(F.date_sub(next_rate_date, 1), "rate_date"))
        .select(
            F.explode(F.sequence("rate_date", "last_day")).alias("day"), "policy_rate"
        )
    )
    lookup_date = F.least(F.col("date_id").cast("date"), last_rate_date)
    return slots.withColumn("day", lookup_date).join(
        F.broadcast(daily_rates), "day", "left"
    )
