"""Message encoders and decoders for both streaming and batch DataFrames."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import json_object, name_based_uuid
from tickloom.functions.times import (
    from_epoch_millis,
    parse_quote_time,
    quote_time_text,
)
from tickloom.operators.columns import compute_once
from tickloom.operators.json_text import extract_variant_string, with_json_object

# Maps the numeric fields of a price message to their column names.
PRICE_FIELDS = {
    "Price": "price",
    "Close": "close_price",
    "High": "high_price",
    "Low": "low_price",
    "Open": "open_price",
}
PRICE_DECIMALS = 4
NEWS_FIELDS = (
    "id",
    "title",
    "source",
    "published_at",
    "description",
    "url",
    "ingestion_time",
)

_LEGACY_PRICE_PAYLOAD_SCHEMA = "timestamp bigint, price double"
_NEWS_PAYLOAD_SCHEMA = ", ".join(f"{field} variant" for field in NEWS_FIELDS)


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Encode each timestamped tick as a price message, using the tick id as ``sequence``."""
    rounded_prices = {
        field: F.round(column, PRICE_DECIMALS) for field, column in PRICE_FIELDS.items()
    }
    return ticks.where(F.col("tick_time").isNotNull()).select(
        F.col("tick_id").alias("sequence"),
        F.col("symbol").alias("msg_key"),
        json_object(
            Datetime=quote_time_text(F.col("tick_time")), **rounded_prices
        ).alias("payload"),
    )


def decode_prices(
    messages: DataFrame, numbers: Sequence[str] = tuple(PRICE_FIELDS)
) -> DataFrame:
    """Parse the timestamp and ``numbers`` fields, adding a rejection ``reason`` (null if valid)."""
    schema = ", ".join(["Datetime string", *(f"{field} double" for field in numbers)])
    quote = F.col("quote")
    fields = {
        "is_json": quote.isNotNull(),
        "datetime_text": quote["Datetime"],
        "tick_time": parse_quote_time(quote["Datetime"]),
        **{PRICE_FIELDS[field]: quote[field] for field in numbers},
    }
    decoded = compute_once(
        with_json_object(messages, "payload", schema, "quote"), fields
    )
    reason = (
        F.when(~F.col("is_json"), "not_json")
        .when(F.col("datetime_text").isNull(), "no_time")
        .when(F.col("tick_time").isNull(), "bad_time")
        .when(F.col("msg_key").isNull(), "no_symbol")
    )
    return decoded.withColumns({"symbol": F.col("msg_key"), "reason": reason}).drop(
        "quote"
    )


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Decode valid price messages into ticks, dropping those with a null price."""
    decoded = decode_prices(messages, ["Price"])
    valid_ticks = decoded.where(F.col("reason").isNull() & F.col("price").isNotNull())
    return valid_ticks.select("msg_id", "symbol", "tick_time", "price", "arrived_at")


def decode_quotes(messages: DataFrame) -> DataFrame:
    """Decode messages with a timestamp and a price, falling back to the legacy payload format."""
    decoded = decode_prices(messages, ["Price"])
    is_current = F.col("tick_time").isNotNull() & F.col("price").isNotNull()
    # One field name differs only by case between the formats, so they need separate schemas.
    with_fallback = decoded.withColumn("other", F.when(~is_current, F.col("payload")))
    legacy_time = from_epoch_millis(F.col("older.timestamp"))
    quotes = with_json_object(
        with_fallback, "other", _LEGACY_PRICE_PAYLOAD_SCHEMA, "older"
    ).select(
        "msg_id",
        "symbol",
        F.when(is_current, "current").otherwise("older").alias("payload_form"),
        F.when(is_current, F.col("tick_time"))
        .otherwise(legacy_time)
        .alias("tick_time"),
        F.when(is_current, F.col("price"))
        .otherwise(F.col("older.price"))
        .alias("price"),
    )
    return quotes.dropna(subset=["tick_time", "price"])


def encode_articles(articles: DataFrame, now: datetime) -> DataFrame:
    """Encode each article as a news message with a unique id and ``now`` as its ingestion time."""
    ingestion_time = F.lit(now.isoformat())
    fields = {field: F.col(field) for field in NEWS_FIELDS} | {
        "id": name_based_uuid(ingestion_time, F.col("page_id"), F.col("article_no")),
        "ingestion_time": ingestion_time,
    }
    return articles.select(
        "page_id",
        "article_no",
        F.lit(None).cast("string").alias("msg_key"),
        json_object(**fields).alias("payload"),
    )


def decode_news(messages: DataFrame) -> DataFrame:
    """Parse the news fields (null if missing or not a string) and add an ``is_json`` flag."""
    item = F.col("item")
    fields = {field: extract_variant_string(item[field]) for field in NEWS_FIELDS} | {
        "is_json": item.isNotNull()
    }
    parsed = with_json_object(messages, "payload", _NEWS_PAYLOAD_SCHEMA, "item")
    return compute_once(parsed, fields).drop("item")
