"""Streaming jobs that consume the news topic."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.text import null_if_empty
from tickloom.functions.times import (
    date_key,
    parse_date_prefix,
    parse_published_time,
    slot_of,
)
from tickloom.operators.keyed import last_per_key
from tickloom.plans.news.pages import STORY_KEY, has_story_key
from tickloom.plans.news.services import word_list_tone
from tickloom.sources.keyed_table import KeyedTable, TableSpec
from tickloom.streaming.messages import NEWS_FIELDS, decode_news
from tickloom.streaming.runner import StreamRunner

RAW_NEWS_SPEC = TableSpec(
    "id string, msg_id bigint, title string, source string, published_at string, "
    "description string, url string, ingestion_time string",
    ("id",),
    newest="msg_id",
)
STORIES_SPEC = TableSpec(
    "published_at string, title string, first_message struct<msg_id bigint, source string, "
    "url string>, n_messages bigint, last_arrived_at timestamp_ntz, batch_id bigint",
    STORY_KEY,
    lambda: date_key(parse_date_prefix(F.col("published_at"))),
)
IMPACT_WINDOWS_SPEC = TableSpec(
    "window_start timestamp_ntz, n_messages bigint, n_stories bigint, impact int, "
    "confidence double, explanation string",
    ("window_start",),
    lambda: F.year("window_start"),
)

SentimentScorer = Callable[[Column], Column]


def stream_raw_news(
    messages: DataFrame, path: str, rejects_path: str, runner: StreamRunner
) -> list[StreamingQuery]:
    """Keep the latest message per id and quarantine those without an id. Writes are append-only."""
    news = decode_news(messages)
    has_id = null_if_empty(F.col("id")).isNotNull()
    reason = F.when(F.col("is_json"), "no_id").otherwise("not_json")
    rejected = news.where(~has_id).select("msg_id", "payload", reason.alias("reason"))
    accepted = news.where(has_id).select("msg_id", *NEWS_FIELDS)

    def write_batch(batch: DataFrame, _: int) -> None:
        latest = last_per_key(batch, ["id"], ["msg_id"])
        KeyedTable(batch.sparkSession, path, RAW_NEWS_SPEC).append(latest)

    return [
        runner.each_batch("raw-news", accepted, write_batch),
        runner.append("rejected-news", rejected, rejects_path),
    ]


def stream_stories(
    messages: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Deduplicate messages into one row per story key, regardless of message id."""

    def write_batch(mentions: DataFrame, batch_id: int) -> None:
        _upsert_story_mentions(
            KeyedTable(mentions.sparkSession, path, STORIES_SPEC), mentions, batch_id
        )

    return runner.each_batch("stories", _extract_story_mentions(messages), write_batch)


def read_stories(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored stories, each with the source and URL of its first message."""
    stories = KeyedTable(spark, path, STORIES_SPEC).read()
    return stories.select(
        *STORY_KEY,
        F.col("first_message.msg_id").alias("first_msg_id"),
        "first_message.source",
        "first_message.url",
        "n_messages",
        "last_arrived_at",
    )


def stream_impact_windows(
    messages: DataFrame,
    path: str,
    runner: StreamRunner,
    tone: SentimentScorer = word_list_tone,
) -> StreamingQuery:
    """Maintain an impact score per four-hour publication window, recomputed as news arrives.

    ``tone`` scores a title's sentiment: positive for bullish, negative for bearish. Deduplication
    state is stored alongside the checkpoint, so a story counts once even if it is resent.
    """
    window_start = slot_of(parse_published_time(F.col("published_at")))

    def write_batch(mentions: DataFrame, batch_id: int) -> None:
        spark = mentions.sparkSession
        stories_table = KeyedTable(
            spark, f"{runner.checkpoint}/impact-windows-stories", STORIES_SPEC
        )
        _upsert_story_mentions(stories_table, mentions, batch_id)
        affected_stories = stories_table.read_around(mentions).withColumn(
            "window_start", window_start
        )
        KeyedTable(spark, path, IMPACT_WINDOWS_SPEC).upsert(
            _compute_window_impact(affected_stories, tone)
        )

    timestamped_mentions = _extract_story_mentions(messages).where(
        window_start.isNotNull()
    )
    return runner.each_batch("impact-windows", timestamped_mentions, write_batch)


def _extract_story_mentions(messages: DataFrame) -> DataFrame:
    """Convert each message with a story key into a story row with a message count of one."""
    keyed_news = decode_news(messages).where(has_story_key())
    return keyed_news.select(
        *STORY_KEY,
        F.struct("msg_id", "source", "url").alias("first_message"),
        F.lit(1).alias("n_messages"),
        F.col("arrived_at").alias("last_arrived_at"),
    )


def _upsert_story_mentions(
    stories_table: KeyedTable, mentions: DataFrame, batch_id: int
) -> None:
    aggregations = {
        "first_message": F.min,
        "n_messages": F.sum,
        "last_arrived_at": F.max,
    }
    stories_table.accumulate(mentions, aggregations, batch_id)


def _compute_window_impact(stories: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Compute each window's majority sentiment; confidence is the margin over the story count."""
    scored = stories.withColumn("tone", scorer(F.col("title")))
    sentiment_counts = scored.groupBy("window_start").agg(
        F.sum("n_messages").alias("n_messages"),
        F.count("*").alias("n_stories"),
        F.count_if(F.col("tone") > 0).alias("rising"),
        F.count_if(F.col("tone") < 0).alias("falling"),
    )
    net_sentiment = F.col("rising") - F.col("falling")
    explanation = "%d of %d stories point up, %d down"
    return sentiment_counts.select(
        "window_start",
        "n_messages",
        "n_stories",
        F.signum(net_sentiment).cast("int").alias("impact"),
        (F.abs(net_sentiment) / F.col("n_stories")).alias("confidence"),
        F.format_string(explanation, "rising", "n_stories", "falling").alias(
            "explanation"
        ),
    )
