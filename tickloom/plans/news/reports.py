"""Reports on fetched articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import contains_any
from tickloom.functions.times import parse_date_prefix
from tickloom.operators.columns import compute_once
from tickloom.plans.news.pages import STORY_KEY
from tickloom.plans.news.scoring import NO_CONTENT, model_request, prompt, text_to_score

# Topics tracked by the news search.
MARKET_KEYWORDS = (
    "gold price",
    "XAUUSD",
    "gold market",
    "Federal Reserve",
    "interest rates",
    "tariffs",
    "geopolitical tensions",
    "inflation",
    "US dollar",
    "safe-haven assets",
)
PREVIEW_LENGTH = 50
# A sketch keeps 2^14 hashes: exact up to that many stories, with a 0.8% standard error beyond.
SKETCH_SIZE_LOG2 = 14


def find_keyword_matches(
    articles: DataFrame, keywords: tuple[str, ...] = MARKET_KEYWORDS
) -> DataFrame:
    """Return the articles that mention any keyword, along with the matched keywords."""
    # Keywords contain no newlines, so a match cannot span two fields.
    text = F.concat_ws("\n", "title", "description", "content")
    matches = F.array_compact(
        F.array(*(F.when(contains_any(text, keyword), keyword) for keyword in keywords))
    )
    return (
        compute_once(articles, {"found": matches})
        .where(F.size("found") > 0)
        .select(
            "page_id",
            "article_no",
            "title",
            F.size("found").alias("n_keywords"),
            F.array_join("found", " OR ").alias("keywords"),
        )
    )


def build_scoring_requests(articles: DataFrame) -> DataFrame:
    """What would be sent to the language model for each article."""
    text = text_to_score(NO_CONTENT)
    return articles.select(
        "page_id",
        "article_no",
        F.substring(text, 1, PREVIEW_LENGTH).alias("preview"),
        prompt(text).alias("prompt"),
        model_request(text).alias("request"),
    )


def count_stories_per_source(headlines: DataFrame) -> DataFrame:
    """Return the article count and approximate distinct story count for each source.

    A theta sketch depends only on the set of stories, not on row order or duplicates.
    """
    sketch = F.theta_sketch_agg(F.xxhash64(*STORY_KEY), SKETCH_SIZE_LOG2)
    per_source = headlines.where(F.col("source").isNotNull()).groupBy("source")
    return per_source.agg(
        F.count("*").alias("n_articles"),
        F.theta_sketch_estimate(sketch).alias("approx_stories"),
    )


def with_story_counts(trading_days: DataFrame, headlines: DataFrame) -> DataFrame:
    """Add counts of the distinct stories published on ``trade_date`` and on the previous day."""
    stories = headlines.select(*STORY_KEY).distinct()
    daily_counts = stories.groupBy(
        parse_date_prefix(F.col("published_at")).alias("day")
    ).count()
    day_offset = F.col("days_later")
    count = F.col("count")
    story_counts = (
        daily_counts.withColumn("days_later", F.explode(F.lit([0, 1])))
        .groupBy(F.date_add("day", day_offset).alias("trade_date"))
        .agg(
            F.sum(F.when(day_offset == 0, count)).alias("n_stories"),
            F.sum(F.when(day_offset == 1, count)).alias("n_stories_day_before"),
        )
    )
    count_columns = story_counts.columns[1:]
    # Publication dates are unbounded, so let Spark decide whether to broadcast based on actual size.
    joined = trading_days.join(story_counts, "trade_date", "left")
    return joined.select(*trading_days.columns, *count_columns).fillna(0, count_columns)
