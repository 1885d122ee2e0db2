"""Transformations for news search response pages and their articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import null_if_empty
from tickloom.operators.keyed import last_per_key

ARTICLE_FIELDS = ("title", "description", "content", "published_at", "source", "url")
ARTICLE_SCHEMA = ", ".join(f"{field} string" for field in ARTICLE_FIELDS)
STORY_KEY = ("published_at", "title")

PAGE_SIZE = 10
MAX_PAGES = 10


def is_page_ok() -> Column:
    """Return a predicate for pages that were fetched successfully."""
    return F.col("status") == "ok"


def has_story_key() -> Column:
    """Return a predicate for articles with a non-null title and a non-empty publication time."""
    return F.col("title").isNotNull() & null_if_empty(F.col("published_at")).isNotNull()


def articles(pages: DataFrame) -> DataFrame:
    """Explode successful pages into one row per article, keeping duplicates and raw text."""
    exploded = pages.where(is_page_ok()).select(
        "*", F.posexplode("articles").alias("index", "article")
    )
    return exploded.where(F.col("article").isNotNull()).select(
        "page_id",
        (F.col("index") + 1).alias("article_no"),
        F.col("fetched_at").cast("date").alias("fetch_date"),
        *(_extract_field("article", name) for name in ARTICLE_FIELDS),
    )


def extract_headlines(pages: DataFrame, *fields: str) -> DataFrame:
    """Extract the story key and ``fields`` from articles with a title and a publication time.

    Spark cannot prune an exploded struct, so :func:`articles` always reads the large text fields.
    """
    pruned_articles = F.arrays_zip(
        *(_extract_field("articles", name) for name in (*STORY_KEY, *fields))
    )
    exploded = pages.where(is_page_ok()).select(
        "page_id", F.posexplode(pruned_articles).alias("index", "article")
    )
    headlines = exploded.select(
        "page_id", (F.col("index") + 1).alias("article_no"), "article.*"
    )
    return headlines.dropna(subset=list(STORY_KEY))


def get_latest_headlines(pages: DataFrame, *fields: str) -> DataFrame:
    """Return the latest ``fields`` per story key, as if all pages were upserted in order."""
    headlines = extract_headlines(pages, *fields).where(has_story_key())
    return last_per_key(headlines, STORY_KEY, ["page_id", "article_no"])


def audit_pagination(pages: DataFrame) -> DataFrame:
    """Check whether each search fetched all the pages expected from its reported result count."""
    is_ok = is_page_ok()
    page_no = F.col("page_no")
    expected_pages = F.col("expected_pages")
    page_stats = pages.groupBy("fetch_id", page_no).agg(
        F.count_if(is_ok).alias("n_ok"),
        F.count_if(~is_ok).alias("n_failed"),
        F.min(F.when(is_ok, F.coalesce("total_results", F.lit(0)))).alias("announced"),
        F.sum(F.when(is_ok, F.array_size("articles.published_at"))).alias("n_articles"),
    )
    reported_total = F.min("announced")
    page_count = F.least(
        F.greatest(F.ceil(reported_total / PAGE_SIZE), F.lit(0)), F.lit(MAX_PAGES)
    )
    fetched_page_no = F.when(
        (F.col("n_ok") > 0) & page_no.between(1, MAX_PAGES), page_no
    )
    search_stats = page_stats.groupBy("fetch_id").agg(
        F.when(reported_total.isNotNull(), page_count)
        .cast("int")
        .alias("expected_pages"),
        F.sum("n_failed").alias("n_failed"),
        F.collect_set(fetched_page_no).alias("fetched"),
        F.sum(F.greatest(F.col("n_ok") - 1, F.lit(0))).alias("n_repeated"),
        F.coalesce(F.sum("n_articles"), F.lit(0)).alias("n_articles"),
    )
    n_missing = expected_pages - F.size(
        F.filter("fetched", lambda page: page <= expected_pages)
    )
    return search_stats.select(
        "fetch_id",
        expected_pages,
        "n_failed",
        n_missing.cast("bigint").alias("n_missing"),
        "n_repeated",
        "n_articles",
        ((F.col("n_failed") == 0) & n_missing.eqNullSafe(0)).alias("complete"),
    )


def _extract_field(column: str, name: str) -> Column:
    path = "source.name" if name == "source" else name
    return F.col(f"{column}.{path}").alias(name)
