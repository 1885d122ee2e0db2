"""News dashboard tables: the list of stored articles and article counts per source."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    display_time_text,
    parse_published_time,
    time_literal,
)
from tickloom.operators.series import Series
from tickloom.sources.workspace import materialise

# HTML template for an article's link on the dashboard.
LINK_TEMPLATE = '<a href="%s" target="_blank">Consulter</a>'


def news_list(articles: DataFrame, *extra_columns: str) -> DataFrame:
    """Return articles numbered newest first, undated ones last, including ``extra_columns``."""
    published_time = F.col("published_time")
    url = F.col("url")
    parsed = articles.select(
        "published_at",
        "title",
        "source",
        parse_published_time(F.col("published_at")).alias("published_time"),
        url,
        *extra_columns,
    )
    with_sort_keys = materialise(parsed, "news-list").withColumns(
        {
            "is_undated": published_time.isNull(),
            "age": time_literal(date.max) - published_time,
        }
    )
    newest_first = Series.of(
        with_sort_keys, [], ["is_undated", "age", "title", "published_at"]
    )
    return newest_first.numbered("list_no").rows.select(
        "list_no",
        "published_at",
        "title",
        "source",
        published_time,
        display_time_text(published_time).alias("date_text"),
        F.when(url.isNull(), "")
        .otherwise(F.format_string(LINK_TEMPLATE, url))
        .alias("link"),
        *extra_columns,
    )


def count_articles_by_source(articles: DataFrame) -> DataFrame:
    """Count articles per non-null source, with each source's share and rank."""
    with_source = articles.where(F.col("source").isNotNull())
    counts = materialise(
        with_source.groupBy("source").agg(F.count("*").alias("n_articles")), "sources"
    )
    n_articles = F.col("n_articles")
    ranked = (
        Series.of(
            counts.withColumn("largest_first", -n_articles),
            [],
            ["largest_first", "source"],
        )
        .numbered("source_rank")
        .overall("n_all", F.sum, n_articles)
    )
    share = n_articles / F.col("n_all")
    return ranked.rows.select("source", n_articles, share.alias("share"), "source_rank")
