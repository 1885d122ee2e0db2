"""News job entry points. Jobs read a directory of input tables and write to new work directories."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.news import documents, impact, reports
from tickloom.plans.news.landing import DateRange, NewsZone
from tickloom.plans.news.pages import (
    ARTICLE_FIELDS,
    articles,
    extract_headlines,
    audit_pagination,
)
from tickloom.plans.news.scoring import text_to_score
from tickloom.plans.news.services import get_configured_scorer
from tickloom.plans.ticks.resampling import compute_daily_closes
from tickloom.sources.tables import read_table, get_table_path
from tickloom.sources.workspace import new_work_dir


def news_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all fetched articles to the landing zone as JSON by date and return the records."""
    pages = _read_pages(spark, data_dir)
    zone = NewsZone(spark, new_work_dir(spark, "news-zone"))
    date_range = DateRange.spanning(pages)
    zone.land(pages, date_range)
    return zone.read(date_range)


def news_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily news job for every fetch date and return the impact table."""
    pages = _read_pages(spark, data_dir)
    zone = NewsZone(spark, new_work_dir(spark, "news-zone"))
    table = impact.get_or_create_impact_table(spark, new_work_dir(spark, "impact"))
    impact.run_news_days(
        pages, DateRange.spanning(pages), zone, table, get_configured_scorer(spark)
    )
    return table.read().drop("failed", "scored_by")


def news_impact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all landed documents and return the impact table."""
    files = read_table(spark, data_dir, "news_files")
    table = impact.get_or_create_impact_table(spark, new_work_dir(spark, "impact"))
    impact.score_documents(
        files, new_work_dir(spark, "rejects"), table, get_configured_scorer(spark)
    )
    return table.read().drop("fetch_date", "failed", "scored_by")


def news_hosted_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each article's impact in one sentence using the model in the session config.

    Falls back to the word list if no model is configured; ``scored_by`` records the scorer used.
    """
    scoring_input = articles(_read_pages(spark, data_dir)).withColumn(
        "scored_text", text_to_score()
    )
    scored = get_configured_scorer(spark).with_impact(
        scoring_input, new_work_dir(spark, "answers")
    )
    return scored.select(
        "page_id", "article_no", "title", "impact", "failed", "scored_by"
    )


def news_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, blank and missing-key records in each landed document."""
    files = read_table(spark, data_dir, "news_files")
    return documents.validate_documents(files, new_work_dir(spark, "quarantine"))


def news_json_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert landed documents to Parquet and return the standard fields, null if absent."""
    source_path = get_table_path(data_dir, "news_files")
    records = documents.convert_to_parquet(
        spark, source_path, new_work_dir(spark, "news-store")
    )
    standard_columns = (
        documents.get_field_as_text(records, field)
        for field in (*ARTICLE_FIELDS, "language")
    )
    return records.select("file_id", "record_no", *standard_columns)


def news_paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each search fetched all its expected pages."""
    return audit_pagination(_read_pages(spark, data_dir))


def news_keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that mention a market keyword."""
    return reports.find_keyword_matches(articles(_read_pages(spark, data_dir)))


def news_prompt_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt and request for every article without sending them."""
    return reports.build_scoring_requests(articles(_read_pages(spark, data_dir)))


def news_distinct_stories_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stories per source."""
    return reports.count_stories_per_source(
        extract_headlines(_read_pages(spark, data_dir), "source")
    )


def news_price_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each symbol's daily price change with the daily story counts."""
    closes = compute_daily_closes(read_table(spark, data_dir, "price_ticks"))
    return reports.with_story_counts(
        closes, extract_headlines(_read_pages(spark, data_dir))
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_pages")
