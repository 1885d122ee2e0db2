"""Build each dashboard table for its default period from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.dashboard import news, technical
from tickloom.plans.news.pages import get_latest_headlines
from tickloom.plans.news.queries import news_daily_run
from tickloom.sources.tables import read_table


def technical_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart rows: price, moving averages, candles, percent change and policy rate."""
    return technical.build_chart_rows(_read_facts(spark, data_dir))


def technical_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline metrics for each symbol."""
    return technical.compute_headline_metrics(_read_facts(spark, data_dir))


def technical_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between price, index price and policy rate."""
    return technical.compute_period_correlations(_read_facts(spark, data_dir))


def technical_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each charted series."""
    return technical.compute_period_statistics(_read_facts(spark, data_dir))


def technical_period_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available years and date bounds."""
    return technical.get_period_options(_read_facts(spark, data_dir))


def star_quarter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table by symbol and quarter."""
    return technical.summarise_by_quarter(_read_facts(spark, data_dir))


def news_view_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored articles, newest first."""
    pages = read_table(spark, data_dir, "news_pages")
    return news.news_list(get_latest_headlines(pages, "source", "url"))


def news_impact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily news job and list its articles, newest first, with their impact."""
    return news.news_list(news_daily_run(spark, data_dir), "impact")


def news_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored articles per source."""
    pages = read_table(spark, data_dir, "news_pages")
    return news.count_articles_by_source(get_latest_headlines(pages, "source"))


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_facts")
