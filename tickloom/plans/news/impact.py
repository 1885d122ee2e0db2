"""The impact table (one scored article per story) and the two jobs that populate it.

The same stories are fetched repeatedly, so scoring service responses are cached as they arrive in
``_answers`` under the table directory. A rerun or restart only retries failed or incomplete calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.errors import NoDataError
from tickloom.functions.times import month_key, parse_date_prefix
from tickloom.operators.keyed import last_per_key
from tickloom.plans.news.documents import parse_documents, records
from tickloom.plans.news.landing import DateRange, NewsZone
from tickloom.plans.news.pages import STORY_KEY, has_story_key
from tickloom.plans.news.scoring import NO_CONTENT, ImpactScorer, text_to_score
from tickloom.sources.keyed_table import KeyedTable, TableSpec
from tickloom.sources.outputs import overwrite_output
from tickloom.sources.workspace import materialise

IMPACT_LAYOUT = TableSpec(
    "published_at string, title string, description string, content string, source string, "
    "url string, fetch_date date, scored_text string, impact string, failed boolean, "
    "scored_by string",
    STORY_KEY,
    lambda: month_key(parse_date_prefix(F.col("published_at"))),
)


def get_or_create_impact_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the impact table at ``path``, creating it if it does not exist."""
    return KeyedTable(spark, path, IMPACT_LAYOUT)


def run_news_days(
    pages: DataFrame,
    days: DateRange,
    zone: NewsZone,
    table: KeyedTable,
    scorer: ImpactScorer,
) -> None:
    """Run the daily news job: land, score and upsert the articles fetched on ``days``.

    The range is processed in one pass, equivalent to running each day in chronological order. To
    recover from a failure, rerun the same days. Backfills do not overwrite newer story versions.
    """
    zone.land(pages, days)
    articles = zone.read(days)
    zone.report("rejected_articles", articles.where(~has_story_key()), days)
    stories = _get_latest_versions(
        articles, ["fetch_date", "page_id", "article_no"], NO_CONTENT
    )
    scored = scorer.with_impact(stories, _response_cache_path(table))
    table.upsert(scored, prefer=[F.desc("fetch_date")])


def score_documents(
    files: DataFrame, quarantine_path: str, table: KeyedTable, scorer: ImpactScorer
) -> None:
    """Score the records in landed documents and upsert the results (last write wins).

    Corrupt bodies and records with a missing key are written under ``quarantine_path``.
    """
    articles = records(
        parse_documents(files, f"{quarantine_path}/corrupt_bodies")
    ).select(
        "file_id",
        "record_no",
        F.col("landed_at").cast("date").alias("fetch_date"),
        "record.*",
    )
    overwrite_output(
        articles.where(~has_story_key()), f"{quarantine_path}/unkeyed_records"
    )
    stories = _get_latest_versions(
        articles, ["file_id", "record_no"], default_text=None
    )
    if stories.isEmpty():
        raise NoDataError("the documents hold no valid record")
    table.upsert(scorer.with_impact(stories, _response_cache_path(table)))


def _response_cache_path(table: KeyedTable) -> str:
    return f"{table.path}/_answers"


def _get_latest_versions(
    articles: DataFrame, order_cols: list[str], default_text: str | None
) -> DataFrame:
    """Keep the latest version of each story to avoid scoring calls for superseded versions."""
    stories = last_per_key(articles.where(has_story_key()), STORY_KEY, order_cols)
    return materialise(stories, "stories").withColumn(
        "scored_text", text_to_score(default_text)
    )
