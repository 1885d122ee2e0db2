"""Ingestion of raw news API responses, stored as one JSON file per page.

Each file path encodes the fetch date and page ID, e.g. ``2025-04-07/page-17.json`` or
``day=2025-04-07/page_id=17/reply.json``.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.errors import InputError, NoDataError
from tickloom.functions.times import start_of_day
from tickloom.operators.json_text import with_json_object
from tickloom.plans.news.landing import DateRange, NewsZone
from tickloom.plans.news.pages import ARTICLE_FIELDS, is_page_ok
from tickloom.sources.files import FileSystemClient
from tickloom.sources.partitions import collect_partition_values
from tickloom.sources.tables import SCHEMAS, create_literal_df
from tickloom.sources.workspace import materialise

# Responses are only a few kB each. By default, Spark runs a task and writes a file per 32 of them.
FILES_PER_TASK = 2_000

# Field names match the provider's API; field order matches the ``news_pages`` table.
_RESPONSE_SCHEMA = (
    "status string, message string, totalResults int, articles array<struct<"
    "source struct<id string, name string>, title string, description string, url string, "
    "publishedAt string, content string>>"
)
_PATH_DATE_PATTERN = r".*(\d{4}-\d{2}-\d{2})"
_PATH_PAGE_PATTERN = r".*page(?:_id=|[-_])(-?\d+)"


def read_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one page per file, with the ``news_pages`` columns available in a response.

    A file that is not a single complete JSON object has null response fields, and its raw
    content is kept in ``corrupt_text``.
    """
    raw_files = spark.read.text(input_dir, wholetext=True, recursiveFileLookup=True)
    fs = FileSystemClient(spark)
    n_files = fs.count_inputs(raw_files)
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_files / FILES_PER_TASK)
    )
    files_with_path = raw_files.select(
        F.col("_metadata.file_path").alias("path"), "value"
    )
    pages = _materialise_pages(files_with_path.coalesce(n_partitions))
    # Spark lists zero-byte files but skips them when scanning.
    if pages.count() < n_files:
        pages = pages.union(
            _materialise_pages(_find_empty_files(fs.inputs(raw_files), pages))
        )
    if (
        invalid_row := pages.where("page_id IS NULL OR fetched_at IS NULL")
        .select("path")
        .first()
    ):
        raise InputError(
            f"the path {invalid_row.path} does not name a fetch day and a page"
        )
    return pages


def ingest_responses(spark: SparkSession, input_dir: str, zone: NewsZone) -> DataFrame:
    """Load articles from response files into the landing zone, overwriting their fetch dates.

    Returns one row per landed article, and one for each file that is corrupt, failed or empty.
    The raw content of corrupt files is stored in the zone's ``corrupt_replies`` report.
    """
    pages = read_responses(spark, input_dir).withColumn(
        "fetch_date", F.col("fetched_at").cast("date")
    )
    fetch_dates = collect_partition_values(pages, "fetch_date")
    if not fetch_dates:
        raise NoDataError(f"{input_dir} holds no reply")
    date_range = DateRange(min(fetch_dates), max(fetch_dates))
    zone.replace(pages, date_range, only=fetch_dates)

    outcome = (
        F.when(F.col("article_no").isNotNull(), "article")
        .when(F.col("corrupt_text").isNotNull(), "corrupt")
        .when(is_page_ok(), "empty")
        .otherwise("failed")
    )
    return pages.join(zone.read(date_range), ["page_id", "fetch_date"], "left").select(
        "page_id",
        F.coalesce("article_no", F.lit(0)).alias("article_no"),
        "fetch_date",
        outcome.alias("outcome"),
        "message",
        "total_results",
        *ARTICLE_FIELDS,
    )


def _materialise_pages(files: DataFrame) -> DataFrame:
    spark = files.sparkSession
    response = F.col("reply")
    path = F.regexp_replace("path", "%3D", "=")
    articles_type = (
        create_literal_df(spark, [], SCHEMAS["news_pages"]).schema["articles"].dataType
    )
    pages = with_json_object(files, "value", _RESPONSE_SCHEMA, "reply").select(
        "path",
        F.regexp_extract(path, _PATH_PAGE_PATTERN, 1)
        .try_cast("bigint")
        .alias("page_id"),
        start_of_day(
            F.regexp_extract(path, _PATH_DATE_PATTERN, 1).try_cast("date")
        ).alias("fetched_at"),
        "reply.status",
        "reply.message",
        F.coalesce("reply.totalResults", F.when(response.isNotNull(), 0)).alias(
            "total_results"
        ),
        response["articles"].cast(articles_type).alias("articles"),
        F.when(response.isNull(), F.col("value")).alias("corrupt_text"),
    )
    return materialise(pages, "reply-pages")


def _find_empty_files(uris: list[str], pages: DataFrame) -> DataFrame:
    """Find listed files with no page, normalising ``file:///a`` (listing) to ``file:/a`` (scan)."""
    uri = F.regexp_replace("path", "^([^:/]+):///", "$1:/").alias("uri")
    listed_files = pages.sparkSession.createDataFrame(pa.table({"path": uris}))
    skipped_files = listed_files.select(uri).join(pages.select(uri), "uri", "left_anti")
    path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    return skipped_files.select(path.alias("path"), F.lit("").alias("value"))
