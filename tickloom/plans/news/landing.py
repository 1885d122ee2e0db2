"""News landing zone: articles stored as JSON Lines, partitioned by fetch year, month and day."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.errors import NoDataError
from tickloom.operators.concurrent import run_concurrently
from tickloom.plans.news.pages import (
    ARTICLE_FIELDS,
    ARTICLE_SCHEMA,
    articles,
    is_page_ok,
)
from tickloom.sources.day_folders import (
    DAY_PARTITION_COLUMNS,
    DAY_PARTITION_SCHEMA,
    get_day_partition_path,
    derive_day_partition_columns,
    date_range,
    folder_date,
    get_partition_paths_for_range,
)
from tickloom.sources.files import FileSystemClient
from tickloom.sources.partitions import (
    build_partitioned_writer,
    truncate_partitions,
    read_partitions,
    with_dynamic_overwrite,
    collect_partition_values,
)


class DateRange(NamedTuple):
    """An inclusive range of fetch dates."""

    first: date
    last: date

    @classmethod
    def spanning(cls, pages: DataFrame) -> Self:
        """Return the range from the earliest to the latest fetch date in ``pages``."""
        fetch_date = F.col("fetched_at").cast("date")
        first, last = pages.agg(F.min(fetch_date), F.max(fetch_date)).first()
        if first is None:
            raise NoDataError("no page was fetched")
        return cls(first, last)

    def include(self, time_col: Column) -> Column:
        """Return a predicate that checks whether a date or timestamp is within the range."""
        return time_col.cast("date").between(self.first, self.last)


class NewsZone:
    """Writes and reads raw articles and stores each run's data quality reports alongside them."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def land(self, pages: DataFrame, days: DateRange) -> None:
        """Like :meth:`replace`, but raise ``NoDataError`` if the range has no articles."""
        if articles(pages.where(days.include(F.col("fetched_at")))).isEmpty():
            self._report_pages(pages.where(days.include(F.col("fetched_at"))), days)
            raise NoDataError(
                f"no article was fetched from {days.first} to {days.last}"
            )
        self.replace(pages, days)

    def replace(
        self, pages: DataFrame, days: DateRange, only: Collection[date] | None = None
    ) -> None:
        """Overwrite the article partitions for ``days`` and report failed or corrupt pages.

        Partitions with no incoming articles are truncated; ``only`` limits truncation to those dates.
        """
        pages = pages.where(days.include(F.col("fetched_at")))
        run_concurrently(
            self._spark,
            lambda: self._report_pages(pages, days),
            lambda: self._write(
                articles(pages), date_range(*days) if only is None else only
            ),
        )

    def read(self, days: DateRange) -> DataFrame:
        """Read the articles for a date range without listing other partitions."""
        schema = (
            f"page_id bigint, article_no int, {ARTICLE_SCHEMA}, {DAY_PARTITION_SCHEMA}"
        )
        root = f"{self._root}/articles"
        partitions = get_partition_paths_for_range(*days)
        return read_partitions(self._spark, root, schema, partitions, "json").select(
            "page_id", "article_no", folder_date().alias("fetch_date"), *ARTICLE_FIELDS
        )

    def report(self, name: str, df: DataFrame, days: DateRange) -> None:
        """Write rows for review, overwriting any report with the same name and date range."""
        df.write.mode("overwrite").parquet(self.report_path(name, days))

    def report_path(self, name: str, days: DateRange) -> str:
        """Return the path of the named report for a date range."""
        return f"{self._root}/{name}/days={days.first}_{days.last}"

    def _report_pages(self, pages: DataFrame, days: DateRange) -> None:
        self.report(
            "failed_pages",
            pages.where(~is_page_ok()).drop("total_results", "articles"),
            days,
        )
        if "corrupt_text" in pages.columns:
            corrupt_df = pages.select("path", "page_id", "corrupt_text").dropna(
                subset="corrupt_text"
            )
            self.report("corrupt_replies", corrupt_df, days)

    def _write(self, df: DataFrame, days: Collection[date]) -> None:
        root = f"{self._root}/articles"
        fs = FileSystemClient(self._spark)
        existing_days = {
            day for day in days if fs.exists(f"{root}/{get_day_partition_path(day)}")
        }
        records = (
            df.fillna("", ["description", "content"])
            .withColumns(derive_day_partition_columns(F.col("fetch_date")))
            .drop("fetch_date")
        )
        with_dynamic_overwrite(
            build_partitioned_writer(records, *DAY_PARTITION_COLUMNS)
        ).json(root)
        stale_days = existing_days and existing_days - collect_partition_values(
            df, "fetch_date"
        )
        truncate_partitions(
            df, (f"{root}/{get_day_partition_path(day)}" for day in stale_days), "json"
        )
