"""Market impact scoring of article text by calling an external service from Spark tasks."""

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import json_object, null_if_empty
from tickloom.operators.keyed import last_per_key
from tickloom.sources.files import FileSystemClient
from tickloom.sources.keyed_table import KeyedTable, TableSpec
from tickloom.sources.partitions import build_partitioned_writer
from tickloom.sources.workspace import materialise, new_scratch_dir

# Placeholder values for the impact table and the language model's prompt template.
NO_CONTENT = "Aucun contenu disponible"
NOT_SCORABLE = "Contenu manquant, impossible d'analyser."
FAILURE_PREFIX = "Erreur : "
PROMPT = (
    "Voici une actualité sur le marché de l'or : %s. Quel est l'impact potentiel de cette "
    "actualité sur le marché de l'or ? Répondez en une phrase concise."
)
MAX_OUTPUT_TOKENS = 50
TEMPERATURE = 0.7
ANSWER_JSON_PATH = "$.candidates[0].content.parts[0].text"

WAVE_SECONDS = 600

RESPONSE_CACHE_LAYOUT = TableSpec(
    "scored_by string, digest binary, impact string, failed boolean, asked_at bigint",
    ("scored_by", "digest", "asked_at"),
)

ScoringService = Callable[[str], str]


class NonRetryableError(Exception):
    """Raised when a service rejects a request and an immediate retry would not succeed."""


class ImpactScorer(Protocol):
    """Interface for scoring the market impact of articles."""

    def with_impact(
        self, articles: DataFrame, cache_path: str | None = None
    ) -> DataFrame:
        """Add ``impact``, ``failed`` and ``scored_by`` to articles with a ``scored_text``."""


def text_to_score(default: str | None = None) -> Column:
    """Return the first non-empty value of content, description and title, or ``default``."""
    candidates = (
        null_if_empty(F.col(field)) for field in ("content", "description", "title")
    )
    return F.coalesce(*candidates, F.lit(default))


def prompt(text: Column) -> Column:
    """Format the prompt template with the full, untruncated text."""
    return F.format_string(PROMPT, text)


def model_request(text: Column) -> Column:
    """The JSON request that puts the question to a language model."""
    parts = F.array(F.struct(prompt(text).alias("text")))
    return json_object(
        contents=F.array(F.struct(parts.alias("parts"))),
        generationConfig=F.struct(
            F.lit(MAX_OUTPUT_TOKENS).alias("maxOutputTokens"),
            F.lit(TEMPERATURE).alias("temperature"),
        ),
    )


@dataclass(frozen=True)
class Scorer:
    """Scorer that calls a service with rate limiting, retries and response caching.

    :param service: takes a request and returns a JSON response, or raises.
    :param calls_per_second: rate limit across all tasks, including retries.
    :param request: builds the request from the text; if omitted, the raw text is sent.
    :param attempts: maximum number of attempts per request.
    :param name: identifies the model; only responses cached under this name are reused.
    :param concurrent_calls: number of tasks calling concurrently, capped at one per core. To
        saturate the rate limit, it must be at least the rate times the latency in seconds.
    :param back_off_seconds: delay before the first retry; doubles with each further retry.
    """

    service: ScoringService
    calls_per_second: float
    request: Callable[[Column], Column] | None = None
    attempts: int = 1
    name: str = "service"
    concurrent_calls: int = 8
    back_off_seconds: float = 1

    def __post_init__(self) -> None:
        if min(self.calls_per_second, self.attempts, self.concurrent_calls) <= 0:
            raise ValueError(
                "a scorer needs a positive call rate, an attempt and a caller"
            )

    def score(self, articles: DataFrame, cache_path: str | None = None) -> DataFrame:
        """Return ``n_articles``, ``impact`` and ``failed`` per distinct, non-null ``scored_text``."""
        text_counts = (
            articles.dropna(subset="scored_text").groupBy("scored_text").count()
        )
        scored = text_counts.select("*", _scored_text_digest()).join(
            self._answer_all(articles, cache_path), "digest"
        )
        return scored.select(
            "scored_text", F.col("count").alias("n_articles"), "impact", "failed"
        )

    def with_impact(
        self, articles: DataFrame, cache_path: str | None = None
    ) -> DataFrame:
        """Add ``impact``, ``failed`` and ``scored_by``, treating blank responses as failures.

        Adaptive query execution handles the join skew when many articles share the same text.
        """
        is_blank = F.col("impact") == ""
        scores = self._answer_all(articles, cache_path).select(
            "digest",
            F.when(is_blank, f"{FAILURE_PREFIX}no text")
            .otherwise(F.col("impact"))
            .alias("impact"),
            (F.col("failed") | is_blank).alias("failed"),
        )
        scores = materialise(scores, "verdicts")
        scored = articles.select("*", _scored_text_digest()).join(
            scores, "digest", "left"
        )
        scored = scored.drop("digest").fillna({"impact": NOT_SCORABLE, "failed": False})
        return scored.withColumn("scored_by", F.lit(self.name))

    def _answer_all(self, articles: DataFrame, cache_path: str | None) -> DataFrame:
        """Return a response per distinct text, requesting those with no usable cached response.

        Calls are slow, billed and non-deterministic. They run in batches of a few minutes, each
        committed on completion, so an interruption loses at most one batch.
        """
        spark = articles.sparkSession
        cache_table = KeyedTable(
            spark,
            cache_path or new_scratch_dir(spark, "answers"),
            RESPONSE_CACHE_LAYOUT,
        )
        texts = (
            articles.select("scored_text")
            .dropna()
            .distinct()
            .select("*", _scored_text_digest())
        )

        def read_cached_responses() -> DataFrame:
            scorer_responses = cache_table.read().where(F.col("scored_by") == self.name)
            matched = scorer_responses.join(
                articles.select(_scored_text_digest()).distinct(), "digest", "left_semi"
            )
            return last_per_key(matched, ["digest"], ["asked_at"])

        cache_hits = read_cached_responses().where(
            ~F.col("failed") & (F.col("impact") != "")
        )
        for batch in self._in_waves(texts.join(cache_hits, "digest", "left_anti")):
            cache_table.append(self._ask(batch))
        return read_cached_responses()

    def _in_waves(self, texts: DataFrame) -> Iterator[DataFrame]:
        spark = texts.sparkSession
        texts = materialise(texts, "texts")
        n_batches = math.ceil(
            texts.count() / min(self.calls_per_second * WAVE_SECONDS, 2**62)
        )
        if n_batches <= 1:
            yield from [texts] * n_batches
            return
        staging_dir = new_scratch_dir(spark, "waves")
        batch_id = F.pmod(F.hash("digest"), F.lit(n_batches))
        build_partitioned_writer(texts.withColumn("wave", batch_id), "wave").parquet(
            staging_dir
        )
        for batch_path in FileSystemClient(spark).matching(f"{staging_dir}/wave=*"):
            yield spark.read.schema(texts.schema).parquet(batch_path)

    def _ask(self, texts: DataFrame) -> DataFrame:
        concurrency = min(
            self.concurrent_calls, texts.sparkSession.sparkContext.defaultParallelism
        )
        interval = concurrency / self.calls_per_second
        scoring_udf = _make_rate_limited_udf(
            self.service, interval, self.attempts, self.back_off_seconds
        )
        request = (
            self.request(F.col("scored_text")) if self.request else F.col("scored_text")
        )
        responses = texts.repartition(concurrency).withColumn(
            "outcome", scoring_udf(request)
        )

        response_text = F.btrim(
            F.get_json_object("outcome.reply", ANSWER_JSON_PATH), F.lit(" \t\n")
        )
        error_message = F.concat(
            F.lit(FAILURE_PREFIX), F.coalesce("outcome.error", F.lit("no text"))
        )
        return responses.select(
            F.lit(self.name).alias("scored_by"),
            "digest",
            F.coalesce(response_text, error_message).alias("impact"),
            response_text.isNull().alias("failed"),
            F.lit(time.time_ns()).alias("asked_at"),
        )


def _scored_text_digest() -> Column:
    return F.unhex(F.sha2("scored_text", 256)).alias("digest")


def _make_rate_limited_udf(
    service: ScoringService, interval: float, attempts: int, back_off_seconds: float
) -> Callable[[Column], Column]:
    """Build a UDF that calls the service for each row, ``interval`` seconds apart in each task."""
    result_type = pa.struct([("reply", pa.string()), ("error", pa.string())])

    def call_with_retries(
        request: str, rate_limiter: Iterator[None]
    ) -> tuple[bytes | None, bytes | None]:
        for attempt in range(attempts):
            if attempt:
                time.sleep(back_off_seconds * 2 ** (attempt - 1))
            next(rate_limiter)
            try:
                return service(request).encode(), None
            except Exception as error:
                message = str(error) or type(error).__name__
                if isinstance(error, NonRetryableError):
                    break
        return None, message.encode(errors="replace")

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rate_limiter = _throttle(interval)
        for requests in batches:
            yield pa.array(
                [
                    call_with_retries(request, rate_limiter)
                    for request in requests.to_pylist()
                ],
                result_type,
            )

    return F.arrow_udf(
        process_batches, "reply string, error string"
    ).asNondeterministic()


def _throttle(interval: float) -> Iterator[None]:
    """Yield at most once per interval. The first yield also waits, to avoid a burst on task retry."""
    last_yield_time = time.monotonic()
    while True:
        delay = last_yield_time + interval - time.monotonic()
        if delay > 0:
            time.sleep(delay)
        last_yield_time = time.monotonic()
        yield
