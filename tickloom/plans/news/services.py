"""Scoring services: a hosted language model, and a word list for working offline."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.columns import compute_once
from tickloom.plans.news.scoring import (
    NOT_SCORABLE,
    ImpactScorer,
    NonRetryableError,
    Scorer,
    model_request,
)

ENDPOINT_SETTING = "spark.tickloom.scorer.endpoint"
TOKEN_SETTING = "spark.tickloom.scorer.token"
TOKEN_HEADER_SETTING = "spark.tickloom.scorer.tokenHeader"
RATE_SETTING = "spark.tickloom.scorer.callsPerSecond"
CONCURRENCY_SETTING = "spark.tickloom.scorer.concurrentCalls"

HOSTED_CALLS_PER_SECOND = 0.2
HOSTED_LATENCY_SECONDS = 5
HOSTED_MAX_ATTEMPTS = 3
# Transient HTTP client errors: Request Timeout and Too Many Requests.
_RETRYABLE_STATUSES = (408, 429)

_WORD_LIST_ANSWER_TEMPLATE = "Impact %s (signaux de hausse : %d, de baisse : %d)."
_BULLISH_PATTERN = r"(?i)\b(?:rall(?:y|ies)|rebounds?|rises?|gains?|surges?|inflows?|inflation|tensions?)\b"
_BEARISH_PATTERN = (
    r"(?i)\b(?:slumps?|slides?|drops?|falls?|retreats?|outflows?|hikes?|sell-?offs?)\b"
)


@dataclass(frozen=True)
class HostedModel:
    """A language model behind an HTTP endpoint that takes and returns JSON."""

    endpoint: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30
    send: Callable = urlopen

    def __call__(self, payload: str) -> str:
        headers = {"Content-Type": "application/json", **self.headers}
        request = Request(self.endpoint, payload.encode(), headers, method="POST")
        try:
            with self.send(request, timeout=self.timeout_seconds) as response:
                return response.read().decode()
        except HTTPError as error:
            if error.code < 500 and error.code not in _RETRYABLE_STATUSES:
                raise NonRetryableError(str(error)) from error
            raise

    @property
    def name(self) -> str:
        """The endpoint's host and path, excluding any credentials in the URL."""
        url = urlsplit(self.endpoint)
        return f"{url.hostname}{url.path}"


class WordListScorer:
    """Offline scorer that compares counts of bullish and bearish words."""

    name = "word list"

    def with_impact(
        self, articles: DataFrame, cache_path: str | None = None
    ) -> DataFrame:
        """Add ``impact``, ``failed`` and ``scored_by``. Scoring is cheap, so nothing is cached."""
        text = F.col("scored_text")
        bullish, bearish = (
            F.regexp_count(text, F.lit(pattern))
            for pattern in (_BULLISH_PATTERN, _BEARISH_PATTERN)
        )
        with_counts = compute_once(articles, {"_up": bullish, "_down": bearish})
        n_bullish = F.col("_up")
        n_bearish = F.col("_down")
        sentiment = (
            F.when(n_bullish > n_bearish, "haussier")
            .when(n_bearish > n_bullish, "baissier")
            .otherwise("neutre")
        )
        impact = F.format_string(
            _WORD_LIST_ANSWER_TEMPLATE, sentiment, n_bullish, n_bearish
        )
        return with_counts.select(
            *articles.columns,
            F.when(text.isNull(), NOT_SCORABLE).otherwise(impact).alias("impact"),
            F.lit(False).alias("failed"),
            F.lit(self.name).alias("scored_by"),
        )


def word_list_tone(text: Column) -> Column:
    """Return the word list sentiment as an integer: 1 for bullish, -1 for bearish, 0 for neutral."""
    net_sentiment = F.regexp_count(text, F.lit(_BULLISH_PATTERN)) - F.regexp_count(
        text, F.lit(_BEARISH_PATTERN)
    )
    return F.signum(net_sentiment).cast("int")


def create_hosted_scorer(
    model: HostedModel,
    calls_per_second: float = HOSTED_CALLS_PER_SECOND,
    concurrent_calls: int | None = None,
) -> Scorer:
    """Scoring by a language model, by default with enough callers to use up its rate limit."""
    concurrency = concurrent_calls or math.ceil(
        calls_per_second * HOSTED_LATENCY_SECONDS
    )
    return Scorer(
        model,
        calls_per_second,
        model_request,
        HOSTED_MAX_ATTEMPTS,
        model.name,
        concurrency,
    )


def get_configured_scorer(spark: SparkSession) -> ImpactScorer:
    """Return the hosted model scorer from the session config, falling back to the word list."""
    config_keys = ENDPOINT_SETTING, TOKEN_SETTING, RATE_SETTING, CONCURRENCY_SETTING
    endpoint, token, rate, concurrency = (
        spark.conf.get(key, None) for key in config_keys
    )
    if not endpoint:
        return WordListScorer()
    headers = (
        {spark.conf.get(TOKEN_HEADER_SETTING, "Authorization"): token} if token else {}
    )
    model = HostedModel(endpoint, headers)
    return create_hosted_scorer(
        model, float(rate or HOSTED_CALLS_PER_SECOND), int(concurrency or 0)
    )
