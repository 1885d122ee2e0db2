"""Tests for physical plan properties that affect performance on large tables."""

import re
from datetime import date

import pytest

from tickloom.operators.pieces import CHUNK_ROWS_SETTING
from tickloom.plans.dashboard import queries as dashboard
from tickloom.plans.dashboard import technical
from tickloom.plans.logs import queries as logs
from tickloom.plans.market.warehouse import Warehouse
from tickloom.plans.news import queries as news
from tickloom.plans.news.pages import get_latest_headlines
from tickloom.plans.news.scoring import Scorer
from tickloom.plans.news.services import WordListScorer
from tickloom.plans.price_model import queries as price_model
from tickloom.plans.ticks import queries as ticks
from tickloom.plans.trend_model import queries as trend_model
from tickloom.sources.tables import read_table
from tickloom.streaming.messages import decode_ticks


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffled_rows(df):
    """Execute a DataFrame and count the shuffle records written. Requires AQE to be disabled."""

    def count(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            count(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    "query",
    [
        ticks.series_moving_averages,
        ticks.series_linear_interpolation,
        price_model.lag_feature_table,
        logs.log_error_context,
        dashboard.news_source_counts,
    ],
    ids=lambda query: query.__name__,
)
def test_long_series_are_shuffled_once_by_chunk(
    spark, sample_dir, setting, plan_of, query
):
    setting(CHUNK_ROWS_SETTING, 50)
    plan = plan_of(query(spark, sample_dir))
    (shuffle,) = re.findall(r"\bExchange .*", plan)
    assert "_piece" in shuffle
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_scan_prunes_columns_and_pushes_down_filters(spark, sample_dir, plan_of):
    plan = plan_of(ticks.series_moving_averages(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(tick_time)]" in plan
    assert "close_price" not in plan


def test_news_reports_do_not_read_article_content(spark, sample_dir, plan_of):
    for query in (
        news.news_distinct_stories_approx,
        news.news_price_daily,
        news.news_paging_audit,
    ):
        read_schemas = "".join(
            re.findall("ReadSchema.*", plan_of(query(spark, sample_dir)))
        )
        assert "content" not in read_schemas


def test_period_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    period = technical.Period(2025, date(2025, 2, 1), date(2025, 2, 9))
    facts = read_table(spark, sample_dir, "warehouse_facts")
    plan = plan_of(technical.compute_headline_metrics(facts, period))
    assert "GreaterThanOrEqual(date_id,2025-02-01" in plan
    assert "Join" not in plan


def test_year_filter_prunes_warehouse_partitions(spark, awkward_dir, tmp_path, plan_of):
    warehouse = Warehouse(spark, str(tmp_path))
    period = technical.Period(2025)
    warehouse.restore(read_table(spark, awkward_dir, "warehouse_facts"))
    pruned_df = technical.compute_headline_metrics(
        warehouse.facts_between(*period.days()), period
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*part#\d+L >= 202501", plan_of(pruned_df)
    )
    assert "GreaterThanOrEqual(date_id,2025-01-01" in plan_of(pruned_df)
    unpruned_df = technical.compute_headline_metrics(warehouse.facts.read(), period)
    assert sorted(pruned_df.collect()) == sorted(unpruned_df.collect())


def test_word_list_scorer_avoids_python_udfs_and_shuffles(spark, plan_of):
    articles = spark.range(9).selectExpr("string(id) AS scored_text")
    assert not re.search(
        "Python|Exchange", plan_of(WordListScorer().with_impact(articles))
    )


def test_duplicate_stories_are_dropped_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(get_latest_headlines(read_table(spark, sample_dir, "news_pages")))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_trend_sequences_shuffle_under_half_of_input_rows(
    spark, sample_dir, setting, plan_of
):
    setting("spark.sql.adaptive.enabled", "false")
    sequences = trend_model.trend_sequences(spark, sample_dir)
    assert (
        0
        < count_shuffled_rows(sequences)
        < read_table(spark, sample_dir, "daily_bars").count() / 2
    )
    assert plan_of(sequences).count("FileScan") == 1


def test_service_scorer_uses_skew_join_for_duplicate_texts(spark, setting, plan_of):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    articles = spark.range(0, 50_000, 1, 8).selectExpr(
        "id", "string(least(id, 99)) AS scored_text"
    )
    scored_df = Scorer(lambda text: "{}", calls_per_second=1e6).with_impact(articles)
    assert len(scored_df.collect()) == 50_000
    assert "skew=true" in plan_of(scored_df)


def test_each_message_is_parsed_once(spark, sample_dir, plan_of):
    plan = plan_of(decode_ticks(read_table(spark, sample_dir, "bus_messages")))
    assert plan.count("from_json") == plan.count("RLIKE") == 1
