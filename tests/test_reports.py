"""Tests for dashboard period filters, approximate statistics and log alerts."""

import json
import math
from datetime import date, datetime

import numpy as np
import pytest

from tests.compare import collect_by_key, collect_rows
from tickloom.plans.dashboard import technical
from tickloom.plans.logs.alerts import monitor_logs, raise_error_context_alerts
from tickloom.plans.news.reports import count_stories_per_source
from tickloom.plans.ticks.queries import tick_quartiles_approx
from tickloom.sources.tables import read_table

NOW = datetime(2025, 4, 1, 0, 0, 1)


@pytest.mark.parametrize(
    ("period", "first", "last"),
    [
        (technical.Period(2024), datetime(2024, 12, 20), datetime(2024, 12, 31, 20)),
        (
            technical.Period(2025, date(2025, 1, 10), date(2025, 1, 12)),
            datetime(2025, 1, 10),
            datetime(2025, 1, 12),
        ),
    ],
)
def test_moving_averages_include_rows_before_period_but_candles_do_not(
    spark, awkward_dir, period, first, last
):
    facts = read_table(spark, awkward_dir, "warehouse_facts").where("symbol = 'BUSY'")
    history = facts.toPandas().set_index("date_id").sort_index()["price"]
    chart = (
        technical.build_chart_rows(facts, period)
        .toPandas()
        .set_index("date_id")
        .sort_index()
    )
    assert list(chart.index) == list(history[first:last].index)
    np.testing.assert_allclose(chart["ma30"], history.rolling(30).mean()[first:last])
    np.testing.assert_allclose(
        chart["candle_high"], history[first:last].rolling(5).max()
    )


def test_approximate_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    ticks = read_table(spark, data_dir, "price_ticks").dropna(subset="price").toPandas()
    profiles = collect_by_key(tick_quartiles_approx(spark, data_dir), "symbol")
    assert profiles.keys() == set(ticks["symbol"])
    for symbol, group in ticks.groupby("symbol"):
        prices, profile, n = sorted(group["price"]), profiles[symbol], len(group)
        exact_stats = [
            profile[name]
            for name in ("n_values", "min_price", "max_price", "mean_price")
        ]
        assert exact_stats == pytest.approx([n, prices[0], prices[-1], np.mean(prices)])
        for name, quantile in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]:
            low = max(math.floor((quantile - 0.01) * n), 1)
            high = math.ceil((quantile + 0.01) * n)
            assert prices[low - 1] <= profile[name] <= prices[high - 1]


def test_approximate_story_count_is_within_tolerance_and_ignores_duplicates_and_order(
    spark,
):
    articles = spark.range(200_000).selectExpr(
        "'Wire' AS source", "string(id) AS title", "'2025' AS published_at"
    )
    baseline = count_stories_per_source(articles).first()
    duplicated = count_stories_per_source(
        articles.union(articles).repartition(3)
    ).first()
    assert (
        baseline.approx_stories
        == duplicated.approx_stories
        == pytest.approx(200_000, rel=0.05)
    )
    assert duplicated.n_articles == 400_000


def test_monitor_appends_one_timestamped_alert_per_file_with_errors(
    spark, awkward_dir, tmp_path
):
    report = collect_rows(
        monitor_logs(read_table(spark, awkward_dir, "job_logs"), str(tmp_path), NOW)
    )
    alerts = collect_by_key(spark.read.parquet(str(tmp_path)), "log_path")
    assert alerts.keys() == {row["log_path"] for row in report} - {"/logs/calm.log"}
    assert {row["raised_at"] for row in alerts.values()} == {NOW}


def test_alert_payload_is_json_containing_log_excerpt(spark, awkward_dir, tmp_path):
    alerts = collect_rows(
        raise_error_context_alerts(
            read_table(spark, awkward_dir, "job_logs"), str(tmp_path), NOW
        )
    )
    written_alerts = collect_by_key(spark.read.parquet(str(tmp_path)), "log_path")
    assert any("\x01" in alert["excerpt"] for alert in alerts)
    for alert in alerts:
        content = json.loads(written_alerts[alert["log_path"]]["payload"])["content"]
        assert content.endswith(alert["excerpt"])
