"""Compare each SQL-expressible query with its reference SQL on clean and edge-case data."""

import pytest

from tests.compare import assert_same_rows, collect_rows, run_sql
from tickloom.plans.dashboard import queries as dashboard
from tickloom.plans.dashboard import sql as dashboard_sql
from tickloom.plans.history import queries as history
from tickloom.plans.history import sql as history_sql
from tickloom.plans.lake import queries as lake
from tickloom.plans.lake import sql as lake_sql
from tickloom.plans.logs import queries as logs
from tickloom.plans.logs import sql as logs_sql
from tickloom.plans.market import queries as market
from tickloom.plans.market import sql as market_sql
from tickloom.plans.news import queries as news
from tickloom.plans.news import sql as news_sql
from tickloom.plans.price_model import queries as price_model
from tickloom.plans.price_model import sql as price_model_sql
from tickloom.plans.ticks import queries as ticks
from tickloom.plans.ticks import sql as ticks_sql
from tickloom.plans.tracking import queries as tracking
from tickloom.plans.tracking import sql as tracking_sql
from tickloom.plans.trend_model import queries as trend_model
from tickloom.plans.trend_model import sql as trend_model_sql
from tickloom.streaming import queries as streaming
from tickloom.streaming import sql as streaming_sql

# Each case is (query, reference SQL, *free-text columns). Free-text columns only need to be non-empty.
CASES = [
    (market.raw_zone_landing, market_sql.LANDED_ROWS),
    (market.market_transform, market_sql.ALIGNED_ROWS),
    (market.star_warehouse_merge, market_sql.MERGED_FACTS),
    (market.star_dim_date_merge, market_sql.MERGED_DATES),
    (market.star_dim_market_merge, market_sql.MERGED_MARKETS),
    (market.star_full_reload, market_sql.RELOADED_FACTS),
    (market.star_integrity_report, market_sql.KEY_VIOLATIONS),
    (market.market_daily_run, market_sql.FIRST_LOAD_REPORT),
    (market.bar_time_parse, market_sql.BAR_TIMES),
    (market.calendar_gap_report, market_sql.CALENDAR_COVERAGE),
    (market.bar_snapshot_revisions, market_sql.REVISIONS),
    (history.daily_history_load, history_sql.DAILY_HISTORY),
    (history.minute_history_load, history_sql.MINUTE_HISTORY_BY_HOUR),
    (history.four_hour_buckets, history_sql.FOUR_HOUR_TOTALS),
    (ticks.series_forward_fill, ticks_sql.FORWARD_FILLED),
    (ticks.series_linear_interpolation, ticks_sql.INTERPOLATED),
    (ticks.series_baseline_variation, ticks_sql.BASELINE_VARIATION),
    (ticks.series_moving_averages, ticks_sql.MOVING_AVERAGES),
    (ticks.series_rolling_volatility, ticks_sql.VOLATILITY),
    (ticks.series_candles, ticks_sql.CANDLES),
    (ticks.series_chronological_split, ticks_sql.CHRONOLOGICAL_SPLIT),
    (ticks.duplicate_time_report, ticks_sql.DUPLICATE_TIMES),
    (ticks.tick_range_check, ticks_sql.RANGE_VIOLATIONS),
    (ticks.tick_calendar_alignment, ticks_sql.FOUR_HOUR_CALENDAR),
    (lake.lake_freshness_check, lake_sql.FRESHNESS),
    (lake.lake_month_compaction, lake_sql.LATEST_MONTH),
    (dashboard.technical_view, dashboard_sql.CHART_ROWS),
    (dashboard.technical_kpis, dashboard_sql.HEADLINE_METRICS),
    (dashboard.technical_correlations, dashboard_sql.CORRELATIONS),
    (dashboard.technical_statistics, dashboard_sql.STATISTICS),
    (dashboard.technical_period_options, dashboard_sql.PERIOD_OPTIONS),
    (dashboard.star_quarter_summary, dashboard_sql.QUARTER_SUMMARY),
    (dashboard.news_view_table, dashboard_sql.NEWS_LIST),
    (dashboard.news_impact_list, dashboard_sql.IMPACT_LIST, "impact"),
    (dashboard.news_source_counts, dashboard_sql.SOURCE_COUNTS),
    (news.news_page_ingest, news_sql.LANDED_ARTICLES),
    (news.news_daily_run, news_sql.STORIES_FROM_PAGES, "impact"),
    (news.news_impact_upsert, news_sql.STORIES_FROM_DOCUMENTS, "impact"),
    (news.news_distinct_stories_approx, news_sql.STORIES_PER_SOURCE),
    (news.news_file_validation, news_sql.DOCUMENT_VALIDATION),
    (news.news_json_to_parquet, news_sql.DOCUMENT_RECORDS),
    (news.news_paging_audit, news_sql.PAGINATION_AUDIT),
    (news.news_keyword_filter, news_sql.KEYWORD_MATCHES),
    (news.news_price_daily, news_sql.CLOSES_WITH_STORY_COUNTS),
    (logs.log_error_monitor, logs_sql.ERRORS_PER_FILE),
    (logs.log_error_context, logs_sql.ERROR_CONTEXT),
    (logs.log_error_alerts, logs_sql.ERROR_EXCERPTS, "payload"),
    (tracking.best_run_selection, tracking_sql.BEST_RUNS),
    (tracking.run_metrics_log, tracking_sql.RUN_ENTRIES),
    (price_model.lag_feature_table, price_model_sql.TRAINING_ROWS),
    (trend_model.monthly_features, trend_model_sql.MONTHLY_FEATURES),
    (trend_model.monthly_trend_labels, trend_model_sql.LABEL_SHARES),
    (trend_model.monthly_min_max_scale, trend_model_sql.SCALED_MONTHS),
    (trend_model.trend_sequences, trend_model_sql.SEQUENCES),
    (trend_model.trend_latest_sequence, trend_model_sql.LATEST_SEQUENCES),
    (trend_model.trend_class_weights, trend_model_sql.CLASS_WEIGHTS),
    (streaming.price_stream_to_lake, streaming_sql.LAKE_ROWS),
    (streaming.price_stream_dead_letters, streaming_sql.DEAD_LETTERS),
    (streaming.price_stream_restart, streaming_sql.LAKE_DAYS_AROUND_STOP),
    (streaming.price_stream_live_feed, streaming_sql.LIVE_QUOTES),
    (streaming.price_stream_dedupe, streaming_sql.DISTINCT_TICKS),
    (streaming.price_stream_four_hour_bars, streaming_sql.FOUR_HOUR_BARS),
    (streaming.price_stream_latest_quote, streaming_sql.LATEST_QUOTES),
    (streaming.price_stream_moving_averages, streaming_sql.MOVING_AVERAGES),
    (streaming.news_stream_upsert, streaming_sql.RAW_NEWS),
    (streaming.news_stream_distinct_stories, streaming_sql.STORIES),
    (
        streaming.news_stream_impact_windows,
        streaming_sql.WINDOW_COUNTS,
        "impact",
        "confidence",
        "explanation",
    ),
    (streaming.log_error_stream, streaming_sql.ERROR_COUNTS),
]


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0].__name__)
def test_query_matches_reference_sql(spark, data_dir, case):
    query, reference_sql, *free_text_columns = case
    rows = collect_rows(query(spark, data_dir))
    assert rows
    for row in rows:
        assert all(row.pop(column) not in (None, "") for column in free_text_columns)
    assert_same_rows(rows, run_sql(reference_sql, data_dir))
