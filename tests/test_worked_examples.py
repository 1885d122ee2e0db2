"""Test reports on inputs small enough to verify by hand."""

from datetime import date, datetime

import pytest

from tests.compare import collect_by_key
from tickloom.plans.dashboard import technical
from tickloom.plans.market import audits
from tickloom.plans.news.pages import audit_pagination
from tickloom.plans.price_model.queries import lag_regression_walk_forward
from tickloom.plans.ticks.resampling import resample_to_four_hours
from tickloom.plans.trend_model.queries import trend_training_curve
from tickloom.sources.tables import SCHEMAS, create_literal_df

MONDAY = date(2025, 3, 31)
TUESDAY = date(2025, 4, 1)
FRIDAY = date(2025, 4, 4)


def raw_bars(spark, *bars):
    rows = [
        (fetch_date, timestamp_str, "feed", "ORE", None, close, volume, f"{i:04d}")
        for i, (fetch_date, timestamp_str, close, volume) in enumerate(bars)
    ]
    return create_literal_df(spark, rows, SCHEMAS["raw_bars"])


def test_calendar_coverage(spark):
    # Monday's calendar covers March. Slots 1 and 180 have prices; slot 185's bar has a null price.
    times = [
        "2025-03-01 04:00:00",
        "2025-03-01 07:59:59",
        "2025-03-31",
        "2025-04-01",
        "soon",
    ]
    bars = [
        *((MONDAY, time, 1.0, 1) for time in times),
        (MONDAY, "2025-03-31 20:00:00", None, 1),
    ]
    assert audits.audit_calendar_coverage(raw_bars(spark, *bars)).collect() == [
        (MONDAY, "ORE", 6, 1, 1, 1, 184, 178)
    ]


def test_revisions_compare_against_previous_fetch_of_same_slot(spark):
    morning = "2025-03-28 08:00:00-04:00"
    noon = "2025-03-28 12:00:00-04:00"
    bars_df = raw_bars(
        spark,
        (MONDAY, morning, 9.0, 5),
        (MONDAY, morning, 10.0, 5),
        (MONDAY, noon, 20.0, None),
        (TUESDAY, morning, 10.0, 5),
        (FRIDAY, morning, 11.0, 5),
        (FRIDAY, noon, 20.0, 0),
    )
    assert sorted(audits.find_revisions(bars_df).collect()) == [
        (FRIDAY, "ORE", datetime(2025, 3, 28, 8), TUESDAY, 10, 11, 5, 5),
        (FRIDAY, "ORE", datetime(2025, 3, 28, 12), MONDAY, 20, 20, None, 0),
    ]


def test_pagination_audit(spark):
    pages = [
        (1, 1, "ok", 25),
        (1, 1, "ok", 25),
        (1, 2, "error", None),
        (1, 3, "ok", 25),
    ]
    pages += [(2, 1, "ok", 10), (3, 1, "error", None)]
    rows = [
        (
            i,
            search_id,
            datetime(2025, 4, 1),
            page_no,
            status,
            None,
            total,
            [{"title": "t"}] * 2,
        )
        for i, (search_id, page_no, status, total) in enumerate(pages)
    ]
    assert sorted(
        audit_pagination(
            create_literal_df(spark, rows, SCHEMAS["news_pages"])
        ).collect()
    ) == [
        (1, 3, 1, 1, 1, 6, False),
        (2, 1, 0, 0, 0, 2, True),
        (3, None, 1, None, 0, 0, False),
    ]


def test_resamples_ticks_to_four_hour_intervals(spark):
    times = (
        datetime(2025, 3, 31, 17),
        datetime(2025, 3, 31, 19),
        datetime(2025, 4, 1, 16),
    )
    ticks = [
        (i, "ORE", times[i], price, *[None] * 4)
        for i, price in enumerate([9.0, 11.0, 70.0])
    ]
    rates = [
        (FRIDAY, "", date(2025, 3, 1), 4),
        (FRIDAY, "", TUESDAY, 5),
        (MONDAY, "", TUESDAY, 9),
    ]
    resampled_df = resample_to_four_hours(
        create_literal_df(spark, ticks, SCHEMAS["price_ticks"]),
        create_literal_df(spark, rates, SCHEMAS["policy_rates"]),
    )
    columns = resampled_df.orderBy("date_id").toArrow().to_pydict()
    assert columns["n_ticks"] == [2, 0, 0, 0, 0, 0, 1]
    assert columns["price"] == [10, 20, 30, 40, 50, 60, 70]
    assert columns["policy_rate"] == [4, 4, 5, 5, 5, 5, 5]
    assert columns["ma7"] == [None] * 6 + [40]


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        ("ORE", datetime(2025, 4, day), price, 0, index_price, 4.0, 0, 0)
        for day, (price, index_price) in enumerate(
            [(1, 1), (2, 3), (3, 2), (99, None)], 1
        )
    ]
    facts_df = create_literal_df(spark, rows, SCHEMAS["warehouse_facts"])
    correlations = collect_by_key(
        technical.compute_period_correlations(facts_df), "metric_x", "metric_y"
    )
    assert correlations["price", "index_price"]["n_pairs"] == 3
    assert correlations["index_price", "price"]["correlation"] == pytest.approx(0.5)
    assert correlations["price", "policy_rate"]["correlation"] is None


def test_walk_forward_deploys_prior_model_with_lowest_rmse(spark, sample_dir):
    results = collect_by_key(
        lag_regression_walk_forward(spark, sample_dir), "symbol", "month_start"
    )
    assert any(row["deployed_month"] for row in results.values())
    for (symbol, month), row in results.items():
        prior_rmses = [
            r["refit_rmse"]
            for (s, m), r in results.items()
            if s == symbol and m < month
        ]
        deployed_row = results.get((symbol, row["deployed_month"]), {})
        assert deployed_row.get("refit_rmse") == min(prior_rmses, default=None)


def test_training_loss_is_non_increasing_over_fifty_epochs(spark, sample_dir):
    curve = collect_by_key(trend_training_curve(spark, sample_dir), "epoch")
    losses = [curve[epoch]["train_loss"] for epoch in range(50)]
    assert len(curve) == 50 and losses == sorted(losses, reverse=True)
