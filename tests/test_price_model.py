from datetime import date, datetime

import numpy as np
import pytest
from pytest import approx

from tests.brute_force import read_sorted_ticks, build_samples_by_symbol
from tests.compare import collect_by_key, collect_rows, run_sql
from tickloom.errors import MissingColumnsError, NoDataError
from tickloom.plans.price_model import queries
from tickloom.plans.price_model.evaluation import evaluate_walk_forward
from tickloom.plans.price_model.models import load_models
from tickloom.plans.price_model.promotion import (
    load_deployed_models,
    retrain_and_promote,
)
from tickloom.plans.price_model.training import refit_month, train_from_csv
from tickloom.plans.tracking.sql import BEST_RUNS
from tickloom.sources.tables import read_table
from tickloom.sources.tick_lake import write_ticks
from tickloom.streaming.queries import price_stream_forecast
from tickloom.streaming.sql import TICKS


def approx_or_none(expected):
    return None if expected is None else approx(expected, rel=1e-6, abs=1e-6)


def read_latest_month_ticks(data_dir):
    ticks = read_sorted_ticks(data_dir)
    return ticks[ticks["month"] == ticks["month"].max()]


@pytest.fixture(scope="module")
def lake(spark, awkward_dir, tmp_path_factory):
    lake_dir = str(tmp_path_factory.mktemp("lake"))
    write_ticks(read_table(spark, awkward_dir, "price_ticks"), lake_dir)
    return lake_dir


def test_trained_models_minimize_and_report_rmse(spark, data_dir):
    models = collect_by_key(queries.lag_regression_train(spark, data_dir), "symbol")
    expected = build_samples_by_symbol(read_sorted_ticks(data_dir))
    assert models.keys() == expected.keys()
    for symbol, samples in expected.items():
        model = models[symbol]
        residuals = (
            samples.lags @ model["coefficients"] + model["intercept"] - samples.targets
        )
        assert model["n_rows"] == len(residuals)
        assert model["rmse"] == approx_or_none(samples.least_rmse())
        assert model["rmse"] == approx_or_none(np.sqrt(np.mean(residuals**2)))


def test_holdout_errors(spark, data_dir):
    results = collect_by_key(queries.lag_regression_holdout(spark, data_dir), "symbol")
    for symbol, samples in build_samples_by_symbol(read_sorted_ticks(data_dir)).items():
        if n_train := len(samples.targets) * 4 // 5:
            train = samples.part(slice(n_train))
            test = samples.part(slice(n_train, None))
            errors = (
                train.least_rmse(),
                test.rmse(train.fit()),
                test.rmse(lambda lags: lags[:, 0]),
            )
            _, *result = results.pop(symbol).values()
            assert result == approx_or_none([n_train, len(test.targets), *errors])
    assert not results


def test_batch_forecasts(spark, data_dir):
    results = collect_by_key(
        queries.lag_regression_batch_scoring(spark, data_dir), "tick_id"
    )
    ticks = read_sorted_ticks(data_dir)
    for symbol, samples in build_samples_by_symbol(ticks).items():
        series = ticks[ticks["symbol"] == symbol]
        model = samples.fit()
        prices = series["price"].to_numpy()
        targets = series["price"].shift(-30).to_numpy()
        for i, tick_id in enumerate(series["tick_id"]):
            if i >= 30 and not np.isnan(prices[i - 30 : i]).any():
                row = results.pop(tick_id)
                assert row["forecast"] == approx_or_none(
                    model(prices[i - 30 : i][::-1])
                )
                assert row["lag_1"] == prices[i - 1]
                assert row["target"] == (None if np.isnan(targets[i]) else targets[i])
    assert not results


def test_stream_forecasts(spark, data_dir):
    results = collect_by_key(price_stream_forecast(spark, data_dir), "msg_id")
    streamed = run_sql(
        f"SELECT msg_id, symbol, price FROM ({TICKS}) ORDER BY msg_id", data_dir
    )
    assert results
    for symbol, samples in build_samples_by_symbol(read_sorted_ticks(data_dir)).items():
        ticks, model = [
            tick for tick in streamed if tick["symbol"] == symbol
        ], samples.fit()
        prices = np.array([tick["price"] for tick in ticks])
        for i in range(30, len(ticks)):
            row = results.pop(ticks[i]["msg_id"])
            lags = prices[i - 30 : i][::-1]
            assert (row["lag_1"], row["lag_30"]) == (lags[0], lags[-1])
            assert row["forecast"] == approx_or_none(model(lags))
    assert not results


def test_monthly_refit_uses_latest_month_and_reports_skip_reasons(spark, data_dir):
    results = collect_by_key(
        queries.lag_regression_month_refit(spark, data_dir), "symbol"
    )
    ticks = read_latest_month_ticks(data_dir)
    samples_by_symbol = build_samples_by_symbol(ticks)
    for symbol, n_ticks in ticks["symbol"].value_counts().items():
        _, month, *result = results.pop(symbol).values()
        assert month == ticks["month"].iloc[0]
        if samples := samples_by_symbol.get(symbol):
            assert result == [
                n_ticks,
                len(samples.targets),
                "fitted",
                approx_or_none(samples.least_rmse()),
            ]
        else:
            reason = "too_few_ticks" if n_ticks < 61 else "no_usable_rows"
            assert result == [n_ticks, 0, reason, None]
    assert not results


def test_walk_forward_deploys_best_model_from_prior_months(spark, data_dir, registry):
    evaluation_df = evaluate_walk_forward(
        read_table(spark, data_dir, "price_ticks"), registry
    )
    results = collect_by_key(evaluation_df, "symbol", "month_start")
    deployed = {}
    assert registry.runs.read().count() == len(results)
    for year_month, ticks in read_sorted_ticks(data_dir).groupby("month"):
        month = date.fromisoformat(f"{year_month}-01")
        for symbol, samples in build_samples_by_symbol(ticks).items():
            row = results.pop((symbol, month))
            rmse = round(samples.least_rmse(), 9)
            best_rmse, best_month, best_model = deployed.get(
                symbol, (np.inf, None, None)
            )
            assert row["refit_rmse"] == approx_or_none(rmse)
            assert row["deployed_month"] == best_month
            assert row["deployed_rmse"] == (
                best_model and approx_or_none(samples.rmse(best_model))
            )
            if rmse <= best_rmse:
                deployed[symbol] = rmse, month, samples.fit()
    assert not results


def test_retraining_promotes_run_with_lower_rmse(spark, data_dir):
    results = collect_by_key(queries.model_retrain_promote(spark, data_dir), "symbol")
    base_runs = {row["symbol"]: row for row in run_sql(BEST_RUNS, data_dir)}
    samples = build_samples_by_symbol(read_latest_month_ticks(data_dir))
    tick_symbols = {
        row["symbol"] for row in run_sql("SELECT symbol FROM price_ticks", data_dir)
    }
    assert results.keys() == tick_symbols | base_runs.keys()
    for symbol, row in results.items():
        base_run = base_runs.get(symbol, {"best_run_id": "default", "best_rmse": None})
        errors = (
            {"new": round(samples[symbol].least_rmse(), 9)} if symbol in samples else {}
        )
        errors |= (
            {"base": base_run["best_rmse"]} if base_run["best_rmse"] is not None else {}
        )
        promoted = min(errors, key=errors.get, default="none")
        assert row == {
            "symbol": symbol,
            "base_run_id": base_run["best_run_id"],
            "base_rmse": base_run["best_rmse"],
            "refitted": symbol in samples,
            "new_rmse": approx_or_none(errors.get("new")),
            "promoted": promoted,
            "best_rmse": approx_or_none(errors.get(promoted)),
        }


def test_refit_is_recorded_with_parameters(lake, registry):
    report = collect_by_key(refit_month(lake, 2025, 1, registry, "earlier"), "symbol")
    (model,) = collect_rows(load_models(registry))
    assert (model["symbol"], model["base_run_id"]) == ("BUSY", "earlier")
    entries = collect_by_key(
        registry.entries.read().where(f"run_id = '{model['run_id']}'"), "name"
    )
    assert {
        name: row["text_value"] or row["number_value"] for name, row in entries.items()
    } == {
        "window_size": "30",
        "target_shift": "30",
        "fine_tune_month": "2025-01",
        "data_source": "lake",
        "rmse": report["BUSY"]["rmse"],
    }


def test_latest_deployment_contains_best_saved_model_across_months(
    spark, lake, registry, tmp_path
):
    deployments_dir = str(tmp_path / "deployments")
    with pytest.raises(NoDataError):
        load_deployed_models(spark, deployments_dir)
    with pytest.raises(NoDataError, match="no run"):
        retrain_and_promote(
            lake, 2024, 11, registry, deployments_dir, datetime(2024, 12, 1)
        )

    for month in (2, 3):
        retrain_and_promote(
            lake, 2025, month, registry, deployments_dir, datetime(2025, month + 1, 1)
        )
    saved_models = sorted(
        collect_rows(load_models(registry)), key=lambda model: -model["rmse"]
    )
    deployed_models = collect_by_key(
        load_deployed_models(spark, deployments_dir), "symbol"
    )
    assert {
        symbol: model["coefficients"] for symbol, model in deployed_models.items()
    } == {model["symbol"]: model["coefficients"] for model in saved_models}


def test_training_raises_on_missing_month_or_columns(lake, registry, tmp_path):
    with pytest.raises(NoDataError):
        refit_month(lake, 2025, 7, registry)
    (tmp_path / "ticks.csv").write_text("symbol,price\nORE,1\n")
    with pytest.raises(MissingColumnsError, match="tick_time"):
        train_from_csv(str(tmp_path), registry)


def test_recording_runs_is_idempotent(spark, awkward_dir, registry):
    runs = read_table(spark, awkward_dir, "model_runs")
    registry.record(runs.where("symbol = 'BUSY'"))
    registry.record(runs)
    n_entries = len(collect_by_key(registry.entries.read(), "run_id", "name", "step"))
    registry.record(runs)
    assert registry.runs.read().count() == runs.count()
    assert registry.entries.read().count() == n_entries
