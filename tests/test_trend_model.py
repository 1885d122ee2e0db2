import tracemalloc
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.compare import assert_same_rows, collect_by_key, collect_rows, run_sql
from tickloom.plans.history.daily import daily_history
from tickloom.plans.trend_model import features, queries, sql, training
from tickloom.plans.trend_model.epochs import ExampleBatch
from tickloom.plans.trend_model.learners import LogisticClassifier, RecurrentClassifier
from tickloom.plans.trend_model.lstm import LstmNetwork
from tickloom.sources.tables import read_table, create_literal_df
from tickloom.sources.workspace import materialise

HISTORY_SCHEMA = (
    "symbol string, bar_date date, open_price double, close_price double, volume bigint"
)


def make_history_df(spark, closes_by_symbol):
    """Build a history DataFrame with one bar per month from each symbol's closing prices."""
    rows = [
        (symbol, date(2010 + i // 12, i % 12 + 1, 5), close, close, 1)
        for symbol, closes in closes_by_symbol.items()
        for i, close in enumerate(closes)
    ]
    return create_literal_df(spark, rows, HISTORY_SCHEMA)


@pytest.fixture(scope="module")
def waves(spark):
    """Generate learnable sinusoidal prices with a random phase and amplitude per symbol."""
    rng = np.random.default_rng(3)
    closes_by_symbol = {
        f"WAVE{i}": 50
        + np.sin(np.arange(100) * 0.55 + rng.uniform(0, 7)) * rng.uniform(1, 9)
        for i in range(24)
    }
    return make_history_df(spark, {**closes_by_symbol, "YOUNG": [1.0] * 6})


@pytest.mark.parametrize("learner", [LogisticClassifier, RecurrentClassifier])
def test_model_learns_pattern_and_predicts_identically_after_reload(
    spark, waves, registry, tmp_path, learner
):
    result = training.train_trend_model(waves, registry, learner)
    scored_pdf = result.scored.toPandas()
    test_pdf = scored_pdf[scored_pdf["split"] == "test"]
    accuracy = ((test_pdf["probability"] >= 0.5) == test_pdf["label"]).mean()
    assert accuracy > 0.85
    assert list(test_pdf["accuracy"].unique()) == approx([accuracy])
    assert registry.runs.read().first().accuracy == approx(accuracy)
    assert spark.read.parquet(f"{result.folder}/skipped_symbols").collect() == [
        ("YOUNG", 6)
    ]

    output = str(tmp_path / "predictions")
    loaded_model = training.TrendModel.load(spark, result.folder)
    expected = collect_rows(
        training.predict_next_month(waves, result.model, date(2018, 12, 31), output)
    )
    actual = collect_rows(
        training.predict_next_month(waves, loaded_model, date(2018, 12, 1), output)
    )
    assert_same_rows(actual, expected)
    assert spark.read.parquet(output).count() == 2 * 24
    for row in expected:
        assert row["prediction_date"] == date(2019, 1, 1)
        assert row["predicted_trend"] == (
            "Hausse" if row["trend_probability"] >= 0.5 else "Baisse"
        )


def test_classifier_training_loss_beats_chance_baseline(spark, data_dir):
    scored_pdf = queries.trend_classifier_train(spark, data_dir).toPandas()
    assert len(scored_pdf) == len(run_sql(sql.SEQUENCES, data_dir))
    train_pdf = scored_pdf[scored_pdf["split"] == "train"]
    losses = -np.log(
        train_pdf["probability"].where(
            train_pdf["label"] == 1, 1 - train_pdf["probability"]
        )
    )
    assert losses.groupby(train_pdf["label"]).mean().mean() < np.log(2)


def test_lstm_scores_every_sequence_from_features_only(spark, awkward_dir):
    scored = collect_by_key(
        queries.trend_recurrent_network(spark, awkward_dir), "symbol", "month_start"
    )
    probability_by_features = {}
    for sequence in run_sql(sql.SEQUENCES, awkward_dir):
        row = scored.pop((sequence["symbol"], sequence["month_start"]))
        assert (row["split"], row["label"]) == (sequence["split"], sequence["label"])
        expected = probability_by_features.setdefault(
            tuple(sequence["features"]), row["probability"]
        )
        assert 0 < row["probability"] == approx(expected)
    assert not scored


@pytest.mark.parametrize(
    "query", [queries.trend_next_month_prediction, queries.trend_network_prediction]
)
def test_predicts_for_every_symbol_with_six_labelled_months(spark, awkward_dir, query):
    predictions = collect_by_key(query(spark, awkward_dir), "symbol")
    expected_symbols = {
        row["symbol"] for row in run_sql(sql.LATEST_SEQUENCES, awkward_dir)
    }
    assert predictions.keys() == expected_symbols
    assert {row["prediction_date"] for row in predictions.values()} == {
        date(2025, 4, 1)
    }
    assert all(0 <= row["trend_probability"] <= 1 for row in predictions.values())


def test_lstm_training_is_independent_of_task_count(waves, setting):
    monthly_df = features.scale_features(
        features.add_labels(features.build_monthly_features(waves))
    )
    train_df = materialise(
        features.build_training_set(features.sequences(monthly_df)), "sequences"
    )
    few_tasks_model = RecurrentClassifier.fit(train_df, epochs=3, n_tasks=2)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    many_tasks_model = RecurrentClassifier.fit(
        train_df.repartition(5), epochs=3, n_tasks=64
    )
    np.testing.assert_allclose(
        many_tasks_model.weights, few_tasks_model.weights, atol=1e-6
    )
    assert many_tasks_model.curve.train_loss == approx(few_tasks_model.curve.train_loss)


def test_training_set_excludes_test_split(waves):
    monthly_df = features.scale_features(
        features.add_labels(features.build_monthly_features(waves))
    )
    train_df = features.build_training_set(features.sequences(monthly_df))
    assert train_df.groupBy("split", "fits").count().sort("fits").collect() == [
        ("train", False, 24 * 8),
        ("train", True, 24 * 66),
    ]
    weight_by_class = dict(train_df.groupBy("label").agg(F.sum("weight")).collect())
    assert weight_by_class[0] == approx(weight_by_class[1])


@pytest.mark.parametrize(("strict_scaling", "highest"), [(False, 16), (True, 13)])
def test_strict_scaling_ignores_test_months(spark, registry, strict_scaling, highest):
    history_df = make_history_df(spark, {"RISING": np.arange(1.0, 18)})
    model = training.train_trend_model(
        history_df, registry, strict_scaling=strict_scaling
    ).model
    assert model.scaler.first().max_close_price == highest


@pytest.mark.parametrize("direction", [1, -1])
def test_trains_on_single_class_history(spark, registry, direction):
    history_df = make_history_df(
        spark, {"STEADY": [50.0 + direction * i for i in range(12)]}
    )
    scored_df = training.train_trend_model(history_df, registry).scored
    assert set(scored_df.select("predicted", "accuracy").collect()) == {
        (direction > 0, 1)
    }


def test_insufficient_history_produces_no_model_or_training_curve(spark, registry):
    result = training.train_trend_model(
        make_history_df(spark, {"SHORT": np.arange(8.0)}), registry
    )
    assert result.model is None
    assert result.scored.isEmpty()
    short_history_df = make_history_df(spark, {"SHORT": np.arange(9.0)})
    assert training.record_training_curve(short_history_df, registry).isEmpty()
    assert registry.runs.read().isEmpty()


def test_training_curve_matches_batch_gradient_descent(spark, awkward_dir, registry):
    train_pdf = pd.DataFrame(run_sql(sql.SEQUENCES, awkward_dir)).query(
        "split == 'train'"
    )
    months_by_symbol = train_pdf.groupby("symbol")["month_start"]
    fit_mask = (
        months_by_symbol.rank() <= months_by_symbol.transform("size") * 9 // 10
    ).to_numpy()
    x = np.c_[np.stack(train_pdf["features"]), np.ones(len(train_pdf))]
    y = train_pdf["label"].to_numpy()
    sample_weights = len(y) / (2 * np.bincount(y))[y]
    coef = np.zeros(37)
    expected = []
    for epoch in range(50):
        coef -= (
            0.1
            * (sample_weights * (1 / (1 + np.exp(-x @ coef)) - y))[fit_mask]
            @ x[fit_mask]
            / fit_mask.sum()
        )
        losses = np.log1p(np.exp(np.where(y, -1, 1) * (x @ coef)))
        train_loss = float((sample_weights * losses)[fit_mask].mean())
        val_loss = float(losses[~fit_mask].mean())
        expected.append(
            {"epoch": epoch, "train_loss": train_loss, "val_loss": val_loss}
        )

    history_df = daily_history(read_table(spark, awkward_dir, "daily_bars"))
    assert_same_rows(
        collect_rows(training.record_training_curve(history_df, registry)), expected
    )
    assert registry.entries.read().where("name LIKE '%_loss'").count() == 100


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    network = LstmNetwork(inputs=2, units=3)
    weights = network.initial_weights(rng)
    batch = ExampleBatch(rng.random((5, 8)), rng.integers(0, 2, 5), rng.random(5))

    def evaluate(weights):
        return network.loss_and_gradient(weights, batch, np.random.default_rng(0))

    steps = 1e-6 * np.eye(len(weights))
    numerical_grad = [
        (evaluate(weights + step)[0] - evaluate(weights - step)[0]) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(evaluate(weights)[1], numerical_grad, atol=1e-8)


def test_lstm_scores_large_input_with_bounded_memory():
    rng = np.random.default_rng(5)
    network = LstmNetwork(inputs=6)
    weights = network.initial_weights(rng)
    sequences = rng.random((10_000, 36))
    tracemalloc.start()
    try:
        logits = network.logits(weights, sequences)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32e6
    batched_logits = [
        network.logits(weights, batch) for batch in np.split(sequences, 100)
    ]
    np.testing.assert_allclose(
        logits, np.concatenate(batched_logits), rtol=0, atol=1e-12
    )
    assert network.logits(weights, sequences[:0]).shape == (0,)
