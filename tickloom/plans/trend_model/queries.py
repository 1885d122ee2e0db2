"""Run the trend jobs on a directory of input tables, each writing to a new working directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.plans.history.daily import daily_history
from tickloom.plans.history.queries import daily_history_load
from tickloom.plans.tracking.registry import ModelRegistry
from tickloom.plans.trend_model import features, training
from tickloom.plans.trend_model.learners import (
    Classifier,
    LogisticClassifier,
    RecurrentClassifier,
)
from tickloom.sources.outputs import overwrite_output
from tickloom.sources.tables import read_table, create_literal_df
from tickloom.sources.workspace import materialise, new_work_dir


def monthly_features(
    spark: SparkSession, data_dir: str, by_half_month: bool = False
) -> DataFrame:
    """Aggregate the daily bars into six features per symbol and month.

    ``by_half_month`` shuffles less data. It sums the days in a different order, which can change
    how the last digit of a mean is rounded.
    """
    history_df = daily_history(
        read_table(spark, data_dir, "daily_bars"), by_half_month=by_half_month
    )
    return features.build_monthly_features(history_df)


def monthly_trend_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each month by whether the next one closes higher."""
    return features.add_label_shares(_build_labelled_features(spark, data_dir))


def monthly_min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a per-symbol min-max scaler, then apply it to the labelled months."""
    labelled_df = materialise(_build_labelled_features(spark, data_dir), "months")
    scaler_df = overwrite_output(
        features.fit_scaler(labelled_df), new_work_dir(spark, "scaler")
    )
    return features.scale_features(labelled_df, scaler_df).select(
        "symbol", "month_start", *features.FEATURE_COLUMNS
    )


def trend_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled sequences from the scaled months, with a chronological train/test split."""
    return features.sequences(
        features.scale_features(
            _build_labelled_features(spark, data_dir, by_half_month=True)
        )
    )


def trend_latest_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sequence from each symbol's last six labelled months."""
    return features.get_latest_sequences(
        features.scale_features(_build_labelled_features(spark, data_dir))
    )


def trend_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights that balance the training classes."""
    return features.compute_class_weights(trend_sequences(spark, data_dir))


def trend_classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic classifier on the stored history and return all scored sequences."""
    history_df = daily_history_load(spark, data_dir)
    return training.train_trend_model(history_df, _create_registry(spark)).scored


def trend_recurrent_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recurrent network on the stored history and return all scored sequences."""
    history_df = daily_history_load(spark, data_dir)
    return training.train_trend_model(
        history_df, _create_registry(spark), RecurrentClassifier
    ).scored


def trend_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the loss curve over 50 epochs of gradient descent."""
    history_df = daily_history(read_table(spark, data_dir, "daily_bars"))
    return training.record_training_curve(history_df, _create_registry(spark))


def trend_next_month_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic classifier and predict the month after the latest bar per symbol."""
    return _train_and_predict(spark, data_dir, LogisticClassifier)


def trend_network_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recurrent network and predict the month after the latest bar per symbol."""
    return _train_and_predict(spark, data_dir, RecurrentClassifier)


def _train_and_predict(
    spark: SparkSession, data_dir: str, learner: type[Classifier]
) -> DataFrame:
    history_df = daily_history_load(spark, data_dir)
    model = training.train_trend_model(
        history_df, _create_registry(spark), learner
    ).model
    if model is None:
        return create_literal_df(spark, [], training.PREDICTIONS_SCHEMA)
    (as_of_date,) = history_df.agg(F.max("bar_date")).first()
    return training.predict_next_month(
        history_df, model, as_of_date, new_work_dir(spark, "trends")
    )


def _build_labelled_features(
    spark: SparkSession, data_dir: str, by_half_month: bool = False
) -> DataFrame:
    return features.add_labels(monthly_features(spark, data_dir, by_half_month))


def _create_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, new_work_dir(spark, "registry"))
