"""Trend jobs: train and register a model, record a loss curve and predict the next month."""

import json
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.errors import InputError
from tickloom.operators.concurrent import run_concurrently
from tickloom.plans.tracking.registry import (
    TREND_EXPERIMENT_ID,
    ModelRegistry,
    TrainingExecution,
)
from tickloom.plans.trend_model import features
from tickloom.plans.trend_model.epochs import (
    EPOCHS,
    STEP_SIZE,
    LossCurve,
    run_gradient_descent,
)
from tickloom.plans.trend_model.learners import LEARNERS, Classifier, LogisticClassifier
from tickloom.sources.files import FileSystemClient
from tickloom.sources.outputs import appending
from tickloom.sources.tables import create_literal_df
from tickloom.sources.workspace import materialise

INPUT_SHAPE = [features.SEQUENCE_MONTHS, len(features.FEATURE_COLUMNS)]
MIN_MONTHS = features.SEQUENCE_MONTHS + 1
THRESHOLD = 0.5
# Trend labels used in the predictions table.
RISE, FALL = "Hausse", "Baisse"

PREDICTIONS_SCHEMA = "symbol string, prediction_date date, predicted_trend string, trend_probability double"
_SCORED_SCHEMA = (
    "symbol string, month_start date, split string, label int, probability double, "
    "predicted int, accuracy double"
)


@dataclass(frozen=True)
class TrendModel:
    """A classifier together with the min-max scaler fitted for its inputs."""

    classifier: Classifier
    scaler: DataFrame

    def save(self, model_dir: str) -> None:
        """Write the classifier and scaler, then a signature with the learner and input shape."""
        spark = self.scaler.sparkSession
        self.classifier.save(spark, f"{model_dir}/classifier")
        self.scaler.write.parquet(f"{model_dir}/scaler")
        signature = {"learner": self.classifier.name, "input_shape": INPUT_SHAPE}
        FileSystemClient(spark).write_line(
            f"{model_dir}/signature.json", json.dumps(signature)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a saved model; its input shape must match the current ``INPUT_SHAPE``."""
        signature = json.loads(
            FileSystemClient(spark).first_line(f"{model_dir}/signature.json")
        )
        if signature["input_shape"] != INPUT_SHAPE:
            raise InputError(
                f"the model in {model_dir} takes inputs of {signature['input_shape']}"
            )
        classifier = LEARNERS[signature["learner"]].load(
            spark, f"{model_dir}/classifier"
        )
        return cls(classifier, spark.read.parquet(f"{model_dir}/scaler"))


class TrainingResult(NamedTuple):
    """A training run's output: its directory, the model (if any) and all scored sequences."""

    folder: str
    model: TrendModel | None
    scored: DataFrame


def train_trend_model(
    history_df: DataFrame,
    registry: ModelRegistry,
    learner: type[Classifier] = LogisticClassifier,
    strict_scaling: bool = False,
) -> TrainingResult:
    """Train on the earlier sequences of all symbols, save the model and record its accuracy.

    Symbols with insufficient history are written to ``skipped_symbols`` in the model directory.
    By default the scaler is fitted on all months, which leaks information from the test period;
    ``strict_scaling`` fits it on the training months only.
    """
    execution = TrainingExecution(TREND_EXPERIMENT_ID)
    model_dir = registry.models_folder(TREND_EXPERIMENT_ID, execution.id)
    monthly_df = materialise(features.build_monthly_features(history_df), "months")
    labelled_df = features.add_labels(monthly_df)
    scaler_df = features.fit_scaler(
        features.get_training_months(labelled_df) if strict_scaling else labelled_df
    )
    scaled_df = features.scale_features(
        labelled_df, scaler_df if strict_scaling else None
    )
    sequences_df, _ = run_concurrently(
        registry.spark,
        lambda: materialise(features.sequences(scaled_df), "sequences"),
        lambda: _find_short_history_symbols(monthly_df).write.parquet(
            f"{model_dir}/skipped_symbols"
        ),
    )
    training_df = features.build_training_set(sequences_df)
    if training_df is None:
        return TrainingResult(
            model_dir, None, create_literal_df(registry.spark, [], _SCORED_SCHEMA)
        )

    classifier = learner.fit(training_df)
    model = TrendModel(classifier, scaler_df)
    (scored_df, test_accuracy), _ = run_concurrently(
        registry.spark,
        lambda: _evaluate(classifier, sequences_df),
        lambda: model.save(model_dir),
    )
    run_params = {"learner": classifier.name, "strict_scaling": strict_scaling}
    _record_training_run(
        registry,
        execution,
        run_params | classifier.parameters,
        classifier.curve,
        test_accuracy,
    )
    return TrainingResult(model_dir, model, scored_df)


def record_training_curve(history_df: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Fit the logistic model by gradient descent and record train and validation loss per epoch."""
    scaled_df = features.scale_features(
        features.add_labels(features.build_monthly_features(history_df))
    )
    training_df = features.build_training_set(
        materialise(features.sequences(scaled_df), "sequences")
    )
    curve = (
        LossCurve([], []) if training_df is None else run_gradient_descent(training_df)
    )
    if curve.train_loss:
        parameters = {
            "learner": "gradient descent",
            "epochs": EPOCHS,
            "step_size": STEP_SIZE,
        }
        _record_training_run(
            registry, TrainingExecution(TREND_EXPERIMENT_ID), parameters, curve
        )
    rows = [(epoch, *losses) for epoch, losses in enumerate(zip(*curve, strict=True))]
    return create_literal_df(
        registry.spark, rows, "epoch int, train_loss double, val_loss double"
    )


def predict_next_month(
    history_df: DataFrame, model: TrendModel, as_of_date: date, output_path: str
) -> DataFrame:
    """Predict each known symbol's trend for the month after ``as_of_date``.

    The predictions are appended to ``output_path`` and returned.
    """
    scaled_df = features.scale_features(
        features.add_labels(features.build_monthly_features(history_df)), model.scaler
    )
    probability = F.col("probability")
    predictions_df = model.classifier.with_probability(
        features.get_latest_sequences(scaled_df)
    ).select(
        "symbol",
        F.add_months(F.lit(as_of_date.replace(day=1)), 1).alias("prediction_date"),
        F.when(probability >= THRESHOLD, RISE).otherwise(FALL).alias("predicted_trend"),
        probability.alias("trend_probability"),
    )
    materialised_df = materialise(predictions_df, "predictions")
    appending(materialised_df.write).parquet(output_path)
    return materialised_df


def _find_short_history_symbols(monthly_df: DataFrame) -> DataFrame:
    month_counts_df = monthly_df.groupBy("symbol").agg(F.count("*").alias("n_months"))
    return month_counts_df.where(F.col("n_months") < MIN_MONTHS)


def _evaluate(
    classifier: Classifier, sequences_df: DataFrame
) -> tuple[DataFrame, float]:
    predicted = (F.col("probability") >= THRESHOLD).cast("int")
    scored_df = classifier.with_probability(sequences_df).select(
        "symbol",
        "month_start",
        "split",
        "label",
        "probability",
        predicted.alias("predicted"),
    )
    scored_df = materialise(scored_df, "scored-sequences")
    is_correct = (F.col("predicted") == F.col("label")).cast("int")
    accuracy = dict(scored_df.groupBy("split").agg(F.avg(is_correct)).collect())
    split_accuracy = F.when(F.col("split") == "train", accuracy["train"]).otherwise(
        accuracy["test"]
    )
    return scored_df.withColumn("accuracy", split_accuracy), accuracy["test"]


def _record_training_run(
    registry: ModelRegistry,
    execution: TrainingExecution,
    parameters: dict,
    curve: LossCurve,
    accuracy: float | None = None,
) -> None:
    run_df = create_literal_df(
        registry.spark,
        [(execution.id, accuracy, *curve)],
        "run_id string, accuracy double, train_loss array<double>, val_loss array<double>",
    )
    parameters = {"sequence_length": features.SEQUENCE_MONTHS, **parameters}
    registry.record(run_df.withColumns(execution.run_columns(parameters)))
