"""Trend classifiers with a common interface for fitting, scoring, saving and loading."""

from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.shards import SHARD_ROWS
from tickloom.plans.trend_model.epochs import (
    EPOCHS,
    LossCurve,
    ExampleBatch,
    log_loss,
    shard,
    sigmoid,
)
from tickloom.plans.trend_model.features import FEATURE_COLUMNS
from tickloom.plans.trend_model.lstm import LstmNetwork
from tickloom.sources.tables import create_literal_df

BATCH_SIZE = 16
# Standard Adam hyperparameters (Kingma and Ba, 2015).
LEARNING_RATE = 0.001
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-7

TREND_NETWORK = LstmNetwork(len(FEATURE_COLUMNS))

_SAVED_NETWORK_SCHEMA = (
    "inputs int, units int, dropout double, penalty double, weights binary"
)


@dataclass(frozen=True)
class LogisticClassifier:
    """MLlib's logistic regression on the flattened sequence."""

    name: ClassVar[str] = "logistic"
    # Adjacent months are almost collinear; light regularisation keeps the fit well posed.
    parameters: ClassVar[dict] = {"regParam": 0.01, "maxIter": EPOCHS, "tol": 1e-4}
    curve: ClassVar[LossCurve] = LossCurve([], [])

    model: LogisticRegressionModel

    @classmethod
    def fit(cls, training_df: DataFrame) -> Self:
        """Fit on all training sequences with their weights."""
        vectors_df = training_df.select(
            array_to_vector("features").alias("vector"), "label", "weight"
        )
        estimator = LogisticRegression(
            featuresCol="vector",
            weightCol="weight",
            family="binomial",
            **cls.parameters
        )
        return cls(estimator.fit(vectors_df))

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Score the ``features`` column and add the ``probability`` of a price rise."""
        scored_df = self.model.transform(
            df.withColumn("vector", array_to_vector("features"))
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias("probability")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        self.model.write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        return cls(LogisticRegressionModel.read().session(spark).load(path))


@dataclass(frozen=True)
class RecurrentClassifier:
    """A two-layer LSTM, trained by model averaging (McDonald, Hall and Mann, 2010).

    In each epoch, every shard runs mini-batch Adam over its own sequences, starting from the
    shared weights; the results are then averaged, weighted by shard size. Only weights are
    transferred, and an epoch is an ordinary Spark job whose tasks can be retried. Shards have a
    fixed size, so the model is reproducible on any cluster.
    """

    name: ClassVar[str] = "recurrent"

    network: LstmNetwork
    weights: np.ndarray
    curve: LossCurve

    @property
    def parameters(self) -> dict:
        """The hyperparameters recorded for a training run."""
        epochs = len(self.curve.train_loss)
        training_params = {
            "batch_size": BATCH_SIZE,
            "shard_rows": SHARD_ROWS,
            "epochs": epochs,
        }
        return asdict(self.network) | training_params

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        network: LstmNetwork = TREND_NETWORK,
        epochs: int = EPOCHS,
        n_tasks: int | None = None,
    ) -> Self:
        """Fit on the sequences marked ``fits`` and validate on the others after every epoch."""
        weights = network.initial_weights(np.random.default_rng(0))
        state = np.stack([weights, 0 * weights, 0 * weights]).astype(np.float32)
        steps, curve = 0.0, LossCurve([], [])
        with shard(training_df, n_tasks) as shards:
            # Each pass first validates the previous epoch's weights; the last pass only validates.
            for epoch in range(epochs + 1):
                sums = shards.total(
                    partial(_train_shard, network, state, steps, epoch < epochs)
                )
                n_val, val_loss, n_train, train_loss, step_sum = map(float, sums[:5])
                if epoch:
                    curve.val_loss.append(val_loss / n_val)
                if not n_train:
                    break
                curve.train_loss.append(train_loss / n_train)
                state = (sums[5:] / n_train).reshape(state.shape).astype(np.float32)
                steps = step_sum / n_train
        return cls(network, state[0], curve)

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Score the ``features`` column and add the ``probability`` of a price rise."""
        network = self.network
        weights = self.weights.astype(np.float64)

        @F.arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            matrix = features.flatten().to_numpy().reshape(len(features), -1)
            return pa.array(sigmoid(network.logits(weights, matrix)))

        return df.withColumn("probability", predict_probability("features"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the network's configuration and weights to a new directory."""
        row = (*asdict(self.network).values(), self.weights.tobytes())
        create_literal_df(spark, [row], _SAVED_NETWORK_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved network without its loss curve, which is stored in the registry."""
        *config, weights = (
            spark.read.schema(_SAVED_NETWORK_SCHEMA).parquet(path).first()
        )
        return cls(
            LstmNetwork(*config), np.frombuffer(weights, np.float32), LossCurve([], [])
        )


Classifier = LogisticClassifier | RecurrentClassifier
LEARNERS = {
    learner.name: learner for learner in (LogisticClassifier, RecurrentClassifier)
}


def _train_shard(
    network: LstmNetwork,
    start: np.ndarray,
    steps: float,
    learns: bool,
    block: np.ndarray,
) -> np.ndarray:
    """Run one epoch on one shard. ``start`` holds the weights and Adam's two moment estimates."""
    state = start.copy()
    weights, first_moment, second_moment = state
    # Seed with the step count so task retries are deterministic but each epoch is different.
    rng = np.random.default_rng(round(steps))
    train_set, val_set = ExampleBatch.split(block)
    val_losses = log_loss(network.logits(weights, val_set.features), val_set.labels)
    n_train = len(train_set.labels) if learns else 0
    train_loss = 0.0
    shuffled_indices = rng.permutation(n_train)
    for offset in range(0, n_train, BATCH_SIZE):
        batch_indices = shuffled_indices[offset : offset + BATCH_SIZE]
        batch = ExampleBatch(*(values[batch_indices] for values in train_set))
        batch_loss, gradient = network.loss_and_gradient(weights, batch, rng)
        steps += 1
        first_moment += (1 - ADAM_BETA1) * (gradient - first_moment)
        second_moment += (1 - ADAM_BETA2) * (gradient**2 - second_moment)
        step_size = (
            LEARNING_RATE * (1 - ADAM_BETA2**steps) ** 0.5 / (1 - ADAM_BETA1**steps)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + ADAM_EPSILON)
        train_loss += len(batch_indices) * batch_loss
    metrics = len(val_losses), val_losses.sum(), n_train, train_loss, n_train * steps
    return np.hstack([*metrics, n_train * state.ravel().astype(np.float64)])
