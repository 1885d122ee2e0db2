"""Shared utilities for epoch-based training, plus a basic gradient descent trainer."""

from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.shards import ShardedMatrix
from tickloom.plans.trend_model.features import FEATURE_COLUMNS, SEQUENCE_MONTHS

EPOCHS = 50
STEP_SIZE = 0.1


class LossCurve(NamedTuple):
    """Training and validation loss after each epoch."""

    train_loss: list[float]
    val_loss: list[float]


class ExampleBatch(NamedTuple):
    """A batch of sequences from one shard, stored as NumPy arrays."""

    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def split(cls, block: np.ndarray) -> tuple[Self, Self]:
        """Split a block into training and validation batches."""
        subsets = block[block[:, 0] == 1], block[block[:, 0] == 0]
        return tuple(
            cls(subset[:, 3:], subset[:, 1], subset[:, 2]) for subset in subsets
        )


def shard(training_set: DataFrame, n_tasks: int | None = None) -> ShardedMatrix:
    """Shard a training set across the cluster in the layout :class:`ExampleBatch` expects."""
    row_prefix = F.array(F.col("fits").cast("double"), "label", "weight")
    values = F.concat(row_prefix, "features")
    return ShardedMatrix(
        training_set, ["symbol", "month_start"], values, n_tasks=n_tasks
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_loss(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute per-example binary cross-entropy from logits, using the natural log."""
    return np.logaddexp(0, logits) - labels * logits


def run_gradient_descent(
    training_set: DataFrame, epochs: int = EPOCHS, step_size: float = STEP_SIZE
) -> LossCurve:
    """Fit a zero-initialised logistic model by full-batch gradient descent on the weighted loss.

    Each pass computes both the losses after a step and the gradient for the next step.
    """
    model = np.zeros(SEQUENCE_MONTHS * len(FEATURE_COLUMNS) + 1)
    curve = LossCurve([], [])
    with shard(training_set) as shards:
        for epoch in range(epochs + 1):
            n_train, train_loss, n_val, val_loss, *gradient = shards.total(
                partial(_compute_loss_and_gradient, model)
            )
            if not n_train:
                break
            if epoch:
                curve.train_loss.append(float(train_loss / n_train))
                curve.val_loss.append(float(val_loss / n_val))
            model = model - step_size * np.array(gradient) / n_train
    return curve


def _compute_loss_and_gradient(model: np.ndarray, block: np.ndarray) -> np.ndarray:
    coefficients, intercept = model[:-1], model[-1]
    train_batch, val_batch = ExampleBatch.split(block)
    logits = train_batch.features @ coefficients + intercept
    logit_gradients = train_batch.weights * (sigmoid(logits) - train_batch.labels)
    return np.hstack(
        [
            len(train_batch.labels),
            train_batch.weights @ log_loss(logits, train_batch.labels),
            len(val_batch.labels),
            log_loss(
                val_batch.features @ coefficients + intercept, val_batch.labels
            ).sum(),
            logit_gradients @ train_batch.features,
            logit_gradients.sum(),
        ]
    )
