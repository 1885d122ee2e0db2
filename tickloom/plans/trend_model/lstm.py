"""Mini-batch forward and backward passes of the trend network: two LSTM layers and one output."""

from dataclasses import dataclass

import numpy as np

from tickloom.plans.trend_model.epochs import ExampleBatch, log_loss, sigmoid

# Scoring uses about 50 kB per sequence, so large inputs are processed in batches of this size.
SCORING_BATCH_SIZE = 256


@dataclass(frozen=True)
class LstmNetwork:
    """The network architecture. Weights are one flat vector, easy to average across shards.

    Each layer is one matrix mapping ``[input, previous hidden state, 1]`` to its input, forget and
    output gates and its candidate value. ``penalty`` is the L2 coefficient for the input weights.
    """

    inputs: int
    units: int = 50
    dropout: float = 0.4
    penalty: float = 0.02

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Return Glorot-uniform weights, with the forget gate biases initialised to 1."""
        matrices = [
            rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape))
            for shape in self._shapes
        ]
        for matrix in matrices:
            matrix[-1] = 0
            matrix[-1, self.units : 2 * self.units] = 1
        return np.concatenate([matrix.ravel() for matrix in matrices])

    def logits(self, weights: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Compute the log odds of a price rise for each flattened sequence."""
        *layers, head = self._matrices(weights)
        logits = []
        for batch in np.split(
            features, range(SCORING_BATCH_SIZE, len(features), SCORING_BATCH_SIZE)
        ):
            activations = self._by_step(batch, weights)
            for layer in layers:
                activations, _ = _forward_layer(layer, activations)
            logits.append(activations[-1] @ head[:-1, 0] + head[-1, 0])
        return np.concatenate(logits)

    def loss_and_gradient(
        self, weights: np.ndarray, batch: ExampleBatch, rng: np.random.Generator
    ) -> tuple[float, np.ndarray]:
        """Compute the batch's weighted mean loss and gradient, with dropout and the L2 penalty."""
        *layers, head = self._matrices(weights)
        activations = self._by_step(batch.features, weights)
        layer_caches = []
        for layer in layers:
            activations, cache = _forward_layer(layer, activations)
            keep_mask = (rng.random(activations.shape) >= self.dropout).astype(
                weights.dtype
            )
            dropout_mask = keep_mask / (1 - self.dropout)
            activations = activations * dropout_mask
            layer_caches.append((layer, cache, dropout_mask))

        logits = activations[-1] @ head[:-1, 0] + head[-1, 0]
        loss = np.mean(batch.weights * log_loss(logits, batch.labels))
        d_logits = batch.weights * (sigmoid(logits) - batch.labels) / len(logits)
        gradients = [np.append(d_logits @ activations[-1], d_logits.sum())]
        d_activations = np.zeros_like(activations)
        d_activations[-1] = np.outer(d_logits, head[:-1])
        for layer, cache, dropout_mask in reversed(layer_caches):
            d_activations, gradient = _backward_layer(
                layer, cache, d_activations * dropout_mask
            )
            input_weights = layer[: d_activations.shape[-1]]
            loss += self.penalty * np.vdot(input_weights, input_weights)
            gradient[: len(input_weights)] += 2 * self.penalty * input_weights
            gradients.insert(0, gradient.ravel())
        return loss, np.concatenate(gradients, dtype=weights.dtype)

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        units = self.units
        return [
            (self.inputs + units + 1, 4 * units),
            (2 * units + 1, 4 * units),
            (units + 1, 1),
        ]

    def _matrices(self, weights: np.ndarray) -> list[np.ndarray]:
        end_offsets = np.cumsum([rows * columns for rows, columns in self._shapes])
        return list(map(np.reshape, np.split(weights, end_offsets[:-1]), self._shapes))

    def _by_step(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        shape = len(features), features.shape[1] // self.inputs, self.inputs
        return features.reshape(shape).swapaxes(0, 1).astype(weights.dtype)


def _forward_layer(
    layer: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, list[tuple]]:
    """Return the layer's output at every time step and the values cached for backpropagation."""
    units = layer.shape[1] // 4
    hidden = cell = np.zeros((inputs.shape[1], units), layer.dtype)
    bias_input = np.ones((inputs.shape[1], 1), layer.dtype)
    outputs, cache = [], []
    for step_input in inputs:
        concat_input = np.concatenate([step_input, hidden, bias_input], axis=1)
        preactivation = concat_input @ layer
        gates = sigmoid(preactivation[:, :-units])
        candidate = np.tanh(preactivation[:, -units:])
        input_gate = gates[:, :units]
        forget_gate = gates[:, units:-units]
        output_gate = gates[:, -units:]
        previous_cell = cell
        cell = forget_gate * cell + input_gate * candidate
        cell_tanh = np.tanh(cell)
        hidden = output_gate * cell_tanh
        outputs.append(hidden)
        cache.append((concat_input, gates, candidate, previous_cell, cell_tanh))
    return np.stack(outputs), cache


def _backward_layer(
    layer: np.ndarray, cache: list[tuple], d_outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time and return the gradients of the layer's inputs and weights."""
    units = layer.shape[1] // 4
    d_hidden_next = d_cell = 0
    d_inputs, d_preactivations = [], []
    for step, d_output in zip(reversed(cache), d_outputs[::-1], strict=True):
        _, gates, candidate, previous_cell, cell_tanh = step
        input_gate = gates[:, :units]
        forget_gate = gates[:, units:-units]
        output_gate = gates[:, -units:]
        d_output = d_output + d_hidden_next
        d_cell = d_cell + d_output * output_gate * (1 - cell_tanh**2)
        d_gates = np.hstack(
            [d_cell * candidate, d_cell * previous_cell, d_output * cell_tanh]
        )
        d_preactivation = np.hstack(
            [d_gates * gates * (1 - gates), d_cell * input_gate * (1 - candidate**2)]
        )
        d_concat_input = d_preactivation @ layer[:-1].T
        d_hidden_next = d_concat_input[:, -units:]
        d_cell = d_cell * forget_gate
        d_inputs.insert(0, d_concat_input[:, :-units])
        d_preactivations.insert(0, d_preactivation)
    return np.stack(d_inputs), np.vstack([step[0] for step in cache]).T @ np.vstack(
        d_preactivations
    )
