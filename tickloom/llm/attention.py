"""A small causal self-attention language model over subword ids, in NumPy.

A text is read in overlapping windows. The first positions of a window only give context, and the
others are each scored in exactly one window, so every token counts once and none starts cold.

The output is factored: the network predicts the class of the next token, and the token's share of
its class comes from corpus counts. That is a proper distribution over the whole vocabulary at the
cost of a softmax over a few dozen classes, which is what makes whole corpora affordable on CPUs.
"""

from dataclasses import dataclass

import numpy as np

from tickloom.llm.adam import Adam, Weights
from tickloom.llm.arrays import lengths_to_offsets, concat_ranges, row_sums

_SCORING_BATCH_WINDOWS = 64
_LOGIT_LIMIT = 30


@dataclass(frozen=True)
class AttentionConfig:
    """Model hyperparameters. Each window has ``context`` tokens; the last ``stride`` are scored."""

    context: int = 32
    stride: int = 24
    width: int = 16
    key_width: int = 8
    n_classes: int = 64
    # Number of most frequent tokens with dedicated embeddings; the rest share one per class.
    n_embedded: int = 2048


class AttentionModel:
    """A single residual attention layer with a learned relative position bias.

    ``counts`` holds each subword's training count, followed by the end-of-text token's count.
    ``is_word_start`` flags word-initial tokens, which never share a class with other tokens.
    """

    def __init__(
        self,
        counts: np.ndarray,
        is_word_start: np.ndarray,
        shape: AttentionConfig,
        seed: int = 0,
    ):
        self.shape = shape
        self._end = len(counts) - 1
        self._padding = len(counts)
        smoothed_counts = counts + 0.5
        classes = _assign_frequency_classes(counts, is_word_start, shape.n_classes)
        class_totals = np.bincount(classes, smoothed_counts)
        embedding_rows = shape.n_embedded + classes
        frequent_ids = np.argsort(-counts, kind="stable")[: shape.n_embedded]
        embedding_rows[frequent_ids] = np.arange(len(frequent_ids))
        self._rows = np.append(embedding_rows, 0).astype(np.int32)
        self._classes = np.append(classes, 0).astype(np.int32)
        self._log_share = np.append(np.log(smoothed_counts / class_totals[classes]), 0)
        self._distances = np.subtract.outer(*(np.arange(shape.context),) * 2)[
            -shape.stride :
        ]

        rng = np.random.default_rng(seed)
        width = shape.width
        weights = {
            "embeddings": rng.normal(
                0, 0.1, (shape.n_embedded + len(class_totals), width)
            ),
            "query": rng.normal(0, 0.1, (width, shape.key_width)),
            "key": rng.normal(0, 0.1, (width, shape.key_width)),
            "value": rng.normal(0, 0.1, (width, width)),
            "distance_bias": -1.5 * np.log1p(np.abs(np.arange(shape.context) - 1)),
            "output": rng.normal(0, 0.1, (width, len(class_totals))),
            "class_bias": np.log(class_totals / class_totals.mean()),
        }
        self.weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def to_vector(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([value.ravel() for value in self.weights.values()])

    def load_vector(self, vector: np.ndarray) -> None:
        """Load all weights from a flat vector."""
        parts = np.split(
            vector, np.cumsum([value.size for value in self.weights.values()])[:-1]
        )
        self.weights = {
            name: part.reshape(weight.shape).astype(np.float32)
            for (name, weight), part in zip(self.weights.items(), parts, strict=True)
        }

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return windows of ``context + 1`` ids and the window offsets of each text.

        The windows cover each text and its end-of-text token.
        """
        lengths = np.diff(offsets)
        stride = self.shape.stride
        prefix_len = self.shape.context - stride + 1
        n_windows = lengths // stride + 1
        starts = lengths_to_offsets(prefix_len + n_windows * stride)
        padded_ids = np.full(starts[-1], self._padding, np.int32)
        padded_ids[concat_ranges(starts[:-1], np.full(len(lengths), prefix_len))] = (
            self._end
        )
        padded_ids[concat_ranges(starts[:-1] + prefix_len, lengths)] = ids
        padded_ids[starts[:-1] + prefix_len + lengths] = self._end
        window_starts = np.repeat(starts[:-1], n_windows) + stride * concat_ranges(
            0 * lengths, n_windows
        )
        all_windows = np.lib.stride_tricks.sliding_window_view(
            padded_ids, self.shape.context + 1
        )
        return all_windows[window_starts], lengths_to_offsets(n_windows)

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text token."""
        windows, window_offsets = self.windows(ids, offsets)
        batches = np.split(
            windows, range(_SCORING_BATCH_WINDOWS, len(windows), _SCORING_BATCH_WINDOWS)
        )
        window_log_probs = np.concatenate(
            [self._forward(batch)[0].sum(axis=1) for batch in batches]
        )
        return row_sums(window_log_probs, window_offsets) / np.log(10)

    def train(self, windows: np.ndarray, batch_size: int, learning_rate: float) -> None:
        """Train one epoch with Adam, using a seeded shuffle and linear warmup and decay."""
        optimiser = Adam(self.weights)
        order = np.random.default_rng(0).permutation(len(windows))
        for step, start in enumerate(range(0, len(order), batch_size)):
            _, gradients = self.gradients(windows[order[start : start + batch_size]])
            optimiser.step(
                gradients, learning_rate * min((step + 1) / 10, 1 - start / len(order))
            )

    def gradients(self, windows: np.ndarray) -> tuple[float, Weights]:
        """Return the negative log-likelihood of the scored tokens and its gradients."""
        weights = self.weights
        stride = self.shape.stride
        width = self.shape.width
        log_probs, activations = self._forward(windows)
        x, queries, keys, attention, attn_out, hidden, exp_logits, exp_sums = (
            activations
        )
        targets = windows[:, -stride:].ravel()
        loss_mask = (targets != self._padding).astype(x.dtype)
        d_logits = np.multiply(
            exp_logits, (loss_mask / exp_sums)[:, None], out=exp_logits
        )
        d_logits[np.arange(len(targets)), self._classes[targets]] -= loss_mask
        d_window_logits = d_logits.reshape(len(x), stride, -1)
        d_hidden = _rows(d_window_logits @ weights["output"].T.copy())
        d_attn_out = (d_hidden @ weights["value"].T).reshape(-1, stride, width)

        d_scores = d_attn_out @ x.mT.copy()
        d_scores -= np.einsum("bsw,bsw->bs", d_attn_out, attn_out)[:, :, None]
        d_scores *= attention
        d_queries = _rows(d_scores @ keys)
        d_keys = _rows(d_scores.mT @ queries)
        d_x = attention.mT @ d_attn_out
        d_x += (d_keys @ weights["key"].T).reshape(x.shape)
        d_x[:, -stride:] += (d_hidden + d_queries @ weights["query"].T).reshape(
            d_attn_out.shape
        )

        flat_indices = self._rows[windows[:, :-1], None] * width + np.arange(width)
        d_embeddings = np.zeros_like(weights["embeddings"])
        np.add.at(d_embeddings.ravel(), flat_indices.ravel(), d_x.ravel())
        distances_and_grads = (
            np.maximum(self._distances, 0).ravel(),
            d_scores.sum(axis=0).ravel(),
        )
        gradients = {
            "embeddings": d_embeddings,
            "query": _rows(x[:, -stride:]).T @ d_queries,
            "key": _rows(x).T @ d_keys,
            "value": _rows(attn_out).T @ d_hidden,
            "distance_bias": np.bincount(*distances_and_grads),
            "output": (hidden.mT @ d_window_logits).sum(axis=0),
            "class_bias": loss_mask @ d_logits,
        }
        gradients = {
            name: value.astype(x.dtype, copy=False) for name, value in gradients.items()
        }
        return -log_probs.sum(), gradients

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Return token log probabilities (0 for padding) and activations for backpropagation."""
        weights, stride = self.weights, self.shape.stride
        x = weights["embeddings"].take(self._rows[windows[:, :-1]], axis=0)
        query_inputs = _rows(x[:, -stride:])
        queries = (query_inputs @ weights["query"]).reshape(len(x), stride, -1)
        keys = (_rows(x) @ weights["key"]).reshape(*x.shape[:2], -1)
        attention = _exp_in_place(queries @ keys.mT.copy())
        attention *= np.exp(weights["distance_bias"])[self._distances] * (
            self._distances >= 0
        )
        attention /= _row_totals(_rows(attention)).reshape(len(x), stride, 1)
        attn_out = attention @ x
        hidden = (query_inputs + _rows(attn_out) @ weights["value"]).reshape(
            attn_out.shape
        )

        logits = _rows(hidden @ weights["output"])
        logits += weights["class_bias"]
        exp_logits = _exp_in_place(logits)
        exp_sums = _row_totals(exp_logits)
        targets = windows[:, -stride:].ravel()
        class_log_probs = np.log(
            exp_logits[np.arange(len(targets)), self._classes[targets]] / exp_sums
        )
        log_probs = (class_log_probs + self._log_share[targets]) * (
            targets != self._padding
        )
        activations = (
            x,
            queries,
            keys,
            attention,
            attn_out,
            hidden,
            exp_logits,
            exp_sums,
        )
        return log_probs.reshape(-1, stride), activations


def _assign_frequency_classes(
    counts: np.ndarray, is_word_start: np.ndarray, n_classes: int
) -> np.ndarray:
    """Bin tokens into classes of equal damped frequency, so frequent tokens get small classes."""
    classes = np.zeros(len(counts), np.int64)
    n_bins = n_classes // 2
    for token_type in (0, 1):
        tokens = np.flatnonzero(is_word_start == token_type)
        tokens = tokens[np.argsort(-counts[tokens], kind="stable")]
        mass = counts[tokens] ** 0.75 + 1e-3
        bins = ((np.cumsum(mass) - mass) / mass.sum() * n_bins).astype(np.int64)
        classes[tokens] = token_type * n_bins + np.minimum(bins, np.arange(len(tokens)))
    return np.unique(classes, return_inverse=True)[1]


def _rows(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _row_totals(matrix: np.ndarray) -> np.ndarray:
    """Sum rows with a matrix-vector product, several times faster than ``sum`` on short rows."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)
