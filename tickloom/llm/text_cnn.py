"""A convolutional text classifier (Kim, 2014) in NumPy.

A word's embedding is the sum of the embeddings of its full-word hash and its prefix hashes, so the
model generalises to unseen inflections of known words. Filters of several widths are convolved over
the whole text, followed by k-max pooling. The score is therefore independent of text length, and
a single matching word contributes less than several.
"""

from collections.abc import Iterator
from itertools import pairwise
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.adam import Adam, Weights
from tickloom.llm.arrays import (
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    offsets_to_row_indices,
)
from tickloom.llm.words import WHITE_SPACE, Words

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
POOLING_TOP_K = 3
EMBEDDING_DIM = 8
STEM_BYTES = (4, 6)
# Only the most predictive and the most frequent hashes get an embedding. All others embed as zero.
TELLING_HASHES = 50_000
FREQUENT_HASHES = 10_000
FREQUENT_FROM = 50
# Z-score for the Wilson lower bound on a hash's positive rate.
WILSON_Z_SCORE = 3
# Maximum number of occurrences of a hash counted per text.
MAX_COUNTED_REPEATS = 4

BATCH_TEXTS = 32
EPOCHS = 2
FEWEST_STEPS = 300
LEARNING_RATE = 0.01
# Embeddings are stored scaled up by this factor and scaled down in the forward pass. This lowers
# their effective learning rate relative to the filters and avoids overfitting to individual texts.
EMBEDDING_DAMPING = 10

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_CHUNK_BYTES = 1 << 18


class TextCnn:
    """Text CNN with embeddings for the given hashes, convolution filters and a logistic output.

    The first embedding dimension is initialised from ``feature_scores``, which measure how
    strongly each hash predicts the positive class.
    """

    def __init__(
        self, hashes: np.ndarray, feature_scores: np.ndarray, rng: np.random.Generator
    ):
        self._hashes = pd.Index(hashes)
        widths = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
        self._in_width = (
            np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM)
            < EMBEDDING_DIM * widths[:, None]
        )
        embeddings = rng.normal(0, 0.02, (len(hashes) + 1, EMBEDDING_DIM))
        embeddings[1:, 0], embeddings[0] = 4 * feature_scores, 0
        filters = rng.normal(0, 0.2, self._in_width.shape) * self._in_width
        filters[::FILTERS_PER_WIDTH, 0] = 1
        weights = {
            "embeddings": embeddings * EMBEDDING_DAMPING,
            "filters": filters,
            "filter_bias": np.zeros(len(widths)),
            "output": rng.normal(0, 0.05, (len(widths), POOLING_TOP_K)),
            "bias": np.zeros(1),
        }
        self.weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text."""
        pooled = [
            self._pool(*self.look_up(texts[chunk])) for chunk in _iter_chunks(texts)
        ]
        return _sigmoid(self._head(np.concatenate(pooled))[1].astype(np.float64))

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's embedding ids, zero-padded around every text, and the text offsets."""
        words = Words(texts, WHITE_SPACE + punctuation)
        n_words = np.diff(words.offsets)
        offsets = lengths_to_offsets(n_words + 2 * (_MAX_KERNEL_WIDTH - 1))
        embedding_ids = np.zeros((1 + len(STEM_BYTES), offsets[-1]), np.uint16)
        positions = concat_ranges(offsets[:-1] + _MAX_KERNEL_WIDTH - 1, n_words)
        for ids, hashes in zip(
            embedding_ids, _hash_words_and_stems(words), strict=True
        ):
            ids[positions] = self._hashes.get_indexer(hashes) + 1
        return embedding_ids, offsets

    def gradients(
        self,
        embedding_ids: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        logit_shift: float = 0.0,
    ) -> tuple[float, Weights]:
        """Return a batch's mean log loss and gradients, adding ``logit_shift`` to every logit."""
        weights = self.weights
        windows = self._windows(embedding_ids)
        feature_maps = weights["filters"] @ windows
        top_indices = np.array(
            [
                start + _top_k_indices(feature_maps[:, start:end])
                for start, end in pairwise(offsets)
            ]
        )
        hidden, logits = self._head(
            feature_maps[np.arange(len(feature_maps))[:, None], top_indices]
        )
        grad_logits = ((_sigmoid(logits + logit_shift) - labels) / len(labels)).astype(
            logits.dtype
        )
        grad_pooled = grad_logits[:, None, None] * weights["output"] * (hidden > 0)

        grad_words = (grad_pooled[..., None] * weights["filters"][:, None]).reshape(
            -1, EMBEDDING_DIM
        )
        positions = np.minimum(
            top_indices[..., None] + np.arange(_MAX_KERNEL_WIDTH),
            embedding_ids.shape[1] - 1,
        ).ravel()
        grad_embeddings = np.zeros_like(weights["embeddings"])
        for ids in embedding_ids[:, positions]:
            np.add.at(
                grad_embeddings, ids[ids > 0], grad_words[ids > 0] / EMBEDDING_DAMPING
            )
        loss = np.logaddexp(0, np.where(labels, -1, 1) * (logits + logit_shift)).mean()
        return loss, {
            "embeddings": grad_embeddings,
            "filters": np.einsum("tfk,wtfk->fw", grad_pooled, windows[:, top_indices])
            * self._in_width,
            "filter_bias": grad_pooled.sum(axis=(0, 2)),
            "output": np.tensordot(grad_logits, hidden, 1),
            "bias": grad_logits.sum(keepdims=True),
        }

    def _windows(self, embedding_ids: np.ndarray) -> np.ndarray:
        """Build the im2col matrix: each column stacks the embeddings of one window of words."""
        embedded = sum(
            self.weights["embeddings"].take(ids, axis=0) for ids in embedding_ids
        )
        padded = np.zeros(
            (EMBEDDING_DIM, len(embedded) + _MAX_KERNEL_WIDTH), embedded.dtype
        )
        np.divide(embedded.T, EMBEDDING_DAMPING, out=padded[:, : len(embedded)])
        return np.concatenate(
            [
                padded[:, offset : offset + len(embedded)]
                for offset in range(_MAX_KERNEL_WIDTH)
            ]
        )

    def _pool(
        self, embedding_ids: np.ndarray, offsets: np.ndarray, step: int = 8192
    ) -> np.ndarray:
        """Apply convolution and k-max pooling per text, processing ``step`` words at a time."""
        pooled = np.full(
            (len(offsets) - 1, len(self._in_width), POOLING_TOP_K), -np.inf, np.float32
        )
        for start in range(0, offsets[-1], step):
            windows = self._windows(
                embedding_ids[:, start : start + step + _MAX_KERNEL_WIDTH]
            )[:, :step]
            feature_maps = self.weights["filters"] @ windows
            chunk_offsets = (offsets - start).clip(0, step)
            for i in np.flatnonzero(np.diff(chunk_offsets)):
                candidates = np.hstack(
                    [
                        pooled[i],
                        feature_maps[:, chunk_offsets[i] : chunk_offsets[i + 1]],
                    ]
                )
                pooled[i] = np.sort(candidates)[:, -POOLING_TOP_K:]
        return pooled

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["filter_bias"][:, None], 0)
        return (
            hidden,
            np.tensordot(hidden, self.weights["output"]) + self.weights["bias"],
        )


def fit(texts: pa.Array, labels: np.ndarray, prior: float, seed: int = 0) -> TextCnn:
    """Train on texts with boolean labels, for a population whose positive rate is ``prior``.

    If either class has no examples, the model predicts ``prior`` for every text.
    """
    rng = np.random.default_rng(seed)
    log_odds = np.log(prior / (1 - prior))
    if labels.all() or not labels.any():
        model = TextCnn(np.empty(0, np.uint64), np.empty(0), rng)
        model.weights["bias"][:] = log_odds
        return model

    model = TextCnn(*_select_feature_hashes(texts, labels), rng)
    model.weights["bias"][:] = log_odds
    logit_shift = float(np.log(labels.mean() / (1 - labels.mean())) - log_odds)
    examples = []
    for chunk in _iter_chunks(texts):
        embedding_ids, offsets = model.look_up(texts[chunk])
        examples += np.split(embedding_ids, offsets[1:-1], axis=1)
    optimiser = Adam(model.weights)
    n_steps = max(FEWEST_STEPS, EPOCHS * len(texts) // BATCH_TEXTS)
    for step in range(n_steps):
        batch_indices = rng.integers(len(texts), size=BATCH_TEXTS)
        batch = [examples[i] for i in batch_indices]
        offsets = lengths_to_offsets(
            [embedding_ids.shape[1] for embedding_ids in batch]
        )
        _, gradients = model.gradients(
            np.hstack(batch), offsets, labels[batch_indices], logit_shift
        )
        optimiser.step(gradients, LEARNING_RATE * min(1, 2 - 2 * step / n_steps))
    return model


def _select_feature_hashes(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes to embed and their feature scores.

    A score measures how far the Wilson lower bound on the positive rate of a hash's occurrences
    exceeds the base rate.
    """
    hashes, n_occurrences, n_positive = _count_hashes(texts, labels)
    margin = WILSON_Z_SCORE * np.sqrt(
        n_positive * (1 - n_positive / n_occurrences) + WILSON_Z_SCORE**2 / 4
    )
    lower_bound = (n_positive + WILSON_Z_SCORE**2 / 2 - margin) / (
        n_occurrences + WILSON_Z_SCORE**2
    )
    feature_scores = np.maximum(lower_bound - labels.mean(), 0) / (1 - labels.mean())

    predictive = np.argsort(-feature_scores, kind="stable")[:TELLING_HASHES]
    frequent = np.argsort(-n_occurrences, kind="stable")[:FREQUENT_HASHES]
    selected = np.union1d(
        predictive[feature_scores[predictive] > 0],
        frequent[n_occurrences[frequent] >= FREQUENT_FROM],
    )
    return hashes[selected], feature_scores[selected]


def _count_hashes(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return hashes found in at least two texts, with their total and positive-class counts."""
    counts = []
    for chunk in _iter_chunks(texts):
        words = Words(texts[chunk], WHITE_SPACE + punctuation)
        text_indices = np.tile(
            offsets_to_row_indices(words.offsets), 1 + len(STEM_BYTES)
        )
        codes, hashes = pd.factorize(np.concatenate(_hash_words_and_stems(words)))
        pairs, pair_counts = np.unique(
            text_indices * len(hashes) + codes, return_counts=True
        )
        (text_indices, codes), capped_counts = np.divmod(
            pairs, len(hashes)
        ), pair_counts.clip(max=MAX_COUNTED_REPEATS)
        weights = None, capped_counts, capped_counts * labels[chunk][text_indices]
        counts.append(
            [
                hashes,
                *(np.bincount(codes, weight).astype(np.int32) for weight in weights),
            ]
        )
    hashes, *columns = map(np.concatenate, zip(*counts, strict=True))
    codes, hashes = pd.factorize(hashes)
    n_texts, n_occurrences, n_positive = (
        np.bincount(codes, column) for column in columns
    )
    return hashes[n_texts > 1], n_occurrences[n_texts > 1], n_positive[n_texts > 1]


def _top_k_indices(feature_maps: np.ndarray) -> np.ndarray:
    """Return the indices of each row's top-k values, in ascending order of value."""
    remaining, indices = feature_maps.copy(), []
    for _ in range(POOLING_TOP_K):
        indices.insert(0, remaining.argmax(axis=1))
        remaining[np.arange(len(remaining)), indices[0]] = -np.inf
    return np.stack(indices, axis=1)


def _hash_words_and_stems(words: Words) -> list[np.ndarray]:
    return [words.hashes(), *(words.stem_hashes(n) + n for n in STEM_BYTES)]


def _iter_chunks(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, _CHUNK_BYTES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
