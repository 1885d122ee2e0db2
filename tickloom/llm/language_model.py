"""Train the attention model on a full corpus and use it to score every document.

Training runs for one epoch. Documents are hash-partitioned by id into shards of bounded size, so
the model depends on the data and not on the cluster. Each round trains its shards in parallel from
the current weights and averages the results. Each round has eight times as many shards as the
previous one, so the number of rounds is logarithmic in the corpus size.
"""

import copy
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    MEGABYTE,
    Batches,
    binary_column,
    split_batches_by_bytes,
    flatten,
)
from tickloom.llm.attention import AttentionModel, AttentionConfig
from tickloom.llm.frames import deduplicate_documents
from tickloom.llm.unigram import compute_unigram_scores
from tickloom.llm.vocabulary import Vocabulary
from tickloom.sources.workspace import materialise

SHARD_TOKENS = 1_500_000
ROUND_GROWTH_FACTOR = 8
# (Batch size in windows, learning rate): small batches from random weights, then stabler updates.
FIRST_ROUND = (32, 0.02)
LATER_ROUNDS = (128, 0.01)


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    config: AttentionConfig = AttentionConfig(),
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    ``held_out`` is a predicate on ``doc_id`` and ``text``; null is treated as false. ``score`` is
    the attention model's log10 probability of the text's ``n_subwords`` tokens, including the
    end-of-text token, and ``perplexity`` is per subword. The word-level columns from
    :func:`compute_unigram_scores` are included as a baseline. An empty text has only the
    end-of-text token. If there is no training data, the model stays untrained.
    """
    texts = deduplicate_documents(docs).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    dtype = np.min_scalar_type(len(vocabulary))

    def tokenise(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", 4 * MEGABYTE):
            token_ids, offsets = vocabulary.encode(batch["text"])
            packed = binary_column(token_ids.astype(dtype), offsets)
            yield batch.drop_columns("text").append_column("ids", packed)

    encoded = texts.mapInArrow(tokenise, "doc_id bigint, held_out boolean, ids binary")
    encoded = materialise(encoded, "subwords")
    train_docs = encoded.where(~F.col("held_out")).drop("held_out")
    counts = _count_subwords(train_docs, dtype, len(vocabulary))
    model = AttentionModel(
        counts, np.append(vocabulary.first_bytes <= ord(" "), True), config
    )
    _train(model, train_docs, dtype, math.ceil(counts.sum() / shard_tokens))

    scores = encoded.mapInArrow(
        partial(_score_batches, model, dtype),
        "doc_id bigint, score double, n_subwords bigint",
    )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_subwords"))
    return (
        compute_unigram_scores(texts)
        .join(scores, "doc_id")
        .withColumn("perplexity", perplexity)
    )


def _count_subwords(
    train_docs: DataFrame, dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Return the frequency of each subword, with the end-of-text count as the last element."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in split_batches_by_bytes(batches, "ids", 4 * MEGABYTE):
            counts += np.bincount(
                flatten(batch["ids"], dtype)[0], minlength=len(counts)
            )
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "value": counts[counts > 0]}
        )

    partial_counts = train_docs.select("ids").mapInArrow(
        count_partition, "place bigint, value bigint"
    )
    return _collect_vector(
        partial_counts.groupBy("place").agg(F.sum("value")), vocab_size + 1
    )


def _train(
    model: AttentionModel, train_docs: DataFrame, dtype: np.dtype, n_shards: int
) -> None:
    sharded = train_docs.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
    )
    start, stop = 0, 1
    while start < n_shards:
        round_shards = sharded.where(F.col("shard").between(start, stop - 1))
        _train_round(
            model, round_shards, dtype, *(LATER_ROUNDS if start else FIRST_ROUND)
        )
        start, stop = stop, stop * ROUND_GROWTH_FACTOR


def _train_round(
    model: AttentionModel,
    shards: DataFrame,
    dtype: np.dtype,
    batch_size: int,
    learning_rate: float,
) -> None:
    initial_weights = model.to_vector()

    def train_shard(shard: pa.Table) -> pa.Table:
        local_model = copy.copy(model)
        local_model.load_vector(initial_weights)
        windows, _ = local_model.windows(
            *flatten(shard.sort_by("doc_id")["ids"], dtype)
        )
        local_model.train(windows, batch_size, learning_rate)
        return pa.table(
            {
                "n_windows": [len(windows)],
                "moves": [local_model.to_vector() - initial_weights],
            }
        )

    mean_deltas = (
        shards.groupBy("shard")
        .applyInArrow(train_shard, "n_windows bigint, moves array<float>")
        .select("n_windows", F.posexplode(F.col("moves").cast("array<double>")))
        .groupBy("pos")
        .agg(F.sum(F.col("col") * F.col("n_windows")) / F.sum("n_windows"))
    )
    model.load_vector(
        initial_weights + _collect_vector(mean_deltas, len(initial_weights))
    )


def _score_batches(model: AttentionModel, dtype: np.dtype, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "ids", MEGABYTE):
        token_ids, offsets = flatten(batch["ids"], dtype)
        scores = model.log10_probabilities(token_ids, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": scores,
                "n_subwords": np.diff(offsets) + 1,
            }
        )


def _collect_vector(entries: DataFrame, length: int) -> np.ndarray:
    """Collect at most ``length`` (index, value) rows into a dense vector on the driver."""
    indices, values = entries.toArrow().columns
    vector = np.zeros(length)
    vector[indices.to_numpy()] = values.to_numpy()
    return vector
