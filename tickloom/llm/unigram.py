"""A word unigram model with an unbounded vocabulary, the baseline for language-model scores."""

from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    MEGABYTE,
    Batches,
    split_batches_by_bytes,
    list_column,
    lengths_to_offsets,
    row_sums,
)
from tickloom.llm.words import Words
from tickloom.sources.workspace import materialise

MAX_FREQUENT_WORDS = 1 << 19
_COUNT_CHUNK_MEGABYTES = 32


def compute_unigram_scores(
    texts: DataFrame, frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Score every text with a unigram model trained on the rows that are not held out.

    ``texts`` must contain ``doc_id``, ``text`` and ``held_out``. A text's tokens are its words,
    with A-Z lower-cased, plus an end-of-sequence (EOS) token. ``base_score`` is the sum of
    ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over its tokens, where ``c`` is the token's count
    among ``N`` training tokens and ``V`` is the vocabulary size. ``n_known`` counts the tokens
    with ``c > 0``.

    Counts for the ``frequent_words`` most frequent words are broadcast. The rest are looked up
    with a join, as none of them is frequent enough to cause skew.
    """
    training = texts.where(~F.col("held_out"))
    counts = training.select("text").mapInArrow(
        _count_words, "word bigint, count bigint"
    )
    counts = materialise(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    # Safe to collect: a corpus of N words has fewer than sqrt(2 N) distinct counts.
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    frequencies, words_per_frequency = np.array(histogram, np.int64).reshape(-1, 2).T
    n_eos = training.count()
    n_tokens = int(frequencies @ words_per_frequency) + n_eos
    vocab_size = int(words_per_frequency.sum()) + bool(n_eos)

    max_rare_count = int(
        frequencies[np.cumsum(words_per_frequency) > frequent_words].max(initial=0)
    )
    frequent_counts = counts.where(F.col("count") > max_rare_count).toArrow()
    shared = texts.sparkSession.sparkContext.broadcast(
        (
            pd.Index(frequent_counts["word"].to_numpy()),
            np.log10(2.0 * frequent_counts["count"].to_numpy() + 1),
        )
    )
    frequent_scores = texts.mapInArrow(
        partial(_score_frequent_words, shared),
        "doc_id bigint, held_out boolean, n_words bigint, n_frequent bigint, gain double, "
        "rare array<bigint>",
    )
    frequent_scores = materialise(frequent_scores, "frequent-word-scores")
    rare_scores = (
        frequent_scores.select("doc_id", F.explode("rare").alias("word"))
        .join(counts.where(F.col("count") <= max_rare_count), "word")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(2 * F.col("count") + 1)).alias("more"),
        )
    )
    # Each token's score is the out-of-vocabulary log probability plus a gain of log10(2 c + 1).
    oov_log_prob = float(np.log10(0.5 / (n_tokens + 0.5 * (vocab_size + 1))))
    gain = (
        F.col("gain") + F.coalesce("more", F.lit(0.0)) + float(np.log10(2 * n_eos + 1))
    )
    n_known = F.col("n_frequent") + F.coalesce("n_found", F.lit(0)) + min(n_eos, 1)
    return frequent_scores.join(rare_scores, "doc_id", "left").select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        n_known.alias("n_known"),
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        ((F.col("n_words") + 1) * oov_log_prob + gain).alias("base_score"),
    )


def _count_words(batches: Batches) -> Batches:
    hashed_batches = (
        Words(batch["text"]).hashes()
        for batch in split_batches_by_bytes(batches, "text", MEGABYTE)
    )
    while hashes := list(islice(hashed_batches, _COUNT_CHUNK_MEGABYTES)):
        words, counts = np.unique(np.concatenate(hashes), return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _score_frequent_words(shared: Broadcast, batches: Batches) -> Batches:
    index, gains = shared.value
    gains = np.append(gains, 0.0)
    for batch in split_batches_by_bytes(batches, "text", MEGABYTE):
        words = Words(batch["text"])
        hashes = words.hashes().view(np.int64)
        positions = index.get_indexer(hashes)
        rare_offsets = lengths_to_offsets(row_sums(positions < 0, words.offsets))
        yield (
            batch.select(["doc_id", "held_out"])
            .append_column("n_words", pa.array(np.diff(words.offsets)))
            .append_column(
                "n_frequent", pa.array(np.diff(words.offsets - rare_offsets))
            )
            .append_column("gain", pa.array(row_sums(gains[positions], words.offsets)))
            .append_column("rare", list_column(hashes[positions < 0], rare_offsets))
        )
