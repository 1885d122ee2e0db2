"""Tests for attention model computation and training, and for the unigram baseline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.llm.brute_force import expected_unigram_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.gradients import assert_gradients_match
from tickloom.llm.arrays import lengths_to_offsets
from tickloom.llm.attention import AttentionModel, AttentionConfig
from tickloom.llm.frames import select_id_and_text
from tickloom.llm.language_model import score_documents
from tickloom.llm.unigram import compute_unigram_scores

VOCAB_SIZE = 20
SMALL_CONFIG = AttentionConfig(context=8, stride=5, n_classes=8, n_embedded=12)


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    untrained = AttentionModel(
        rng.integers(0, 99, VOCAB_SIZE + 1), np.arange(VOCAB_SIZE + 1) % 2, SMALL_CONFIG
    )
    untrained.load_vector(rng.normal(0, 0.4, len(untrained.to_vector())))
    return untrained


def test_gradients_match_finite_differences(model):
    windows, _ = model.windows(np.arange(30) * 7 % VOCAB_SIZE, np.array([0, 0, 13, 30]))
    assert_gradients_match(model, lambda: model.gradients(windows))


def test_overlapping_windows_score_each_token_and_eos_once(model):
    lengths = [0, 1, 4, 5, 6, 23]
    ids = np.arange(sum(lengths)) % VOCAB_SIZE
    windows, offsets = model.windows(ids, lengths_to_offsets(lengths))
    sequences = np.split(ids, np.cumsum(lengths)[:-1])
    for sequence, sequence_windows in zip(
        sequences, np.split(windows, offsets[1:-1]), strict=True
    ):
        scored = sequence_windows[:, -SMALL_CONFIG.stride :].ravel()
        assert scored[scored <= VOCAB_SIZE].tolist() == [*sequence, VOCAB_SIZE]
        assert (
            sequence_windows[1:, : -SMALL_CONFIG.stride]
            == sequence_windows[:-1, SMALL_CONFIG.stride :]
        ).all()


def test_predictions_are_normalized_and_causal(model):
    windows = np.tile(np.arange(SMALL_CONFIG.context + 1), (VOCAB_SIZE + 1, 1))
    windows[:, -2] = np.arange(VOCAB_SIZE + 1)
    log_probabilities, _ = model._forward(windows)
    assert np.exp(log_probabilities[:, -2]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probabilities[:, :-2], axis=0).max() < 1e-5
    assert np.ptp(log_probabilities[:, -1]) > 0.1


def test_attention_learns_to_copy_token_from_three_positions_back():
    rng = np.random.default_rng(1)
    copy_model = AttentionModel(
        np.full(9, 100), np.arange(9) % 2, AttentionConfig(n_classes=18)
    )

    def make_periodic_sequences(n):
        return np.tile(rng.integers(0, 8, (n, 3)), 16).ravel(), np.arange(n + 1) * 48

    copy_model.train(copy_model.windows(*make_periodic_sequences(3000))[0], 32, 0.03)
    loss_per_token = (
        -copy_model.log10_probabilities(*make_periodic_sequences(50)).mean() / 49
    )
    assert 10**loss_per_token < 3


def test_unigram_scores_match_brute_force_for_frequent_and_rare_words(
    spark, no_broadcasts
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 60) for n in range(30)),
        "x" * 39_999 + "y",
    ]
    docs = select_id_and_text(documents(spark, texts)).withColumn(
        "held_out", F.col("doc_id") % 3 == 0
    )
    expected = expected_unigram_scores(
        dict(enumerate(texts)), set(range(0, len(texts), 3))
    )
    assert_same_rows(
        collect_rows(compute_unigram_scores(docs, frequent_words=25)), expected
    )


def test_held_out_text_has_lower_perplexity_than_reversed_regardless_of_partitioning(
    spark, vocabulary, setting
):
    texts = [generate_text(n, 250) for n in range(200)]
    docs = documents(
        spark, [*texts, *(text[::-1] for text in texts[190:]), *EDGE_CASE_TEXTS]
    )

    def collect_scores(df):
        scored_df = score_documents(
            df, vocabulary, F.col("doc_id") >= 190, shard_tokens=40_000
        )
        return collect_by_key(scored_df, "doc_id")

    actual = collect_scores(docs)
    assert all(
        2 * actual[n]["perplexity"] < actual[n + 10]["perplexity"]
        for n in range(190, 200)
    )
    assert all(-np.inf < row["score"] < 0 for row in actual.values())
    assert actual[210]["n_subwords"] == actual[210]["n_tokens"] == 1

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    repartitioned = collect_scores(docs.repartition(5))
    assert all(
        repartitioned[n]["score"] == pytest.approx(actual[n]["score"], rel=1e-4)
        for n in actual
    )


def test_scores_are_finite_when_all_documents_are_held_out(spark, vocabulary):
    (row,) = collect_rows(
        score_documents(documents(spark, ["some text"]), vocabulary, F.lit(True))
    )
    assert (row["train_tokens"], row["n_known"], row["base_score"]) == (0, 0, 0.0)
    assert -np.inf < row["score"] < 0
