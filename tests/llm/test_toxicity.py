"""Tests for the CNN toxicity classifier and threshold calibration. All toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.gradients import assert_gradients_match
from tickloom.llm import text_cnn
from tickloom.llm.toxicity import calibrate_thresholds, drop_toxic, score_toxicity
from tickloom.sources.tables import create_literal_df

TOXIC_WORDS = ["Zzyrk", "vrrox,", "blyxx"]


def make_text_with_phrases(seed, phrases):
    rng = random.Random(seed)
    parts = generate_text(seed, 20 + seed % 60).split()
    for phrase in phrases:
        parts.insert(rng.randrange(len(parts)), phrase)
    return " ".join(parts)


def make_text_for_label(is_toxic, seed):
    return make_text_with_phrases(
        seed, random.Random(seed).choices(TOXIC_WORDS, k=2 * is_toxic)
    )


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model():
    labels = np.arange(200) % 5 == 0
    return text_cnn.fit(
        pa.array([make_text_for_label(t, n) for n, t in enumerate(labels)]), labels, 0.2
    )


def test_gradients_match_finite_differences():
    texts = pa.array([make_text_for_label(n % 2, n) for n in range(60)])
    labels = np.arange(60) % 2 == 1
    cnn = text_cnn.TextCnn(
        *text_cnn._select_feature_hashes(texts, labels), np.random.default_rng(0)
    )
    cnn.weights["filter_bias"] += 0.1
    assert_gradients_match(cnn, lambda: cnn.gradients(*cnn.look_up(texts), labels, 0.3))


def test_detects_toxic_words_at_end_of_long_text(model):
    long_text = generate_text("long", 60_000)
    clean_score, toxic_score = model.scores(
        pa.array([long_text, f"{long_text} zzyrk blyxx"])
    )
    assert clean_score < 0.3 < toxic_score


def test_batch_scores_match_individual_scores(model):
    texts = ["zzyrk", "", generate_text("a", 9000), "blyxx", generate_text("b", 5)]
    individual_scores = [model.scores(pa.array([text]))[0] for text in texts]
    assert model.scores(pa.array(texts)) == pytest.approx(individual_scores, rel=1e-4)


def test_wider_filters_learn_toxic_phrase_of_benign_words():
    labels = np.arange(1300) % 2 == 0
    phrases = {True: ["turnip head"], False: ["turnip an", "be head"]}
    texts = pa.array(
        [
            make_text_with_phrases(n, phrases[is_toxic])
            for n, is_toxic in enumerate(labels)
        ]
    )
    scores = text_cnn.fit(texts[:1000], labels[:1000], 0.5).scores(texts[1000:])
    assert ((scores >= 0.5) == labels[1000:]).mean() > 0.95


def test_drops_only_toxic_documents_including_unlabelled_ones(spark, no_broadcasts):
    docs = documents(
        spark,
        [*(make_text_for_label(n % 5 == 0, n) for n in range(500)), *EDGE_CASE_TEXTS],
    )
    label_rows = [(n, int(n % 5 == 0)) for n in range(350)]
    label_rows += [*label_rows[:9], (400, None), (None, 1), (999, 1)]
    filtered_df = drop_toxic(docs, make_labels_df(spark, label_rows))
    assert filtered_df.columns == docs.columns
    expected = {n for n in range(500 + len(EDGE_CASE_TEXTS)) if n % 5 or n >= 500}
    assert collect_by_key(filtered_df, "doc_id").keys() == expected


def test_training_sample_respects_size_limits(spark, monkeypatch):
    captured_args, original_fit = [], text_cnn.fit
    monkeypatch.setattr(
        text_cnn, "fit", lambda *args: captured_args.extend(args) or original_fit(*args)
    )
    docs = documents(spark, ["zzyrk " * 50 if n % 2 else "fine" for n in range(200)])
    score_toxicity(
        docs, make_labels_df(spark, [(n, n % 2) for n in range(200)]), 40, 2000
    )
    assert (captured_args[1].sum(), (~captured_args[1]).sum()) == (1000 // 300, 20)


def test_no_documents_are_rejected_without_labels(spark):
    scored_df = score_toxicity(
        documents(spark, ["zzyrk", None]), make_labels_df(spark, [])
    )
    assert [row.rejected for row in scored_df.collect()] == [False, False]


def test_thresholds_are_calibrated_per_language(spark):
    scores = {1: (0.62, 0.9), 2: (0.02, 0.12), 3: (0.1, 0.9)}
    rows = [
        (lang, bool(toxic), pair[toxic])
        for lang, pair in scores.items()
        for toxic in (0, 1)
    ]
    low_support_rows = [(4, False, 0.7), (4, True, 1.0)]
    scored_df = create_literal_df(
        spark,
        rows * 20 + low_support_rows,
        "language bigint, toxic boolean, score double",
    )
    assert dict(calibrate_thresholds(scored_df).collect()) == {1: 0.65, 2: 0.1, 3: 0.3}
