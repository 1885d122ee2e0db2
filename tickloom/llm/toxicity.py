"""Toxicity scoring and filtering of documents, with thresholds calibrated per language."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.errors import require_columns
from tickloom.llm import text_cnn
from tickloom.llm.arrays import MEGABYTE, Batches, release_free_memory
from tickloom.llm.frames import (
    broadcast_if_small,
    deduplicate_documents,
    exclude_documents,
)
from tickloom.sources.workspace import materialise

SAMPLE_DOCUMENTS = 20_000
SAMPLE_BYTES = 24 * MEGABYTE
# Labelled documents are split into this many folds; one is held out to calibrate the thresholds.
CALIBRATION_FOLDS = 5
# Fallback threshold for languages with too few calibration documents in either class.
DEFAULT_THRESHOLD = 0.3
MIN_CALIBRATION_DOCUMENTS = 20
_THRESHOLD_STEPS = 20


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``score``, per-language ``threshold`` and ``rejected`` for each document.

    ``labels`` must contain ``doc_id`` and ``toxic``. Null labels and labels for unknown documents
    are ignored, and conflicting labels resolve to toxic. The classifier is trained on untruncated
    labelled texts, capped by ``sample_documents`` and ``sample_bytes``, with half of each limit
    per class. Scores depend only on the text, and empty texts are scored too. A null language forms
    its own group. If either class has no examples, all texts get the same score; if there are no
    examples at all, no document is rejected.
    """
    require_columns("labels", labels.columns, ["doc_id", "toxic"])
    texts = deduplicate_documents(docs, "lang")
    doc_labels = (
        labels.select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    is_calibration = (
        F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(CALIBRATION_FOLDS))
        == 0
    )
    model = _fit_classifier(
        texts, doc_labels.where(~is_calibration), sample_documents, sample_bytes
    )
    release_free_memory()

    def score_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            scores = pa.array(model.scores(batch["text"]))
            yield batch.drop_columns("text").append_column("score", scores)

    keyed_texts = texts.select("doc_id", "text", F.xxhash64("lang").alias("language"))
    scored = keyed_texts.mapInArrow(
        score_batches, "doc_id bigint, language bigint, score double"
    )
    scored = materialise(scored, "toxicity-scores")
    thresholds = calibrate_thresholds(
        scored.join(doc_labels.where(is_calibration), "doc_id")
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return scored.join(
        broadcast_if_small(materialise(thresholds, "thresholds")), "language", "left"
    ).select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter out documents rejected as toxic and rows with a null ``doc_id``."""
    rejected = score_toxicity(docs, labels).where("rejected")
    return exclude_documents(docs.where(F.col("doc_id").isNotNull()), rejected)


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the ``threshold`` on ``score`` that maximises F1 for ``toxic``, per ``language``.

    Ties are broken by distance from the default threshold, then by the lower threshold.
    """
    counts = scored.groupBy(
        "language", "toxic", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    ).count()
    is_toxic = F.col("toxic")
    is_flagged = F.col("step") >= F.col("tried")

    def count_where(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    candidates = (
        counts.withColumn(
            "tried", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("language", "tried")
        .agg(
            F.try_divide(
                2 * count_where(is_toxic & is_flagged),
                count_where(is_toxic) + count_where(is_flagged),
            ).alias("f1"),
            F.least(count_where(is_toxic), count_where(~is_toxic)).alias(
                "n_of_rarer_label"
            ),
        )
        .where(F.col("n_of_rarer_label") >= MIN_CALIBRATION_DOCUMENTS)
    )
    threshold = F.col("tried") / _THRESHOLD_STEPS
    sort_key = F.struct(
        -F.col("f1"), F.round(F.abs(threshold - DEFAULT_THRESHOLD), 6), "tried"
    )
    return candidates.groupBy("language").agg(
        F.min_by(threshold, sort_key).alias("threshold")
    )


def _fit_classifier(
    texts: DataFrame, doc_labels: DataFrame, sample_documents: int, sample_bytes: int
) -> text_cnn.TextCnn:
    sizes = texts.select("doc_id", F.octet_length("text").alias("n_bytes")).join(
        doc_labels, "doc_id"
    )
    sizes = materialise(sizes, "labelled-sizes")
    n_toxic, n_labelled = sizes.agg(F.count_if("toxic"), F.count("*")).first()

    random_order = [F.xxhash64("doc_id"), F.col("doc_id")]
    eligible = sizes.where(F.col("n_bytes") <= sample_bytes / 2)
    toxic, non_toxic = (
        eligible.where(class_filter).orderBy(random_order).limit(sample_documents // 2)
        for class_filter in (F.col("toxic"), ~F.col("toxic"))
    )
    sampled_labels = (
        toxic.unionByName(non_toxic)
        .withColumn(
            "sum",
            F.sum("n_bytes").over(Window.partitionBy("toxic").orderBy(random_order)),
        )
        .where(F.col("sum") <= sample_bytes / 2)
        .select("doc_id", "toxic")
    )
    sample = (
        texts.drop("lang")
        .join(F.broadcast(sampled_labels), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    is_toxic = np.array(sample["toxic"], bool)
    return text_cnn.fit(
        sample["text"].combine_chunks(), is_toxic, (n_toxic + 0.1) / (n_labelled + 1)
    )
