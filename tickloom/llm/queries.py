"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe, secret_scan
from tickloom.llm.embedding_dedup import group_similar_embeddings
from tickloom.llm.frames import read_corpus_table
from tickloom.llm.jaccard import similarity_classes
from tickloom.llm.language_model import score_documents
from tickloom.llm.mixing import assign_cyclic_weights, plan_mix
from tickloom.llm.quality import judge_quality
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity
from tickloom.llm.vocabulary import Vocabulary

# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (3, 1, 2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on 80% of the corpus."""
    return score_documents(
        _read_documents(spark, data_dir), Vocabulary(), held_out=_assign_fold(5) == 1
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.encode(
        _read_documents(spark, data_dir), Vocabulary(), decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels from classifier training."""
    held_out = _assign_fold(4) == 2
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    return score_toxicity(_read_documents(spark, data_dir), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with Jaccard similarity >= 0.85 on four-word shingles."""
    return similarity_classes(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using its source as the host."""
    return judge_quality(_read_documents(spark, data_dir)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix 1.5 times the size of the corpus."""
    docs = _read_documents(spark, data_dir)
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.5, max_epochs=2
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, digest of pattern spans and full span list."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    pattern_spans = F.filter(
        "spans", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing duplicate substrings of at least 100 bytes."""
    lengths = F.transform("spans", lambda span: span["end"] - span["start"])
    return remove_repeats(_read_documents(spark, data_dir), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings with cosine similarity >= 0.9."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
