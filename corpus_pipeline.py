"""Five-stage pipeline that turns raw documents into tokenised training data.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared storage and
read back as the next stage's input, so losing an executor recomputes at most part of one stage.
All stages but the last preserve their input columns. Null and empty texts pass through the first
three stages and are dropped during mixing because they contain no words.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe
from tickloom.llm.frames import deduplicate_by_key, read_corpus_table
from tickloom.llm.jaccard import drop_near_duplicates
from tickloom.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tickloom.llm.queries import SOURCE_WEIGHTS
from tickloom.llm.secret_scan import redact_secrets
from tickloom.llm.toxicity import drop_toxic
from tickloom.llm.vocabulary import Vocabulary
from tickloom.sources.workspace import tidying_up, new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a null id or flagged as toxic by a classifier trained on ``labels``."""
    return drop_toxic(docs, read_corpus_table(spark, sf_dir, "labels"))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id, then keep the first document of each near-duplicate group."""
    return drop_near_duplicates(
        deduplicate_by_key(docs, "doc_id", "text"), shingle_words=5, threshold=0.8
    )


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping all rows."""
    return _recompute_n_chars(redact_secrets(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, repeat and truncate documents so each source has its target share of words."""
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.5, max_epochs=2
    )
    return _recompute_n_chars(apply_mix(docs, plan))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, decoded ``text`` and ``n_tokens`` for each row."""
    encoded = bpe.encode(docs, Vocabulary(), decoded=True)
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("bpe", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return the materialised final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        with tidying_up(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
