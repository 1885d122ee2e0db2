"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.errors import require_columns
from tickloom.operators.keyed import last_per_key
from tickloom.sources.tables import get_table_path
from tickloom.sources.workspace import materialise

BROADCAST_IDS_SETTING = "spark.tickloom.corpus.broadcastIds"
MAX_BROADCAST_IDS = 2_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already configures a size.

    Spark's default 64 MB batch is held off-heap by both the executor and its Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def count_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def select_id_and_text(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, casting the latter to strings."""
    require_columns("documents", docs.columns, ["doc_id", "text", *extra_columns])
    set_default_arrow_batch_size(docs.sparkSession)
    string_columns = (F.col(name).cast("string") for name in extra_columns)
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty(), *string_columns)


def deduplicate_documents(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply :func:`select_id_and_text` and deduplicate by ``doc_id``."""
    return deduplicate_by_key(
        select_id_and_text(docs, *extra_columns), "doc_id", "text", *extra_columns
    )


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Drop rows with a null key and keep the last row per key, ordered by ``order_by``.

    Duplicate keys are detected from the key column alone, and only their rows are shuffled.
    """
    df = df.where(F.col(key).isNotNull())
    duplicate_keys = df.select(key).groupBy(key).count().where("count > 1").select(key)
    duplicate_keys = materialise(duplicate_keys, "repeated-ids")
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys)
    duplicate_rows = df.join(duplicate_keys, key, "left_semi").select(
        F.struct("*").alias("row")
    )
    deduplicated = last_per_key(
        duplicate_rows, [f"row.{key}"], [f"row.{name}" for name in order_by]
    )
    unique_rows = df.join(duplicate_keys, df[key] == duplicate_keys[key], "left_anti")
    return unique_rows.unionByName(deduplicated.select("row.*"))


def materialise_and_release(df: DataFrame, label: str) -> DataFrame:
    """Materialise the result of a large shuffle and clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialise(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialised table of ids and numbers, and add a broadcast hint if it is small.

    Broadcasting avoids shuffling document text. Larger tables use a sort-merge join.
    """
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_IDS_SETTING, str(MAX_BROADCAST_IDS))
    )
    return F.broadcast(df) if df.count() <= max_rows else df.hint("shuffle_merge")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``, preserving all columns of ``docs``."""
    excluded_ids = broadcast_if_small(
        materialise(excluded.select("doc_id"), "unwanted-ids")
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
