"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

A ledger is a directory of immutable batches. Each batch stores signed entries (+1 for a document's
new count, -1 to retract a replaced or deleted count) and a snapshot of the totals after applying
them. No text is tokenised twice, and a commit shuffles only the documents it changes.

A batch becomes visible once its commit marker is written, so partial output from an interrupted
commit is never read. Commits are idempotent by batch id. Concurrent writers are not supported.
"""

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.errors import require_columns
from tickloom.llm.arrays import MEGABYTE, Batches, split_batches_by_bytes
from tickloom.llm.frames import broadcast_if_small, select_id_and_text
from tickloom.llm.vocabulary import Vocabulary
from tickloom.operators.keyed import first_per_key
from tickloom.sources.files import FileSystemClient
from tickloom.sources.tables import create_literal_df
from tickloom.sources.workspace import materialise, tidying_up

GROUP = ("source", "lang", "tokenizer")
CHANGES_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
)
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)
ENTRIES_SCHEMA = f"doc_id bigint, {TOTALS_SCHEMA}"


def counted(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count each document's tokens and return upsert changes. Null text has zero tokens."""

    def count_tokens(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", 4 * MEGABYTE):
            _, offsets = vocabulary.encode(batch["text"])
            yield (
                batch.drop_columns("text")
                .append_column("tokenizer", pa.repeat(vocabulary.name, len(batch)))
                .append_column("n_tokens", pa.array(np.diff(offsets)))
            )

    return select_id_and_text(docs, "source", "lang").mapInArrow(
        count_tokens, CHANGES_SCHEMA
    )


def build_delete_changes(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Build changes that delete these ``doc_id`` values from one tokenizer version's totals."""
    null_string = F.lit(None).cast("string")
    columns = {
        "source": null_string,
        "lang": null_string,
        "tokenizer": F.lit(tokenizer),
    }
    return docs.select("doc_id").withColumns(
        {**columns, "n_tokens": null_string.cast("bigint")}
    )


class TokenLedger:
    """Incrementally maintained token totals for a corpus, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = FileSystemClient(spark)

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per non-empty group, including null keys."""
        return self._read(self._committed()[-1:], "totals", TOTALS_SCHEMA)

    def commit(self, changes: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch of changes and return True, or return False if its id is already committed.

        The signature is compatible with ``foreachBatch``. A change upserts a document's source,
        language and count for one tokenizer; a null ``n_tokens`` deletes it. Deletes of unknown
        documents and changes with a null ``doc_id`` are ignored. When a batch has several changes
        for one key, a delete takes precedence, followed by the greatest count, source and language.
        """
        committed_batches = self._committed()
        digest = hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
        if any(batch_name.split("-")[1] == digest for batch_name in committed_batches):
            return False
        batch_name = f"{len(committed_batches):012}-{digest}-{uuid.uuid4().hex}"
        with tidying_up(self._spark):
            self._entries(changes, committed_batches).write.parquet(
                self._folder(batch_name, "entries")
            )
        deltas = self._read([batch_name], "entries", ENTRIES_SCHEMA).drop("doc_id")
        totals = _aggregate_net_totals(
            deltas.unionByName(
                self._read(committed_batches[-1:], "totals", TOTALS_SCHEMA)
            ),
            *GROUP,
        )
        totals.write.parquet(self._folder(batch_name, "totals"))
        self._files.write_line(
            f"{self._path}/commits/{batch_name}.commit", repr(batch_id)
        )
        return True

    def _entries(self, changes: DataFrame, committed_batches: list[str]) -> DataFrame:
        require_columns("changes", changes.columns, ["doc_id", *GROUP, "n_tokens"])
        typed_changes = changes.select(
            F.col("doc_id").cast("bigint"),
            *(F.col(name).cast("string") for name in GROUP),
            F.col("n_tokens").cast("bigint"),
        ).dropna(subset="doc_id")
        precedence = [F.desc_nulls_first("n_tokens"), F.desc("source"), F.desc("lang")]
        deduplicated = materialise(
            first_per_key(typed_changes, ["doc_id", "tokenizer"], precedence), "changes"
        )

        version = F.xxhash64("tokenizer").alias("version")
        changed_keys = broadcast_if_small(deduplicated.select("doc_id", version))
        history = self._read(committed_batches, "entries", ENTRIES_SCHEMA).select(
            "*", version
        )
        current_counts = _aggregate_net_totals(
            history.join(changed_keys, ["doc_id", "version"], "left_semi"),
            "doc_id",
            *GROUP,
        )
        retractions = current_counts.withColumns(
            {name: -F.col(name) for name in ("n_documents", "n_tokens")}
        )
        additions = deduplicated.dropna(subset="n_tokens").withColumn(
            "n_documents", F.lit(1).cast("bigint")
        )
        return retractions.unionByName(additions)

    def _committed(self) -> list[str]:
        markers = self._files.matching(f"{self._path}/commits/*.commit")
        return [marker.rpartition("/")[2].removesuffix(".commit") for marker in markers]

    def _read(self, batches: list[str], table: str, schema: str) -> DataFrame:
        if not batches:
            return create_literal_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *(self._folder(b, table) for b in batches)
        )

    def _folder(self, batch: str, table: str) -> str:
        return f"{self._path}/batches/{batch}/{table}"


def _aggregate_net_totals(entries: DataFrame, *group_keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    return entries.groupBy(*group_keys).agg(*sums).where("n_documents != 0")
