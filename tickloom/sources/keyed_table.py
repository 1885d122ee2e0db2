"""Keyed tables on plain Parquet, which has no native ``MERGE``.

Every write, including the initial load, writes its rows once and then commits them atomically
(see :mod:`tickloom.sources.commit_log`). A merge rewrites the partitions affected by the source
rows. An append rewrites nothing, except when compacting small appends into larger ones.

A table supports one writer at a time. A merge evaluates the source more than once, first to find
the affected partitions, so the source must be deterministic.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.errors import InputError
from tickloom.operators.keyed import first_per_key, last_per_key
from tickloom.sources.commit_log import DATA, PART, CommitLog, Version
from tickloom.sources.files import FileSystemClient
from tickloom.sources.partitions import build_partitioned_writer
from tickloom.sources.tables import create_literal_df
from tickloom.sources.workspace import register_scratch_dir

# Up to this many partitions, every task can write a file to each; rebalancing is not worth a shuffle.
SMALL_PARTITION_COUNT = 4
# This many appends of one generation are compacted into one of the next, so write amplification
# is logarithmic in the number of appends.
APPENDS_PER_COMPACTION = 8
# Broadcast source keys up to this size to avoid shuffling the target rows.
BROADCAST_KEY_BYTES = 16 << 20

# Sentinel partition for the rows replaced by a merge; no committed version references it.
_REPLACED = -1

PartitionManifest = dict[str, dict[str, int]]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key columns and partition ID expression.

    The partition ID is a calendar period or a hash bucket, so it has low cardinality, and it is the
    same for all versions of a key. A table with a ``newest`` column is merge-on-read: changes are
    appended, and readers get the row with the greatest value in that column for each key.
    """

    schema: str
    key: tuple[str, ...]
    partition: Callable[[], Column] | None = None
    newest: str | None = None


def hash_partitioner(*columns: str, buckets: int) -> Callable[[], Column]:
    """Return a hash partitioning function for keys without a time component."""
    return lambda: F.pmod(F.xxhash64(*columns), F.lit(buckets))


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a job's output table, whether keyed or plain Parquet."""
    version = CommitLog(FileSystemClient(spark), path).latest()
    return (
        _rows(spark, path, version).drop(PART) if version else spark.read.parquet(path)
    )


class KeyedTable:
    """A keyed Parquet table, created empty if it does not exist."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.path = path
        self.layout = layout
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._files.make_folder(path)
        self._log = CommitLog(self._files, path)

    def read(self, parts: Callable[[Column], Column] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by a predicate on the partition ID."""
        df = _rows(self._spark, self.path, self._version())
        return (df.where(parts(F.col(PART))) if parts else df).drop(PART)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that the rows of ``df`` map to."""
        version = self._version()
        return self._read_parts(version, self._parts_of(df) if version.parts else [])

    def upsert(self, source_df: DataFrame, prefer: Sequence[Column] = ()) -> DataFrame:
        """Insert new keys and overwrite all columns of existing keys, even with nulls.

        Duplicate keys resolve to the first row ordered by ``prefer``; without an ordering,
        duplicate source keys fail the merge. The existing row is ranked too, with nulls for
        columns outside the table schema, and source rows take precedence on ties.

        Returns the matched target rows as they were before the merge, retained as scratch data.
        """
        key_columns = self.layout.key

        def resolve_conflicts(matched_df: DataFrame) -> DataFrame:
            if not prefer:
                row_count = F.count("*").over(Window.partitionBy(*key_columns))
                unique_check = F.assert_true(
                    row_count == 1, f"new rows repeat a key of {self.path}"
                )
                return source_df.withColumn("_unique", unique_check).where(
                    F.col("_unique").isNull()
                )
            combined_df = matched_df.withColumn("_stored", F.lit(True)).unionByName(
                source_df.withColumn("_stored", F.lit(False)), allowMissingColumns=True
            )
            return first_per_key(combined_df, key_columns, [*prefer, "_stored"])

        return self._merge(source_df, resolve_conflicts)

    def upsert_last(self, source_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Like :meth:`upsert`, but always keep the last source row per key by ``order_by``."""
        return self._merge(
            source_df, lambda _: last_per_key(source_df, self.layout.key, order_by)
        )

    def accumulate(
        self,
        batch_df: DataFrame,
        aggregations: Mapping[str, Callable[[str], Column]],
        batch_id: int,
    ) -> None:
        """Merge a micro-batch into the running aggregates per key, exactly once.

        ``aggregations`` maps each column to ``F.sum``, ``F.min`` or ``F.max``. Each stored row
        records the last ``batch_id`` applied to it, so replaying a batch is idempotent.
        """
        key_columns = list(self.layout.key)
        agg_exprs = [
            agg_fn(column).alias(column) for column, agg_fn in aggregations.items()
        ]
        batch_agg_df = batch_df.groupBy(*key_columns).agg(*agg_exprs)
        stale_batch_error = F.raise_error(
            f"{self.path} is ahead of its stream; was the checkpoint replaced?"
        )
        last_batch = F.col("batch_id")
        is_applied = F.when(last_batch > batch_id, stale_batch_error).otherwise(
            last_batch == batch_id
        )

        def merge_aggregates(matched_df: DataFrame) -> DataFrame:
            pending_df = batch_agg_df.join(
                matched_df.where(is_applied), key_columns, "left_anti"
            )
            combined_df = matched_df.unionByName(
                pending_df.withColumn("batch_id", F.lit(batch_id))
            )
            return combined_df.groupBy(*key_columns).agg(
                *agg_exprs, F.max("batch_id").alias("batch_id")
            )

        self._merge(batch_df, merge_aggregates)

    def insert_new(self, df: DataFrame) -> None:
        """Append the rows whose key is not in the table yet. Input keys must be unique."""
        self.append(df.join(self.read_around(df), list(self.layout.key), "left_anti"))

    def append(self, df: DataFrame) -> None:
        """Append ``df``, evaluated once, without checking existing keys, then compact as needed."""
        version = self._commit(
            self._version(), self._write(self._shaped(df)), dropped={}
        )
        generation = 0
        while to_compact := _find_partitions_to_compact(version.parts, generation):
            generation += 1
            compacted_df = _rows(
                self._spark, self.path, replace(version, parts=to_compact)
            )
            version = self._commit(
                version, self._write(compacted_df, generation), dropped=to_compact
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, without deduplicating keys."""
        version = self._version()
        self._commit(version, self._write(self._shaped(df)), dropped=version.parts)

    def _merge(
        self, source_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite the affected partitions, copying unmatched target rows without a sort."""
        version = self._version()
        key_columns = list(self.layout.key)
        source_parts = self._parts_of(source_df) if version.parts else {}
        affected_parts = {
            part: version.parts[part] for part in source_parts if part in version.parts
        }
        target_df = self._read_parts(version, affected_parts)
        if affected_parts:
            keys_df = (
                source_df.select(key_columns)
                .distinct()
                .withColumn("_matched", F.lit(True))
            )
            join_hint = (
                "broadcast"
                if sum(source_parts.values()) <= BROADCAST_KEY_BYTES
                else "shuffle_hash"
            )
            target_df = target_df.join(keys_df.hint(join_hint), key_columns, "left")
            existing_df = self._shaped(target_df, F.when(F.col("_matched"), _REPLACED))
            merged_df = existing_df.union(
                self._shaped(merge_fn(target_df.where("_matched").drop("_matched")))
            )
        else:
            merged_df = self._shaped(merge_fn(target_df))

        manifest = self._write(
            merged_df, gather=not 0 < len(source_parts) <= SMALL_PARTITION_COUNT
        )
        preimage = replace(
            version, parts={str(_REPLACED): manifest.pop(str(_REPLACED), {})}
        )
        self._commit(version, manifest, dropped=affected_parts)
        for directory in preimage.folders():
            register_scratch_dir(f"{self.path}/{directory}")
        return self._read_parts(preimage, preimage.parts)

    def _write(
        self, df: DataFrame, generation: int = 0, gather: bool = True
    ) -> PartitionManifest:
        write_id = uuid.uuid4().hex
        write_dir = f"{self.path}/{DATA}/write={write_id}"
        gather = gather and self.layout.partition is not None
        (
            build_partitioned_writer(df, PART) if gather else df.write.partitionBy(PART)
        ).parquet(write_dir)
        partition_paths = self._files.matching(f"{write_dir}/{PART}=*")
        return {
            path.rpartition("=")[2]: {write_id: generation} for path in partition_paths
        }

    def _commit(
        self, version: Version, added: PartitionManifest, dropped: PartitionManifest
    ) -> Version:
        parts = {}
        for part in sorted(version.parts.keys() | added.keys()):
            writes = version.parts.get(part, {}) | added.get(part, {})
            if active := {
                write_id: gen
                for write_id, gen in writes.items()
                if write_id not in dropped.get(part, ())
            }:
                parts[part] = active
        self._log.publish(
            next_version := replace(version, parts=parts), previous=version
        )
        return next_version

    def _version(self) -> Version:
        latest_version = self._log.latest()
        if not latest_version and self._files.count(f"{self.path}/{PART}=*"):
            raise InputError(
                f"{self.path} holds rows but no commits; load them into a new table"
            )
        schema = self.layout.schema
        key_columns = list(self.layout.key)
        order_column = self.layout.newest
        return Version(
            schema,
            key_columns,
            order_column,
            latest_version.parts if latest_version else {},
        )

    def _parts_of(self, df: DataFrame) -> dict[str, int]:
        """Return the estimated size in bytes of the keys in ``df``, per table partition."""
        string_keys = [
            name
            for name, dtype in df.select(*self.layout.key).dtypes
            if dtype == "string"
        ]
        key_bytes = F.octet_length(F.concat_ws("", *string_keys)) + 16 * len(
            self.layout.key
        )
        sizes_df = df.groupBy(self._partition()).agg(F.sum(key_bytes))
        return {str(part): size for part, size in sizes_df.collect()}

    def _read_parts(self, version: Version, parts: Collection[str]) -> DataFrame:
        selected_parts = {
            part: writes for part, writes in version.parts.items() if part in parts
        }
        return _rows(
            self._spark, self.path, replace(version, parts=selected_parts)
        ).drop(PART)

    def _partition(self, *overrides: Column) -> Column:
        partition_exprs = [self.layout.partition()] if self.layout.partition else []
        return (
            F.coalesce(*overrides, *partition_exprs, F.lit(0))
            .cast("bigint")
            .alias(PART)
        )

    def _shaped(self, df: DataFrame, *partition_overrides: Column) -> DataFrame:
        fields = StructType.fromDDL(self.layout.schema).fields
        columns = (F.col(field.name).cast(field.dataType) for field in fields)
        return df.select(*columns, self._partition(*partition_overrides))


def _rows(spark: SparkSession, path: str, version: Version) -> DataFrame:
    schema = f"{version.schema}, {PART} bigint"
    partition_paths = [f"{path}/{directory}" for directory in sorted(version.folders())]
    if not partition_paths:
        return create_literal_df(spark, [], schema)
    reader = spark.read.schema(f"{schema}, write string").option(
        "basePath", f"{path}/{DATA}"
    )
    df = reader.parquet(*partition_paths).drop("write")
    return (
        last_per_key(df, [PART, *version.key], [version.newest])
        if version.newest
        else df
    )


def _find_partitions_to_compact(
    parts: PartitionManifest, generation: int
) -> PartitionManifest:
    return {
        part: {
            write_id: generation
            for write_id, gen in writes.items()
            if gen == generation
        }
        for part, writes in parts.items()
        if Counter(writes.values())[generation] >= APPENDS_PER_COMPACTION
    }
