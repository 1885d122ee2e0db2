"""Iterative computation over training data cached on the executors."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 512
# Above this task count, partial sums are combined in an extra stage before the driver collects.
DIRECT_SUM_TASKS = 64


class ShardedMatrix:
    """Numeric rows hash-partitioned into shards of about ``shard_rows``, each cached as a matrix.

    Use as a context manager. Rows are assigned and sorted by a hash of their unique ``key``, so
    shards depend only on the data, not on ``n_tasks``, the core count or the Arrow batch size.
    A shard lost to an executor failure is recomputed identically.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        values: Column,
        shard_rows: int = SHARD_ROWS,
        n_tasks: int | None = None,
    ):
        n_shards = max(math.ceil(df.count() / shard_rows), 1)
        self._n_tasks = n_tasks or min(
            n_shards, df.sparkSession.sparkContext.defaultParallelism
        )
        self._blocks = (
            df.select(F.xxhash64(*key), values.cast("array<double>"))
            .toDF("place", "values")
            .withColumn("shard", F.pmod("place", F.lit(n_shards)))
            .groupBy("shard")
            .applyInArrow(_pack, "n_rows bigint, numbers binary")
            .repartition(self._n_tasks)
        )

    def __enter__(self) -> Self:
        self._blocks.persist()
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def total(self, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``measure`` to each shard's matrix and sum the resulting vectors."""

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield _to_vector_batch(sum(map(measure, _deserialise_matrices(batch))))

        partial_sums = self._blocks.mapInArrow(compute_partial_sums, "vector binary")
        if self._n_tasks > DIRECT_SUM_TASKS:
            partial_sums = partial_sums.repartition(
                math.isqrt(self._n_tasks)
            ).mapInArrow(_sum_vectors, "vector binary")
        return sum(np.frombuffer(row.vector) for row in partial_sums.collect())


def _pack(shard: pa.Table) -> pa.Table:
    flat_values = shard.sort_by("place")["values"].combine_chunks().flatten().to_numpy()
    return pa.table({"n_rows": [len(shard)], "numbers": [flat_values.tobytes()]})


def _deserialise_matrices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for n_rows, matrix_bytes in zip(batch["n_rows"], batch["numbers"], strict=True):
        yield np.frombuffer(matrix_bytes.as_py()).reshape(n_rows.as_py(), -1)


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield _to_vector_batch(
            sum(np.frombuffer(vector.as_py()) for vector in batch["vector"])
        )


def _to_vector_batch(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"vector": [vector.astype(np.float64).tobytes()]})
