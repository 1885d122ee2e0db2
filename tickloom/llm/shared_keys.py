"""Find duplicates in a large collection of hashed keys.

A corpus yields hundreds of keys per document and most are unique. They are shuffled as packed
records, one binary value per batch and bucket, and only the shared ones become Spark rows.

To prevent hot keys from skewing a bucket, counts are pre-aggregated per batch. The record with the
smallest document id goes to the key's bucket with the batch's count for that key. The remaining
duplicates are distributed evenly across buckets.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import Batches, binary_column, flatten, mix, run_offsets
from tickloom.llm.frames import materialise_and_release

BUCKET_RECORDS = 100_000

_RECORD_DTYPE = np.dtype(
    [("key", "u8"), ("detail", "i8"), ("doc_id", "i8"), ("count", "i8")]
)
_SHARED_KEYS_SCHEMA = "key bigint, doc_id bigint, detail bigint, count bigint, first_id bigint, leads boolean"


class KeyOccurrences(NamedTuple):
    """Occurrences of uniformly distributed 64-bit keys, each with a caller-defined integer."""

    key: np.ndarray
    doc_id: np.ndarray
    detail: np.ndarray


KeySource = Callable[[Batches], Iterator[KeyOccurrences]]


def find_shared_occurrences(
    docs: DataFrame, extract_keys: KeySource, n_keys: float
) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``detail`` for every occurrence of a duplicated key.

    ``count`` is the key's total number of occurrences and ``first_id`` its smallest document id.
    ``n_keys`` estimates the number of occurrences of all keys and is only used to size the buckets.
    """
    n_buckets = max(math.ceil(n_keys / BUCKET_RECORDS), 1)

    def pack(batches: Batches) -> Batches:
        return (
            _pack(keys, n_buckets) for keys in extract_keys(batches) if len(keys.key)
        )

    packed = docs.mapInArrow(pack, "bucket bigint, records binary")
    shared = packed.groupBy("bucket").applyInArrow(
        _find_shared_keys, _SHARED_KEYS_SCHEMA
    )
    shared = materialise_and_release(shared, "shared-keys")
    totals = shared.where("leads").select("key", "count", "first_id")
    duplicates = (
        shared.where("count = 0").select("key", "doc_id", "detail").join(totals, "key")
    )
    return shared.where(F.col("count") > 0).drop("leads").unionByName(duplicates)


def _pack(keys: KeyOccurrences, n_buckets: int) -> pa.RecordBatch:
    id_order = np.argsort(keys.doc_id, kind="stable")
    keys = KeyOccurrences(*(column[id_order] for column in keys))
    order = np.argsort(keys.key)
    runs = run_offsets(keys.key[order])
    count = np.zeros(len(order), np.int64)
    count[np.minimum.reduceat(order, runs[:-1])] = np.diff(runs)
    salted_keys = mix(keys.key + np.arange(len(order), dtype=np.uint64))
    bucket = (np.where(count > 0, keys.key, salted_keys) >> 32) * n_buckets >> 32
    bucket = bucket.astype(np.min_scalar_type(n_buckets))

    records = np.empty(len(order), _RECORD_DTYPE)
    records["key"], records["doc_id"], records["detail"], records["count"] = (
        *keys,
        count,
    )
    order = np.argsort(bucket, kind="stable")
    runs = run_offsets(bucket[order])
    buckets = bucket[order[runs[:-1]]].astype(np.int64)
    return pa.record_batch(
        {"bucket": buckets, "records": binary_column(records.take(order), runs)}
    )


def _find_shared_keys(bucket: pa.Table) -> pa.Table:
    """Return the records in a bucket whose key occurs more than once.

    Within-batch duplicates pass through with a count of 0. For each key that has such duplicates,
    ``leads`` flags the one record that supplies their totals in the subsequent join.
    """
    records, _ = flatten(bucket["records"], _RECORD_DTYPE)
    duplicates = records[records["count"] == 0]
    counted = records[records["count"] > 0]
    counted = counted.take(np.argsort(counted["key"]))
    runs = run_offsets(counted["key"])
    starts, sizes = runs[:-1], np.diff(runs)
    totals = np.add.reduceat(counted["count"], starts)
    first_ids = np.minimum.reduceat(counted["doc_id"], starts)
    is_representative = np.zeros(len(counted), bool)
    is_representative[starts[totals > sizes]] = True
    is_shared = np.repeat(totals > 1, sizes)

    def filter_and_pad(column: np.ndarray) -> np.ndarray:
        return np.pad(column[is_shared], (0, len(duplicates)))

    shared = np.concatenate([counted[is_shared], duplicates])
    return pa.table(
        {
            "key": shared["key"].astype(np.int64),
            "doc_id": shared["doc_id"].copy(),
            "detail": shared["detail"].copy(),
            "count": filter_and_pad(np.repeat(totals, sizes)),
            "first_id": filter_and_pad(np.repeat(first_ids, sizes)),
            "leads": filter_and_pad(is_representative),
        }
    )
