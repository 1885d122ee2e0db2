"""Top-N selection per key and lookup joins that tolerate key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.sources.workspace import materialise

BROADCAST_ROWS_SETTING = "spark.tickloom.lookup.broadcastRows"
MAX_BROADCAST_ROWS = 250_000
BROADCAST_BYTES_SETTING = "spark.tickloom.lookup.broadcastBytes"
MAX_BROADCAST_BYTES = 128 << 20
MAX_HOT_KEYS = 10_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, keeping each row intact, including nulls.

    Spark applies the rank filter within each input partition before the shuffle, so even a
    heavily skewed key shuffles at most ``n`` rows per partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the top ``n`` rows per key by descending ``order`` (last write wins for ``n=1``)."""
    return first_per_key(df, keys, [F.desc(column) for column in order], n)


def join_lookup(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Inner-join a lookup table that has one row per key, such as one model per symbol.

    The lookup is materialised once and broadcast if it fits the size limits. Otherwise only its
    rows for the hot keys are broadcast; the remaining, unskewed keys use a shuffle join.
    """
    join_keys = list(keys)
    lookup = materialise(lookup, "lookup")
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS))
    )
    if _is_broadcastable(lookup, max_rows):
        return df.join(F.broadcast(lookup), join_keys)

    key_counts = df.groupBy(join_keys).count().orderBy(F.desc("count"), *join_keys)
    hot_keys = broadcast_if_small(
        key_counts.limit(min(MAX_HOT_KEYS, max_rows)).select(join_keys), "hot-keys"
    )
    hot_joined = df.join(
        broadcast_if_small(lookup.join(hot_keys, join_keys, "left_semi"), "hot-lookup"),
        join_keys,
    )
    return hot_joined.unionByName(
        df.join(hot_keys, join_keys, "left_anti").join(lookup, join_keys)
    )


def broadcast_if_small(df: DataFrame, label: str) -> DataFrame:
    """Materialise one side of a join and add a broadcast hint if it fits the byte limit.

    Larger inputs use a sort-merge join, where Spark splits the other side's skewed partitions.
    """
    materialised = materialise(df, label)
    return (
        F.broadcast(materialised)
        if _is_broadcastable(materialised)
        else materialised.hint("shuffle_merge")
    )


def _is_broadcastable(df: DataFrame, max_rows: float = math.inf) -> bool:
    """Check the broadcast limits, sizing rows as JSON since compressed files can be far smaller."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(MAX_BROADCAST_BYTES))
    )
    row_bytes = F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    n_rows, n_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return n_rows <= max_rows and (n_bytes or 0) <= max_bytes
