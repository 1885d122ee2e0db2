"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources.workspace import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to its ``component_id``, the component's minimum id. Roots are omitted.

    ``edges`` is a materialised table of ``id`` and ``parent``, with ``parent < id``. The number of
    iterations is logarithmic in component size. Each iteration computes minima, which Spark
    partially aggregates before the shuffle, and joins against one row per id, which lets Spark
    split skewed partitions. High-degree nodes therefore do not bottleneck on a single task.
    """
    while True:
        min_parents = materialise(_find_min_parents(edges), "parents")
        if _has_converged(min_parents):
            return min_parents.select("id", F.col("lowest").alias("component_id"))
        edges = materialise(
            _large_star(_small_star(edges, min_parents), min_parents), "edges"
        )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    min_parent = F.min("parent")
    max_parent = F.max("parent")
    return edges.groupBy("id").agg(
        min_parent.alias("lowest"), (min_parent < max_parent).alias("has_several")
    )


def _has_converged(min_parents: DataFrame) -> bool:
    """Check whether the graph is a star forest: each id has one parent, which is a root."""
    if not min_parents.where("has_several").isEmpty():
        return False
    parents = min_parents.select(F.col("lowest").alias("id"))
    return parents.join(min_parents, "id", "left_semi").count() == 0


def _small_star(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("id")).otherwise(
        F.col("parent")
    )
    return edges.join(min_parents, "id").select(
        child.alias("id"), F.col("lowest").alias("parent")
    )


def _large_star(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    grandparents = min_parents.select(F.col("id").alias("parent"), "lowest")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select(
        "id", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()
