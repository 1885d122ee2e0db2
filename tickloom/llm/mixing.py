"""Mix sources to target weights with exact word counts, using only built-in DataFrame functions.

Each source's documents are ordered by a seeded hash and sampled in that order until the source's
word budget is exhausted, wrapping around for further epochs. A source's running word count is a
distributed prefix sum: for n documents, the key range is split into about sqrt(n) slices, so each
slice and the list of slice totals both fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.errors import require_columns
from tickloom.llm.frames import (
    broadcast_if_small,
    deduplicate_by_key,
    deduplicate_documents,
)
from tickloom.llm.words import SPACE_PATTERN, word_count
from tickloom.sources.workspace import materialise


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words to sample from each document.

    A budget of ``share`` times the corpus word count is split across sources by their ``weight`` in
    ``weights``. Each ``target`` is capped at ``max_epochs`` times its ``source_size``, and the
    excess is redistributed by weight. A source contributes exactly its rounded target, so one of
    its documents may be truncated. ``size`` is a document's word count, and ``taken`` is the number
    of words sampled from it across all epochs. The result is deterministic for a given seed.

    Null is treated as a separate source. Sources without a positive weight contribute nothing; if
    a source has several weights, the maximum is used. Null or blank texts have size 0 and are
    never sampled.
    """
    require_columns("weights", weights.columns, ["source", "weight"])
    doc_sizes = deduplicate_documents(docs, "source").select(
        "doc_id",
        _source_key(),
        word_count("text").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11).alias("key"),
    )
    doc_sizes = materialise(doc_sizes, "document-sizes")
    weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("source_key")
        .agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.sqrt(F.count("*"))).alias("n_slices"),
        )
        .join(weights, "source_key", "left")
        .withColumn("weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)))
    )
    sources = materialise(sources, "sources")
    sources = sources.withColumn(
        "target", _allocate_target_words(sources, share, max_epochs)
    )

    df = doc_sizes.join(broadcast_if_small(sources), "source_key")
    df = df.withColumn("slice", F.floor(F.col("key") / 2**53 * F.col("n_slices")))
    df = _with_exclusive_prefix_sum(
        df, F.col("size"), ["source_key"], ["key", "doc_id"]
    )
    budget = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.greatest(
        F.least(budget % epoch_size - F.col("before"), "size"), F.lit(0)
    )
    sampled_words = (
        F.call_function("div", budget, epoch_size) * F.col("size") + partial_epoch_words
    )
    return df.select(
        "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, with the columns of ``docs`` and one row per sampled copy.

    Copies keep the document's id. A partial copy is truncated after its last sampled word.
    """
    sampled = plan.where("taken > 0").select("doc_id", "size", "taken")
    sampled = broadcast_if_small(materialise(sampled, "mix"))
    unique_docs = deduplicate_by_key(docs, "doc_id", "text", "source").select(
        "doc_id", F.struct("*").alias("row")
    )
    remaining = F.explode(F.sequence("taken", F.lit(1), -F.col("size"))).alias(
        "remaining"
    )
    copies = unique_docs.join(sampled, "doc_id").select("row", "size", remaining)
    words_with_whitespace = F.split(
        "row.text", f"(?<!{SPACE_PATTERN}|^)(?={SPACE_PATTERN})"
    )
    truncated_text = F.array_join(
        F.slice(words_with_whitespace, 1, F.col("remaining").cast("int")), ""
    )
    text = F.when(F.col("remaining") < F.col("size"), truncated_text).otherwise(
        F.col("row.text")
    )
    return copies.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""
    sort_order = F.asc_nulls_last("source")
    partitioned = docs.select("source").distinct().repartitionByRange(sort_order)
    partitioned = materialise(
        partitioned.withColumn("slice", F.spark_partition_id()), "source-ranges"
    )
    weight_index = (F.col("before") % len(weights)).cast("int")
    indexed = _with_exclusive_prefix_sum(partitioned, F.lit(1), [], [sort_order])
    return indexed.select("source", F.lit(list(weights))[weight_index].alias("weight"))


def _source_key() -> Column:
    """Hash ``source`` into a join key that is never null and has a fixed size for broadcasting."""
    return F.xxhash64(F.col("source").cast("string")).alias("source_key")


def _allocate_target_words(
    sources: DataFrame, share: float, max_epochs: float
) -> Column:
    """Allocate the word budget by weight, iteratively redistributing capped sources' excess."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_uncapped = weight * words_per_weight < cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(~is_uncapped, cap)),
            F.sum(F.when(is_uncapped, weight)),
        ).first()
        if not uncapped_weight:
            break
        next_words_per_weight = (
            share * total_words - (capped_words or 0)
        ) / uncapped_weight
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return F.least(cap, weight * words_per_weight)


def _with_exclusive_prefix_sum(
    df: DataFrame,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the preceding slices and rows in each group."""

    def sum_preceding(
        column: Column, keys: Sequence[str], sort_keys: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    slice_keys = [*group_by, "slice"]
    slice_totals = df.groupBy(slice_keys).agg(F.sum(value).alias("total"))
    offsets = slice_totals.select(
        *slice_keys, sum_preceding(F.col("total"), group_by, ["slice"]).alias("offset")
    )
    prefix_sum = F.col("offset") + sum_preceding(value, slice_keys, order_by)
    return df.join(offsets, slice_keys).withColumn("before", prefix_sum).drop("offset")
