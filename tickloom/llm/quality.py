"""Quality filters: remove boilerplate lines by per-host frequency and flag repetitive documents.

Uses only built-in DataFrame functions. Lines are counted by their 64-bit hashes, and document text
is shuffled only if the cleaned ``text`` column is selected.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import broadcast_if_small, deduplicate_documents
from tickloom.llm.words import WORD_PATTERN, split_words
from tickloom.operators.columns import compute_once
from tickloom.sources.workspace import materialise

SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document-level and line-level quality filters."""

    min_words: int = 50
    max_repeated_percent: int = 50
    # A line is boilerplate if its document frequency within a host exceeds both thresholds.
    max_line_documents: int = 5
    max_line_percent: int = 1
    # A document is rejected if more than this percentage of its words is boilerplate.
    max_removed_percent: int = 50


def judge_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, remove boilerplate lines and flag passing documents as ``kept``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
    duplicate an earlier line) and ``n_repeat_words`` (words in a repeated trigram) are computed on
    the original text. ``base_failed`` flags documents that are too short (including empty ones) or
    too repetitive. ``text`` is the cleaned text; ``n_removed_lines`` and ``n_removed_words`` count
    the removed boilerplate. A document is kept unless it fails the base checks or exceeds
    ``rules.max_removed_percent``.

    Lines are compared by their lowercased words, with every number normalised to 0. Lines without
    words are never removed. ``host`` names the grouping column; null is treated as its own host.
    """
    texts = deduplicate_documents(docs, host).select(
        "doc_id", "text", F.xxhash64(host).alias("host")
    )
    boilerplate = _find_boilerplate(texts, rules)
    n_words = F.col("n_words")
    n_removed_words = F.coalesce("n_removed_words", F.lit(0))
    line_numbers = F.coalesce("removed_lines", F.array().cast("array<int>"))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * n_words
    )
    exceeds_removal_limit = 100 * n_removed_words > rules.max_removed_percent * n_words
    metrics = _compute_metrics(texts)
    return metrics.join(boilerplate, "doc_id", "left").select(
        *metrics.drop("text").columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~exceeds_removal_limit).alias("kept"),
        F.size(line_numbers).cast("bigint").alias("n_removed_lines"),
        n_removed_words.alias("n_removed_words"),
        _remove_lines(F.col("text"), line_numbers).alias("text"),
    )


def _find_boilerplate(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``removed_lines`` and ``n_removed_words`` for each document with boilerplate."""
    numbered_lines = texts.select(
        "doc_id", "host", F.posexplode(_split_lines("text")).alias("line_no", "line")
    )
    normalised_words = split_words(F.regexp_replace(F.lower("line"), "[0-9]+", "0"))
    lines = compute_once(numbered_lines, {"words": normalised_words}).where(
        F.size("words") > 0
    )
    lines = lines.select(
        "doc_id",
        "host",
        "line_no",
        F.xxhash64("host", "words").alias("line"),
        F.size("words").alias("n_words"),
    )
    lines = materialise(lines, "lines")
    host_counts = materialise(
        texts.groupBy("host").agg(F.count("*").alias("n_of_host")), "hosts"
    )
    frequent_lines = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("doc_id").alias("n_documents"))
        .where(F.col("n_documents") > rules.max_line_documents)
        .join(broadcast_if_small(host_counts), "host")
        .where(100 * F.col("n_documents") > rules.max_line_percent * F.col("n_of_host"))
    )
    frequent_lines = broadcast_if_small(
        materialise(frequent_lines.select("line"), "frequent-lines")
    )
    return (
        lines.join(frequent_lines, "line", "left_semi")
        .groupBy("doc_id")
        .agg(
            F.collect_list("line_no").alias("removed_lines"),
            F.sum("n_words").alias("n_removed_words"),
        )
    )


def _compute_metrics(texts: DataFrame) -> DataFrame:
    lines_with_words = F.filter(
        _split_lines("text"), lambda line: line.rlike(WORD_PATTERN)
    )
    df = compute_once(texts, {"words": split_words("text"), "lines": lines_with_words})
    df = compute_once(df, {"mask": _position_mask(F.size("words"))})
    df = compute_once(
        df, {"windows": _sorted_trigram_hashes(F.col("words"), F.col("mask"))}
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(
            F.col("windows"), F.col("words"), F.col("mask")
        ),
    }
    metric_columns = (
        value.cast("bigint").alias(name) for name, value in metrics.items()
    )
    return df.select("doc_id", *metric_columns, "text")


def _position_mask(n_words: Column) -> Column:
    """Return a mask with enough low bits to hold any word position."""
    return (F.pow(2, F.length(F.bin(n_words))) - 1).cast("bigint")


def _sorted_trigram_hashes(words: Column, mask: Column) -> Column:
    """Sort trigram hashes with positions in the low bits; integers sort faster than structs."""

    def pack_trigram(third_word: Column, pos: Column) -> Column:
        return (
            F.xxhash64(words[pos], words[pos + 1], third_word).bitwiseAND(
                F.bitwise_not(mask)
            )
            + pos
        )

    return F.sort_array(F.transform(F.slice(words, 3, F.size(words)), pack_trigram))


def _count_words_in_repeats(trigrams: Column, words: Column, mask: Column) -> Column:
    def are_equal(left: Column, right: Column) -> Column:
        left_pos = left.bitwiseAND(mask)
        right_pos = right.bitwiseAND(mask)
        same_words = (
            words[left_pos + offset] == words[right_pos + offset] for offset in range(3)
        )
        return reduce(and_, same_words, left.bitwiseOR(mask) == right.bitwiseOR(mask))

    def has_duplicate(trigram: Column, index: Column) -> Column:
        return reduce(
            or_,
            (are_equal(trigram, F.get(trigrams, index + offset)) for offset in (-1, 1)),
        )

    def get_positions(trigram: Column) -> Column:
        return F.array(*(trigram.bitwiseAND(mask) + offset for offset in range(3)))

    return F.size(
        F.array_distinct(
            F.flatten(F.transform(F.filter(trigrams, has_duplicate), get_positions))
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Passing the lines through a lambda splits the text once, not once per line.
    return F.transform(F.array(_split_lines(text)), join_remaining_lines)[0]


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")
