"""Error scans over numbered log lines (``log_path``, ``line_no``, ``line_text``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.rolling import next_non_null, previous_non_null
from tickloom.functions.text import truncate_to_bytes, contains_any
from tickloom.operators.series import Series

ERROR_KEYWORDS = ("error", "exception", "traceback")
CONTEXT_KEYWORD = "error"
CONTEXT_LINES = 20
# Space left for the excerpt in a chat message after its heading.
MAX_EXCERPT_BYTES = 1900
BLOCK_SEPARATOR = "--"


def count_errors_per_file(lines: DataFrame) -> DataFrame:
    """Return each file's line count, number of lines with error keywords, and first match."""
    flagged_lines = lines.withColumn(
        "is_match", contains_any(F.col("line_text"), *ERROR_KEYWORDS)
    )
    match = F.when(F.col("is_match"), F.struct("line_no", "line_text"))
    per_file = (
        flagged_lines.select("log_path", match.alias("match"))
        .groupBy("log_path")
        .agg(
            F.count("*").alias("n_lines"),
            F.count("match").alias("n_matches"),
            F.min("match").alias("first"),
        )
    )
    return per_file.select(
        "log_path",
        "n_lines",
        "n_matches",
        F.col("first.line_no").alias("first_line_no"),
        F.col("first.line_text").alias("first_line_text"),
        (F.col("n_matches") > 0).alias("alert"),
    )


def extract_error_context(
    lines: DataFrame, context_size: int = CONTEXT_LINES
) -> DataFrame:
    """Return lines within ``context_size`` line numbers of an error, in numbered blocks."""
    blocks = _get_context_lines(lines, context_size).running_sum(
        "block_no", F.col("starts_block").cast("int")
    )
    return blocks.rows.select(
        "log_path", "line_no", "line_text", "is_match", "block_no"
    )


def build_error_excerpts(
    lines: DataFrame,
    context_size: int = CONTEXT_LINES,
    max_bytes: int = MAX_EXCERPT_BYTES,
) -> DataFrame:
    """Build a context excerpt for each file with errors, truncated to ``max_bytes``.

    Every line is scanned and counted, but only lines starting within the limit are collected.
    """
    separator = f"\n{BLOCK_SEPARATOR}\n"
    prefixed_line = F.concat(
        F.when(F.col("starts_block"), separator).otherwise("\n"), "line_text"
    )
    with_offsets = (
        _get_context_lines(lines, context_size)
        .with_columns({"quoted": prefixed_line})
        .running_sum("bytes_so_far", F.octet_length("quoted"))
    )
    # The first block also has a leading separator, which is excluded from the excerpt.
    end_offset = F.col("bytes_so_far") - len(separator)
    included_line = F.when(
        end_offset - F.octet_length("quoted") < max_bytes, F.struct("line_no", "quoted")
    )
    text = F.array_join(F.sort_array(F.collect_list(included_line))["quoted"], "")
    per_file = with_offsets.rows.groupBy("log_path").agg(
        F.count_if("is_match").alias("n_matches"),
        F.count("*").alias("n_context_lines"),
        F.substring(text, len(separator) + 1, max_bytes).alias("excerpt"),
        (F.max(end_offset) > max_bytes).alias("truncated"),
    )
    return per_file.withColumn(
        "excerpt", truncate_to_bytes(F.col("excerpt"), max_bytes)
    )


def _get_context_lines(lines: DataFrame, context_size: int) -> Series:
    """Return the context lines, flagging the start of each block of consecutive line numbers."""
    flagged_lines = lines.withColumn(
        "is_match", contains_any(F.col("line_text"), CONTEXT_KEYWORD)
    )
    # Line numbers are unique, so lines at most N line numbers apart are at most N rows apart.
    series = Series.of(
        flagged_lines,
        ["log_path"],
        ["line_no"],
        before=context_size + 1,
        after=context_size,
    )
    line_no, window = F.col("line_no"), series.window
    distance = F.least(
        line_no - previous_non_null("match_no", window),
        next_non_null("match_no", window) - line_no,
    )
    previous_context_no = F.lag("context_no").over(window)
    return (
        series.with_columns({"match_no": F.when(F.col("is_match"), line_no)})
        .with_columns(
            {
                "context_no": F.when(
                    F.col("is_match") | (distance <= context_size), line_no
                )
            }
        )
        .with_columns({"starts_block": ~previous_context_no.eqNullSafe(line_no - 1)})
        .where(F.col("context_no").isNotNull())
    )
