"""Streaming jobs that monitor log files for errors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.text import contains_any
from tickloom.plans.logs.scan import ERROR_KEYWORDS
from tickloom.sources.files import FileSystemClient
from tickloom.sources.keyed_table import TableSpec
from tickloom.sources.log_tail import BLOCK_BYTES, tail_logs
from tickloom.sources.outputs import overwrite_output
from tickloom.sources.tables import create_literal_df
from tickloom.sources.workspace import materialise
from tickloom.streaming.runner import StreamRunner

ERROR_COUNTS_SPEC = TableSpec(
    "log_path string, keyword string, n_lines bigint, first_line_no bigint, last_line_no bigint, "
    "last_line_text string",
    ("log_path", "keyword"),
    newest="n_lines",
)
ERROR_LINES_SCHEMA = "log_path string, run_no int, line_pos bigint, line_text string"

_LINE_COUNTS_SCHEMA = "log_path string, n_lines bigint"


def watch_log_files(
    spark: SparkSession,
    log_dir: str,
    path: str,
    runner: StreamRunner,
    block_bytes: int = BLOCK_BYTES,
) -> StreamingQuery:
    """Tail plain-text log files and append each new line with an error keyword exactly once.

    ``line_pos`` is the line's position in the file when read, and ``run_no`` increments each time
    the job starts. A partial last line is deferred until it is complete, and a truncated file is
    reread from the beginning.
    """
    fs = FileSystemClient(spark)
    run_markers_dir = f"{runner.checkpoint}/log-files-starts"
    lines = tail_logs(spark, log_dir, block_bytes)
    run_no = fs.count(f"{run_markers_dir}/*.start") + 1
    fs.write_line(f"{run_markers_dir}/{run_no}.start", "")
    fs.make_folder(path)

    def get_line_counts_path(batch_id: int) -> str:
        """Alternate between two state directories so a replayed batch's input stays intact."""
        return f"{runner.checkpoint}/log-files-line-counts/{batch_id % 2}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        previous_counts = create_literal_df(session, [], _LINE_COUNTS_SCHEMA)
        if batch_id:
            previous_counts = session.read.schema(_LINE_COUNTS_SCHEMA).parquet(
                get_line_counts_path(batch_id - 1)
            )
        blocks = materialise(
            _compute_block_line_offsets(batch, previous_counts), "log-blocks"
        )
        matches = batch.where(contains_any(F.col("line_text"), *ERROR_KEYWORDS))
        line_pos = (F.col("n_before") + F.col("line_in_block")).alias("line_pos")
        error_lines = matches.join(blocks, ["log_path", "block_start"])
        error_lines = error_lines.select(
            "log_path", F.lit(run_no).alias("run_no"), line_pos, "line_text"
        )
        overwrite_output(error_lines, f"{path}/batch_id={batch_id}")
        updated_counts = blocks.groupBy("log_path").agg(
            F.max(F.col("n_before") + F.col("count"))
        )
        unchanged_counts = previous_counts.join(blocks, "log_path", "left_anti")
        overwrite_output(
            unchanged_counts.union(updated_counts), get_line_counts_path(batch_id)
        )

    return runner.each_batch("log-files", lines, write_batch)


def read_error_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the error lines written by :func:`watch_log_files`."""
    return spark.read.schema(ERROR_LINES_SCHEMA).parquet(path).drop("batch_id")


def stream_error_counts(
    lines: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Maintain the line count and the first and last match per log file and error keyword."""
    keyword_matches = (
        F.when(contains_any(F.col("line_text"), keyword), keyword)
        for keyword in ERROR_KEYWORDS
    )
    counts = (
        lines.withColumn("keyword", F.explode(F.array(*keyword_matches)))
        .where(F.col("keyword").isNotNull())
        .groupBy("log_path", "keyword")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.max_by("line_text", "line_no").alias("last_line_text"),
        )
    )
    return runner.mirror("trouble-counts", counts, path, ERROR_COUNTS_SPEC)


def _compute_block_line_offsets(
    batch: DataFrame, previous_counts: DataFrame
) -> DataFrame:
    """Return each block's line ``count`` and its line offset in the file, ``n_before``."""
    blocks = batch.groupBy("log_path", "is_restart", "block_start").count()
    running_count = F.sum("count").over(
        Window.partitionBy("log_path").orderBy("block_start")
    )
    base_offset = F.coalesce(F.when(~F.col("is_restart"), F.col("n_lines")), F.lit(0))
    return blocks.join(previous_counts, "log_path", "left").withColumn(
        "n_before", base_offset + running_count - F.col("count")
    )
