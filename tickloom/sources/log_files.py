"""Read plain-text log files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.series import Series
from tickloom.sources.tables import SCHEMAS
from tickloom.sources.workspace import materialise


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read ``path`` into ``log_path``, ``line_no`` (1-based) and ``line_text``.

    A path ending in ``.parquet`` is assumed to be a table with this schema already.

    Large files are split into blocks across tasks. Lines are ordered by block offset and position
    within the block; these values are materialised because they are only stable within one scan.
    """
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS["job_logs"]).parquet(path)
    raw_df = spark.read.option("recursiveFileLookup", True).text(path)
    lines_df = raw_df.select(
        F.col("_metadata.file_path").alias("log_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    lines_df = materialise(lines_df, "log-lines")
    series = Series.of(lines_df, ["log_path"], ["block_start", "read_order"])
    return series.numbered("line_no").rows.select("log_path", "line_no", "line_text")
