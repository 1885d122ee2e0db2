"""Read landed news documents, one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import from_epoch_millis
from tickloom.operators.keyed import join_lookup
from tickloom.operators.series import Series
from tickloom.sources.tables import SCHEMAS


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_id``, ``landed_at`` and ``body`` from a ``.parquet`` table or a JSON directory.

    File IDs are assigned in arrival order.
    """
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS["news_files"]).parquet(path)
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json")
    files_df = reader.format("binaryFile").load(path)
    file_ids_df = (
        Series.of(files_df, [], ["modificationTime", "path"]).numbered("file_id").rows
    )
    return join_lookup(files_df, file_ids_df.select("path", "file_id"), "path").select(
        "file_id",
        from_epoch_millis(F.unix_millis("modificationTime")).alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )
