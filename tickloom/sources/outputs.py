"""Overwrite or append to a job's output without affecting unrelated data."""

import secrets

from pyspark.sql import DataFrame, DataFrameWriter

from tickloom.errors import InputError
from tickloom.sources.files import FileSystemClient


def overwrite_output(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and read it back."""
    spark = df.sparkSession
    validate_overwrite_target(FileSystemClient(spark), path, "part-*.parquet")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def appending(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to append and to commit only its own files.

    By default, all writes to a directory share one staging subdirectory, so an append would also
    commit any completed task output left there by a killed job.
    """
    attempt_id = secrets.randbits(31)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def validate_overwrite_target(
    fs: FileSystemClient, path: str, output_glob: str
) -> None:
    """Raise unless everything at ``path`` matches ``output_glob`` or is internal to Spark.

    An overwrite clears the target directory first, so a mistyped path would otherwise lose data.
    """
    allowed_glob = f"{{{output_glob},_SUCCESS,_temporary,.*.crc,.spark-staging-*}}"
    if fs.is_file(path) or fs.count(f"{path}/*") > fs.count(f"{path}/{allowed_glob}"):
        raise InputError(
            f"refusing to replace {path}: it holds more than earlier output"
        )
