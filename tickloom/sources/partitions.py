"""Read and write selected partitions of a table without accessing the others."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tickloom.sources.files import FileSystemClient
from tickloom.sources.tables import create_literal_df


def read_partitions(
    spark: SparkSession,
    base_path: str,
    schema: str,
    partitions: Iterable[str],
    file_format: str = "parquet",
) -> DataFrame:
    """Read the given partition directories under ``base_path``, skipping any that do not exist.

    A filter would also prune the other partitions, but only after listing all their files.
    """
    paths = list(
        filter(
            FileSystemClient(spark).exists,
            (f"{base_path}/{part}" for part in partitions),
        )
    )
    if not paths:
        return create_literal_df(spark, [], schema)
    return spark.read.load(
        paths, file_format, schema, basePath=base_path, mode="FAILFAST"
    )


def truncate_partitions(
    template_df: DataFrame, partition_paths: Iterable[str], file_format: str
) -> None:
    """Overwrite a job's own ``partition_paths``, where they exist, with an empty DataFrame.

    A dynamic overwrite replaces only the partitions it has rows for; a rerun must also clear those
    that no longer have any rows.
    """
    for path in filter(
        FileSystemClient(template_df.sparkSession).exists, partition_paths
    ):
        template_df.limit(0).write.save(path, file_format, "overwrite", header=True)


def collect_partition_values(df: DataFrame, column: str) -> set:
    """Collect the distinct values of a low-cardinality partition column."""
    return {value for (value,) in df.select(column).distinct().collect()}


def build_partitioned_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer rebalanced so small partitions get few files and large ones many tasks."""
    return df.hint("rebalance", *columns).write.partitionBy(*columns)


def with_dynamic_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a partitioned writer to overwrite only the partitions it has rows for."""
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def with_static_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a partitioned writer to overwrite the whole table, ignoring the session default."""
    return writer.mode("overwrite").option("partitionOverwriteMode", "static")
