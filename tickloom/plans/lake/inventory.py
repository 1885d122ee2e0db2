"""Inventory of the lake's zones, laid out as ``<lake>/<zone>/<dataset>/<date partition>``.

Files are listed through Hadoop because Spark's listing omits empty and hidden files.
Columns are read per file, from the CSV header or the Parquet footer.
"""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from functools import cache, reduce
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs, parquet
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.errors import NoDataError
from tickloom.operators.keyed import first_per_key
from tickloom.sources.csv_files import build_csv_reader, read_file_header
from tickloom.sources.files import FileSystemClient
from tickloom.sources.log_tail import open_folder
from tickloom.sources.outputs import overwrite_output
from tickloom.sources.tables import create_literal_df
from tickloom.sources.workspace import materialise

ZONE_FORMATS = {"raw": "csv", "processed": "parquet"}
PREVIEW_ROWS = 5

_LISTING_SCHEMA = "zone string, dataset string, folder_date string, path string, n_bytes bigint, is_data boolean"
_SHAPE_SCHEMA = "path string, n_rows bigint, n_columns int"
_PREVIEW_SCHEMA = "zone string, dataset string, path string, at int, row string"


class _FileEntry(NamedTuple):
    zone: str
    dataset: str
    folder_date: str | None
    path: str
    n_bytes: int
    is_data: bool


def build_inventory(spark: SparkSession, lake_path: str, output_path: str) -> DataFrame:
    """Write one row per file to ``<output_path>/files`` and dataset samples to ``previews``.

    A file's status is 'counted', 'unreadable', or 'skipped' if it is hidden or not in its zone's
    format. Returns totals for the counted files per date partition.
    """
    entries = list(_list_zone_files(FileSystemClient(spark), lake_path))
    if not entries:
        raise NoDataError(f"{lake_path} has nothing in the zones {list(ZONE_FORMATS)}")
    listing = create_literal_df(spark, entries, _LISTING_SCHEMA)
    metadata = _read_metadata_shapes(
        listing.where("is_data AND n_bytes > 0").select("path")
    )
    is_csv = F.col("path").endswith(".csv")
    shapes = reduce(
        DataFrame.union,
        _scan_csv_shapes(metadata.where(is_csv)),
        metadata.where(~is_csv),
    )
    status = (
        F.when(~F.col("is_data"), "skipped")
        .when(F.col("n_rows").isNull(), "unreadable")
        .otherwise("counted")
    )
    files = listing.join(shapes, "path", "left")
    folder_date = F.col("folder_date").try_cast("date")
    files = files.withColumns({"status": status, "folder_date": folder_date})
    counted_files = overwrite_output(
        files.drop("is_data"), f"{output_path}/files"
    ).where("status = 'counted'")
    overwrite_output(_build_previews(counted_files), f"{output_path}/previews")

    return counted_files.groupBy("zone", "dataset", "folder_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.max("n_columns").alias("n_columns"),
        F.count("*").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
    )


def _list_zone_files(
    fs_client: FileSystemClient, lake_path: str
) -> Iterator[_FileEntry]:
    for zone, suffix in ZONE_FORMATS.items():
        for root in fs_client.matching(f"{lake_path}/{zone}"):
            for path, n_bytes in sorted(fs_client.sizes(root)):
                rel_path = path.removeprefix(root)
                date_match = re.search(r"(\d{4}-\d{2}-\d{2})/", rel_path)
                is_data = rel_path.endswith(f".{suffix}") and not re.search(
                    "/[._]", rel_path
                )
                yield _FileEntry(
                    zone,
                    rel_path.split("/")[1],
                    date_match and date_match[1],
                    path,
                    n_bytes,
                    is_data,
                )


def _read_metadata_shapes(paths: DataFrame) -> DataFrame:
    """Read each readable file's shape from its header or footer. CSV row counts are null.

    Executors open the files with PyArrow. Failed reads are retried through Hadoop, which supports
    storage systems that PyArrow does not.
    """
    spark = paths.sparkSession
    shapes = materialise(
        paths.mapInArrow(_read_shape_batches, _SHAPE_SCHEMA), "file-shapes"
    )
    fs_client = FileSystemClient(spark)
    fallback_shapes = []
    for (path,) in shapes.where("n_columns IS NULL").select("path").collect():
        if shape := _read_shape_with_hadoop(fs_client, path):
            fallback_shapes.append((path, *shape))
    return shapes.where("n_columns IS NOT NULL").union(
        create_literal_df(spark, fallback_shapes, _SHAPE_SCHEMA)
    )


def _read_shape_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"path": pa.string(), "n_rows": pa.int64(), "n_columns": pa.int32()}
    )
    open_cached = cache(open_folder)
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            folder, _, name = row["path"].rpartition("/")
            with suppress(OSError, ValueError, pa.ArrowException, csv.Error):
                row["n_rows"], row["n_columns"] = _read_shape_with_arrow(
                    open_cached(folder), name
                )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_shape_with_arrow(
    filesystem: fs.FileSystem, name: str
) -> tuple[int | None, int]:
    with filesystem.open_input_file(name) as file:
        if name.endswith(".csv"):
            header = io.TextIOWrapper(file, "utf-8-sig", "replace").readline()
            return None, len(next(csv.reader([header])))
        parquet_file = parquet.ParquetFile(file)
        return parquet_file.metadata.num_rows, len(parquet_file.schema_arrow)


def _read_shape_with_hadoop(
    fs_client: FileSystemClient, path: str
) -> tuple[int | None, int] | None:
    if not path.endswith(".csv"):
        return fs_client.parquet_shape(path)
    try:
        return None, len(read_file_header(fs_client, path))
    except (Py4JJavaError, PySparkException, csv.Error):
        return None


def _scan_csv_shapes(headers: DataFrame) -> Iterator[DataFrame]:
    """Count CSV rows with one scan per distinct column count.

    A file is treated as unreadable if any row does not match its header.
    """
    spark = headers.sparkSession
    by_column_count = headers.groupBy(F.greatest("n_columns", F.lit(1))).agg(
        F.collect_list("path")
    )
    for n_columns, paths in by_column_count.collect():
        reader = build_csv_reader(
            spark, [*(f"c{n}" for n in range(n_columns)), "_corrupt_record"]
        )
        reader = reader.options(
            header=False, columnPruning=False, ignoreCorruptFiles=True
        )
        lines = reader.option("recursiveFileLookup", True).csv(
            _escape_glob_paths(paths)
        )
        # Reference c0 because Spark rejects scans that read only the corrupt record column.
        corrupt_line = F.when(
            F.col("_corrupt_record").isNotNull(), F.coalesce("c0", F.lit(""))
        )
        counts = lines.groupBy("_metadata.file_path").agg(
            F.count("*").alias("n_lines"), F.count(corrupt_line).alias("n_bad")
        )
        yield counts.where("n_bad = 0").select(
            _decoded_file_path(), F.col("n_lines") - 1, F.lit(n_columns)
        )


def _build_previews(counted_files: DataFrame) -> DataFrame:
    spark = counted_files.sparkSession
    dataset_keys = ["zone", "dataset"]
    first_files = first_per_key(
        counted_files.where("n_rows > 0"), dataset_keys, ["path"], PREVIEW_ROWS
    )
    previews = defaultdict(list)
    for zone, dataset, path in sorted(
        first_files.select(*dataset_keys, "path").collect()
    ):
        preview = previews[zone, dataset]
        if n_remaining := PREVIEW_ROWS - len(preview):
            rows = enumerate(_read_first_rows(spark, path, n_remaining), len(preview))
            preview += [(zone, dataset, path, index, row) for index, row in rows]
    return create_literal_df(
        spark,
        [row for preview in previews.values() for row in preview],
        _PREVIEW_SCHEMA,
    )


def _read_first_rows(spark: SparkSession, path: str, n: int) -> list[str]:
    file_format = path.rpartition(".")[2]
    is_csv = file_format == "csv"
    reader = (
        build_csv_reader(spark, read_file_header(FileSystemClient(spark), path))
        if is_csv
        else spark.read
    )
    head = reader.load(_escape_glob_paths([path]), file_format).limit(n)
    as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return [row for (row,) in head.select(as_json).collect()]


def _escape_glob_paths(paths: list[str]) -> list[str]:
    """Escape glob metacharacters, since Spark readers treat paths as glob patterns."""
    return [re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path) for path in paths]


def _decoded_file_path() -> Column:
    """URL-decode a scan's ``file_path`` to match the path in the Hadoop listing."""
    return F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
