"""Read and write CSV files with headers so that values round-trip unchanged."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tickloom.sources.files import FileSystemClient

# Quoted values may contain line breaks, so files are not splittable; this limit keeps them small.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Spark writes null as an empty field and an empty string as "", but reads both as null unless
# nullValue is set to a different string.
_NULL_SENTINEL = "\0null\0"


def write_csv(writer: DataFrameWriter, path: str) -> None:
    """Write CSV files to ``path`` with Spark's default whitespace trimming disabled."""
    writer.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_folder_header(fs: FileSystemClient, directory: str) -> tuple[str, ...]:
    """Return the column names of a directory's first CSV file, or an empty tuple if it has none."""
    path = fs.first_matching(f"{directory}/*.csv")
    return read_file_header(fs, path) if path else ()


def read_file_header(fs: FileSystemClient, path: str) -> tuple[str, ...]:
    """Return the column names of a CSV file."""
    return tuple(
        next(csv.reader([fs.first_line(path).removeprefix("\N{BYTE ORDER MARK}")]))
    )


def build_csv_reader(
    spark: SparkSession, header: Sequence[str], schema: str = ""
) -> DataFrameReader:
    """Build a reader for files that share ``header``, taking column types from ``schema`` by name.

    Spark applies a schema by position, so the fields are reordered to match the header. A file
    with a different header fails the read instead of producing misaligned columns.
    """
    types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    fields = [StructField(name, types.get(name, StringType())) for name in header]
    reader = spark.read.schema(StructType(fields))
    return reader.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=_NULL_SENTINEL
    )
