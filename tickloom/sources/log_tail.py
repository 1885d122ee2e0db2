"""A streaming source that tails plain-text log files.

Spark's file source reads each file only once. This source instead tracks file sizes in its offsets,
and a micro-batch holds the lines whose newline falls in the newly appended bytes. Tasks read those
byte ranges in blocks through PyArrow file systems, so a batch's cost scales with the new data only.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tickloom.errors import NoDataError
from tickloom.sources.files import FileSystemClient

BLOCK_BYTES = 16 << 20
# If a file's leading bytes change, it was truncated and rewritten, regardless of its size.
_CHECKSUM_BYTES = 256
_LOOKBACK_BYTES = 1 << 16

_COLUMNS = {
    "log_path": "string",
    "is_restart": "boolean",
    "block_start": "bigint",
    "line_in_block": "bigint",
    "line_text": "string",
}


def tail_logs(
    spark: SparkSession, log_dir: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Stream new, complete lines from all files under ``log_dir`` without modifying the files.

    ``log_path`` is relative to the directory. ``block_start`` and ``line_in_block`` order a file's
    lines within a batch, and ``is_restart`` indicates that the file was read from the beginning.
    """
    uri = FileSystemClient(spark).first_matching(log_dir)
    if uri is None:
        raise NoDataError(f"there is no folder {log_dir}")
    spark.dataSource.register(LogTailDataSource)
    return (
        spark.readStream.format(LogTailDataSource.name())
        .options(uri=uri, block_bytes=block_bytes)
        .load()
    )


def open_folder(uri: str) -> fs.SubTreeFileSystem:
    """Return a PyArrow file system rooted at a Hadoop URI, for use inside tasks."""
    base_fs, path = fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://"), safe=":/@")
    )
    return fs.SubTreeFileSystem(path, base_fs)


class LogTailDataSource(DataSource):
    """The streaming data source used by :func:`tail_logs`."""

    @classmethod
    def name(cls) -> str:
        return "tickloom_log_tail"

    def schema(self) -> str:
        return ", ".join(map(" ".join, _COLUMNS.items()))

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _LogTailStreamReader(
            self.options["uri"], int(self.options["block_bytes"])
        )


class _LogBlockPartition(NamedTuple):
    path: str
    is_restart: bool
    start: int
    stop: int


class _LogTailStreamReader(DataSourceStreamReader):
    """Stream reader whose offsets map each file to its size and a checksum of its leading bytes."""

    def __init__(self, uri: str, block_bytes: int):
        self._uri = uri
        self._block_bytes = block_bytes

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        log_fs = open_folder(self._uri)
        file_infos = log_fs.get_file_info(fs.FileSelector("", recursive=True))
        log_files = (
            file
            for file in file_infos
            if file.is_file and not file.base_name.startswith(".")
        )
        file_sizes = sorted((file.path, file.size) for file in log_files)
        return {
            path: [size, _checksum(log_fs, path, size)] for path, size in file_sizes
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        log_fs = open_folder(self._uri)
        tasks = [[]]
        remaining_bytes = self._block_bytes
        for path, (size, checksum) in end.items():
            prev_size, prev_checksum = start.get(path, (0, 0))
            if size > prev_size and prev_size < _CHECKSUM_BYTES:
                checksum = _checksum(log_fs, path, prev_size)
            start_pos = (
                prev_size if size >= prev_size and checksum == prev_checksum else 0
            )
            for pos in range(start_pos, size, self._block_bytes):
                if remaining_bytes <= 0:
                    tasks.append([])
                    remaining_bytes = self._block_bytes
                tasks[-1].append(
                    _LogBlockPartition(
                        path, start_pos == 0, pos, min(pos + self._block_bytes, size)
                    )
                )
                remaining_bytes -= tasks[-1][-1].stop - pos + _LOOKBACK_BYTES
        return [InputPartition(blocks) for blocks in tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        log_fs = open_folder(self._uri)
        for block in partition.value:
            if lines := _read_block_lines(log_fs, block):
                metadata_arrays = (pa.repeat(value, len(lines)) for value in block[:3])
                yield pa.record_batch(
                    [*metadata_arrays, range(1, len(lines) + 1), lines], list(_COLUMNS)
                )


def _read_block_lines(log_fs: fs.FileSystem, block: _LogBlockPartition) -> list[str]:
    content, newline, _ = _read(log_fs, block.path, block.start, block.stop).rpartition(
        b"\n"
    )
    if not newline:
        return []
    chunks = [content]
    pos = block.start
    prev_newline = b""
    while pos and not prev_newline:
        pos, stop = max(pos - _LOOKBACK_BYTES, 0), pos
        _, prev_newline, chunk = _read(log_fs, block.path, pos, stop).rpartition(b"\n")
        chunks.append(chunk)
    text = b"".join(reversed(chunks)).decode(errors="replace")
    return [line.removesuffix("\r") for line in text.split("\n")]


def _checksum(log_fs: fs.FileSystem, path: str, size: int) -> int:
    return zlib.crc32(_read(log_fs, path, 0, min(size, _CHECKSUM_BYTES))) if size else 0


def _read(log_fs: fs.FileSystem, path: str, start: int, stop: int) -> bytes:
    """Read the available bytes in a range; a log may be truncated or deleted at any time."""
    try:
        with log_fs.open_input_file(path) as file:
            return file.read_at(stop - start, start) if start < file.size() else b""
    except FileNotFoundError:
        return b""
