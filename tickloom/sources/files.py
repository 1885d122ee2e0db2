"""File system access through the Hadoop API, supporting any location that Spark can read."""

from collections.abc import Iterator
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


class FileSystemClient:
    """Client for metadata operations and small reads and writes. Table data goes through Spark."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def default_scratch(self) -> str:
        """Return Hadoop's configured temporary directory on the default file system."""
        fs, hadoop_path = self._locate(self._configuration.get("hadoop.tmp.dir"))
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob."""
        return sorted(status.getPath().toString() for status in self._glob(pattern))

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob."""
        return len(self._glob(pattern))

    def first_matching(self, pattern: str) -> str | None:
        """Return the first path that matches a glob, or None if there is no match."""
        statuses = self._glob(pattern)
        return statuses[0].getPath().toString() if len(statuses) else None

    def sizes(self, directory: str) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's path and size, including hidden and empty files."""
        fs, hadoop_path = self._locate(directory)
        for status in fs.listStatus(hadoop_path):
            path = status.getPath().toString()
            yield from (
                self.sizes(path) if status.isDirectory() else [(path, status.getLen())]
            )

    def count_inputs(self, df: DataFrame) -> int:
        """Count the input files Spark has listed for a DataFrame, including empty files."""
        return len(df._jdf.inputFiles())

    def inputs(self, df: DataFrame) -> list[str]:
        """Return ``df.inputFiles()``, fetched in bulk to avoid one JVM round trip per file."""
        uris = self._jvm.org.apache.hadoop.util.StringUtils.join(
            "\n", df._jdf.inputFiles()
        )
        return uris.split("\n") if uris else []

    def parquet_shape(self, path: str) -> tuple[int, int] | None:
        """Return the row and column counts from a Parquet footer, or None if it is unreadable."""
        parquet = self._jvm.org.apache.parquet.hadoop
        hadoop_path = self._path_class(path)
        try:
            file = parquet.util.HadoopInputFile.fromPath(
                hadoop_path, self._configuration
            )
            with closing(parquet.ParquetFileReader.open(file)) as reader:
                return (
                    reader.getRecordCount(),
                    reader.getFileMetaData().getSchema().getFieldCount(),
                )
        except (Py4JJavaError, PySparkException):
            return None

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        if fs.isFile(hadoop_path) or not fs.mkdirs(hadoop_path):
            raise NotADirectoryError(f"{path} cannot be used as a folder")

    def first_line(self, path: str) -> str:
        """Return the first line of a UTF-8 file, or an empty string if the file is empty."""
        fs, hadoop_path = self._locate(path)
        java_io = self._jvm.java.io
        stream_reader = java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
        with closing(java_io.BufferedReader(stream_reader)) as reader:
            return reader.readLine() or ""

    def write_line(self, path: str, line: str) -> None:
        """Atomically create a single-line file."""
        fs, hadoop_path = self._locate(path)
        temp_path = hadoop_path.suffix(".draft")
        with closing(fs.create(temp_path)) as stream:
            stream.write(bytearray(f"{line}\n".encode()))
        if not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def remove_own_folder(self, path: str) -> None:
        """Recursively delete a working directory that the caller created during this run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def _glob(self, pattern: str):
        fs, hadoop_path = self._locate(pattern)
        return fs.globStatus(hadoop_path) or []

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
