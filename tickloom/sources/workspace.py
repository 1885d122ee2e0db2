"""Working directories on storage that is shared by all executors and survives executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import FileSystemClient

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scratch_dirs: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, or a fallback on the default file system."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    shared_dir = f"{FileSystemClient(spark).default_scratch()}/tickloom"
    if shared_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return shared_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_work_dir` for intermediate data, cleaned up by :func:`tidying_up`."""
    return register_scratch_dir(new_work_dir(spark, prefix))


def register_scratch_dir(path: str) -> str:
    """Register a new, caller-owned directory for cleanup by :func:`tidying_up`."""
    _scratch_dirs.get([]).append(path)
    return path


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Evaluate ``df`` once by writing it to the shared directory, and read it back.

    Later actions then avoid recomputation, even after executor loss, and Spark knows the actual
    size when deciding whether to use a broadcast join.
    """
    path = new_scratch_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def tidying_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories registered within this context."""
    paths: list[str] = []
    token = _scratch_dirs.set(paths)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for path in paths:
            FileSystemClient(spark).remove_own_folder(path)
