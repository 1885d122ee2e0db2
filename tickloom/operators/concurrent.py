"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently, wait for all, and return their results or raise the first error.

    This lets a small write run alongside a large one instead of leaving executors idle.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
