"""Concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENCY = 8


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run the actions concurrently, so that small jobs can use cores left idle by large ones.

    Returns results in input order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
