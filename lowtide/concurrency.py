"""Concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 10


def run_concurrently(
    spark: SparkSession,
    job: Callable,
    items: Iterable,
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Run ``job(item)`` for each item in a thread pool and return the results in input order.

    Other jobs keep the cluster busy while one job waits on stragglers or query planning.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
