"""Submit independent Spark jobs concurrently so straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], T], max_workers: int = 4
) -> list[T]:
    """Run the jobs under the caller's job group, wait for all, and return their results in order.

    If any fail, the first error in submission order is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
