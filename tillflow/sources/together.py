"""Independent Spark jobs run at the same time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_together(spark: SparkSession, jobs: Sequence[Callable[[], Result]]) -> list[Result]:
    """Call every job in a thread of its own, so that the tasks of one use the cores
    that another leaves free; return their results in order.

    If jobs fail, the others still end, and the first failure is raised.
    """
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        # Wrapped one by one: each thread needs its own copy of the session's local properties.
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in running]
