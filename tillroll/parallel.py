"""Submit independent Spark jobs concurrently, so that one job's straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 32


def run_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run the steps concurrently and return their results in input order.

    Each step inherits the caller's job group, tags and scratch scope. A failure is raised only after all steps finish.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(min(len(steps), MAX_THREADS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, func: Callable[[Any], Any], items: Iterable
) -> list:
    """Apply ``func`` concurrently to a small number of items."""
    return run_parallel(spark, *(partial(func, item) for item in items))
