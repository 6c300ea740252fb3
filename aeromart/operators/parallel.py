"""Parallelism helpers for sizing shuffles and running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

ROWS_PER_TASK = 1_000_000


def choose_task_count(
    spark: SparkSession, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a task count that uses every core and limits each task to about ``rows_per_task`` rows."""
    return max(spark.sparkContext.defaultParallelism, -(-row_count // rows_per_task))


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run the actions concurrently, so that small jobs do not underutilize the cluster, and return their results.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
