"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, funcs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run each callable in its own thread under the caller's job group and return the results.

    Iterative training leaves the cluster idle between passes; concurrent jobs use that capacity.
    """
    if len(funcs) < 2:
        return [func() for func in funcs]
    with ThreadPoolExecutor(max_workers=len(funcs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
