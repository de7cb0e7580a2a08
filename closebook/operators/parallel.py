"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently and return their results in order.

    Every step runs to completion even if another fails. A single failure is then re-raised
    unchanged; multiple failures are raised as an `ExceptionGroup`.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    failures = [future.exception() for future in futures if future.exception()]
    if len(failures) > 1:
        raise ExceptionGroup("Several steps failed", failures)
    return [future.result() for future in futures]
