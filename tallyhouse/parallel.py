"""Run independent Spark actions concurrently, so that a small write does not leave the cluster idle.

Actions inherit the caller's job group and scratch space. If one fails, its exception is raised after all finish.
"""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 4


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], Result]
) -> Future[Result]:
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [_submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run an action in a background thread during the ``with`` block, and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        future = _submit(pool, spark, action)
        yield
    future.result()
