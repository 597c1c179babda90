"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Generic, TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Name = TypeVar("Name")
Result = TypeVar("Result")

CONCURRENT_JOBS = 16


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run ``jobs`` in a thread pool and return their results by name. Errors are raised only after all jobs finish."""
    tasks = {name: inheritable_thread_target(spark)(job) for name, job in jobs.items()}
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(copy_context().run, task) for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}


class ThreadSafeMemo(Generic[Name, Result]):
    """Thread-safe memoization cache: ``memo[name]`` returns ``compute(name)``, computed only once per name."""

    def __init__(self, compute: Callable[[Name], Result]):
        self._compute = compute
        self._results: dict[Name, Result] = {}
        self._locks: dict[Name, threading.Lock] = {}

    def __getitem__(self, name: Name) -> Result:
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._results:
                self._results[name] = self._compute(name)
            return self._results[name]
