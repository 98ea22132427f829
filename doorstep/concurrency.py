"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Condition
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLEL_JOBS_SETTING = "spark.doorstep.parallelJobs"
DEFAULT_PARALLEL_JOBS = 12


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``job`` on every item in a thread pool and return the results in input order.

    An iterative fit leaves the cluster idle between iterations; concurrent fits use that capacity. The
    threads only submit work, and inherit the caller's job group. A failure cancels pending jobs.
    """
    max_workers = int(spark.conf.get(PARALLEL_JOBS_SETTING, str(DEFAULT_PARALLEL_JOBS)))
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Wrapping per item gives each job its own copy of the caller's thread-local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


class WeightedSemaphore:
    """A semaphore that limits concurrency by the total weight of running jobs."""

    def __init__(self):
        self._taken = 0
        self._changed = Condition()

    @contextmanager
    def taking(self, weight: int, limit: int) -> Iterator[None]:
        """Acquire ``weight`` once the weight in use is below ``limit``, so even a job that exceeds the limit can run."""
        with self._changed:
            self._changed.wait_for(lambda: self._taken < limit)
            self._taken += weight
        try:
            yield
        finally:
            with self._changed:
                self._taken -= weight
                self._changed.notify_all()
