"""Simulate executor loss in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_executor_data(
    spark: SparkSession, every_jobs: int = 7
) -> Iterator[list[int]]:
    """Drop all shuffle output and cached blocks each time another ``every_jobs`` Spark jobs have started.

    The running job must then recompute them. Yields a list to which the current job count is appended at each loss.
    """
    sc = spark.sparkContext._jsc.sc()
    stop_event = Event()
    affected_jobs = []
    host = sc.env().blockManager().blockManagerId().host()

    def inject_data_loss(next_loss_at: int) -> None:
        while not stop_event.wait(0.002):
            if (jobs_started := sc.dagScheduler().numTotalJobs()) >= next_loss_at:
                sc.env().mapOutputTracker().removeOutputsOnHost(host)
                for rdd_info in sc.getRDDStorageInfo():
                    sc.env().blockManager().master().removeRdd(rdd_info.id(), False)
                affected_jobs.append(jobs_started)
                next_loss_at = jobs_started + every_jobs

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            inject_data_loss, sc.dagScheduler().numTotalJobs() + every_jobs
        )
        try:
            yield affected_jobs
        finally:
            stop_event.set()
            future.result()
