"""Run independent Spark jobs concurrently, so the cluster is not idle during query planning or output commit."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Job = Callable[[], Any]


@contextmanager
def meanwhile(spark: SparkSession, *jobs: Job) -> Iterator[list[Future]]:
    """Run the jobs on background threads in the caller's job group, and wait for all of them on exit.

    Job exceptions are not raised here; they are stored in the yielded futures.
    """
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        yield [pool.submit(_inherit_job_group(spark, job)) for job in jobs]


def run_concurrently(
    spark: SparkSession, first_job: Job, *other_jobs: Job
) -> list[Any]:
    """Run the jobs concurrently and return their results in argument order.

    If any job fails, wait for all of them to finish, then raise the first exception in argument order.
    """
    with meanwhile(spark, *other_jobs) as futures:
        return [first_job(), *(future.result() for future in futures)]


def _inherit_job_group(spark: SparkSession, job: Job) -> Job:
    # With pinned thread mode disabled there is nothing to inherit, and PySpark does not return a decorator.
    decorator = inheritable_thread_target(spark)
    return decorator(job) if callable(decorator) else job
