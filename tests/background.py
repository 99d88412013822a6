"""Run the Spark jobs of several tests concurrently, since a single job leaves most cores idle."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def started(
    spark: SparkSession, work: Mapping[object, Callable]
) -> Iterator[dict[object, Future]]:
    """Submit `work` to a thread pool and yield futures by key. Errors are raised in the test that reads the result."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            key: pool.submit(inheritable_thread_target(spark)(task))
            for key, task in work.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)
