"""Write independent outputs concurrently so that a small write doesn't leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits ``action(*args)`` to a thread pool and returns its future.

    On exit, waits for all actions and re-raises the first failure in submission order.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable, *args: object) -> Future:
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(action), *args
                )
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
