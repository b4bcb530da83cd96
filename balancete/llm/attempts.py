"""A retry-safe commit protocol for write-once folders.

Each attempt writes to its own subfolder. A success marker, written last, records which attempt was
committed. An interrupted job can therefore restart with the same path without deleting anything.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from balancete.sinks.folders import SharedPath

SUCCESS_MARKER = "finished.txt"


def is_committed(folder: SharedPath) -> bool:
    """Check whether the folder has a committed attempt."""
    return (folder / SUCCESS_MARKER).exists()


def get_committed_attempt(folder: SharedPath) -> SharedPath:
    """Return the committed attempt's subfolder. Raises ``FileNotFoundError`` if there is none."""
    if not is_committed(folder):
        raise FileNotFoundError(f"Nothing was written to its end in {folder.uri}")
    return folder / (folder / SUCCESS_MARKER).read_text()


@contextmanager
def new_attempt(folder: SharedPath) -> Iterator[SharedPath]:
    """Yield a new attempt subfolder to write to, and commit it if the block exits without an exception."""
    if is_committed(folder):
        raise FileExistsError(f"Finished content already exists in {folder.uri}")
    attempt_name = f"attempt-{uuid.uuid4().hex}"
    yield folder / attempt_name
    (folder / SUCCESS_MARKER).create_text(attempt_name)


def load_or_compute(folder: SharedPath, compute: Callable[[], DataFrame]) -> DataFrame:
    """Load the folder's Parquet table, computing and writing it first if no earlier run committed it."""
    if not is_committed(folder):
        with new_attempt(folder) as attempt:
            compute().write.parquet(attempt.uri)
    return folder.spark.read.parquet(get_committed_attempt(folder).uri)
