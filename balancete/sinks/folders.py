"""Path and scratch folder utilities for the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list["SharedPath"]] = ContextVar("made_in_scope")


@dataclass(frozen=True)
class SharedPath:
    """A path on any Hadoop-compatible file system, with helpers for listings and small text files."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this path."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self.resolve()
        return file_system.exists(path)

    def file_size(self) -> int:
        """Return the size in bytes, or 0 if the path is not a file."""
        file_system, path = self.resolve()
        return (
            file_system.getFileStatus(path).getLen() if file_system.isFile(path) else 0
        )

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it doesn't exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        file_system, path = self.resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists.

        This only guards against concurrent writers where rename refuses to overwrite, as on HDFS.
        On an object store, two simultaneous writers can both succeed.
        """
        file_system, path = self.resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(self.uri)

    def move_to(self, target: "SharedPath") -> None:
        """Move a file or folder within the same file system. ``target`` must not exist."""
        (file_system, path), (_, destination) = self.resolve(), target.resolve()
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(path, destination):
            raise OSError(f"Could not move {self.uri} to {target.uri}")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_root(spark: SparkSession) -> SharedPath:
    """Return the root folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="balancete-"))
        folder = context.getCheckpointDir()
    return SharedPath(spark, folder)


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """Create an empty folder for intermediate data, deleted when its scope or the application exits."""
    folder = unique_folder_path(spark, "scratch")
    file_system, path = folder.resolve()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. DataFrames backed by them become unreadable."""
    created_folders: list[SharedPath] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for file_system, path in (folder.resolve() for folder in created_folders):
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def unique_folder_path(spark: SparkSession, prefix: str) -> SharedPath:
    """Return a unique path under this application's subfolder of the shared root."""
    return (
        shared_root(spark)
        / f"balancete-{spark.sparkContext.applicationId}"
        / f"{prefix}-{uuid.uuid4().hex}"
    )
