"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. The failed write is not visible, and the job is safe to retry."""


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, path = _resolve(spark, location)
    file_system.create(path, False).close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def list_empty_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Yield (URI, modification time in ms) for zero-byte files under ``folder``, which Spark's readers skip."""
    file_system, path = _resolve(spark, folder)
    pending_dirs = [path]
    while pending_dirs:
        for status in file_system.listStatus(pending_dirs.pop()):
            is_dir = status.isDirectory()
            if (is_dir or not status.getLen()) and status.getPath().getName()[
                0
            ] not in "._":
                if is_dir:
                    pending_dirs.append(status.getPath())
                else:
                    yield status.getPath().toString(), status.getModificationTime()


def next_numbered_path(spark: SparkSession, prefix: str) -> str:
    """Return the path ``prefix=N``, where N is the highest existing number plus one."""
    numbers = [
        int(path.rpartition("=")[2]) for path in glob_paths(spark, f"{prefix}=*")
    ]
    return f"{prefix}={max(numbers, default=0) + 1}"


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent`` that readers ignore, and delete it on exit."""
    staging_dir = f"{parent}/_staged-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        file_system, path = _resolve(spark, staging_dir)
        file_system.delete(path, True)


def rename_exclusive(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``. If several jobs race for the target, one succeeds and the rest raise."""
    file_system, source_path = _resolve(spark, source)
    target_path = _resolve(spark, target)[1]
    renamed = not file_system.exists(target_path) and file_system.rename(
        source_path, target_path
    )
    # If the target is created after the existence check, the source is moved inside it under its hidden name.
    if not renamed or exists(spark, f"{target}/{source_path.getName()}"):
        raise ConcurrentWriteError(
            f"Another job has written {target} since this one began; run it again"
        )
