"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class DataFile(NamedTuple):
    """The path and size in bytes of a file that Spark would read."""

    path: str
    size: int


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def iter_data_files(spark: SparkSession, pattern: str) -> Iterator[DataFile]:
    """Lazily list the files at or below a path or glob, skipping markers and hidden files or folders."""
    fs, hadoop_path = _resolve_path(spark, pattern)

    def walk(statuses: Any, is_root: bool) -> Iterator[DataFile]:
        for status in statuses:
            path = status.getPath().toString()
            is_hidden = path.rpartition("/")[2].startswith(("_", "."))
            if not status.isDirectory():
                if not is_hidden:
                    yield DataFile(path, status.getLen())
            elif is_root or not is_hidden:
                yield from walk(fs.listStatus(status.getPath()), is_root=False)

    return walk(fs.globStatus(hadoop_path) or [], is_root=True)


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the start of a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def total_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files at or below a path or glob."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or []
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def has_subfolders(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a non-empty subfolder, ignoring hidden ones."""
    fs, nested_glob = _resolve_path(spark, f"{path}/[!_.]*/*")
    return bool(fs.globStatus(nested_glob))


def list_completed_subfolders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in ``parent`` that have a ``_SUCCESS`` marker."""
    fs, marker_glob = _resolve_path(spark, f"{parent}/*/{SUCCESS_MARKER}")
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or []
    ]


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker that Spark uses to signal a completed write."""
    fs, marker_path = _resolve_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.createNewFile(marker_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden staging folder in ``parent`` and delete it when the context exits."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
