"""Directory and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from hopyard.session import get_hadoop_path, session_defaults

# Marker file that Spark adds to an output directory when a write completes.
_SUCCESS = "_SUCCESS"

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = get_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_completion_time(spark: SparkSession, folder: str) -> int | None:
    """Return the ``_SUCCESS`` marker's modification time in epoch millis, or None if missing."""
    fs, marker_path = get_hadoop_path(spark, f"{folder}/{_SUCCESS}")
    if not fs.exists(marker_path):
        return None
    return fs.getFileStatus(marker_path).getModificationTime()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/{_SUCCESS}")


def mark_write_complete(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker to the directory."""
    write_text(spark, f"{folder}/{_SUCCESS}")


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names of direct children starting with ``prefix``, minus the prefix."""
    fs, hadoop_path = get_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per directory."""
    return session_defaults(
        spark, {_LISTING_PARALLELISM_CONF: str(spark.sparkContext.defaultParallelism)}
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small UTF-8 file, such as a manifest or a marker."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = get_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system. ``target`` must not exist."""
    fs, target_path = get_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if exists(spark, target) or not fs.rename(
        get_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging directory that is deleted on success and kept for recovery on error."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = get_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
