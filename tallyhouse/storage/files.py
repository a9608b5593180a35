"""Utilities for small files and directory listings on any Hadoop-compatible file system.

PySpark has no public file system API, so this is the only module that calls into the JVM directly.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

_settings_lock = Lock()
_saved_max_writers: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_subdirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted subdirectory names of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


@contextmanager
def listing_in_one_wave(spark: SparkSession) -> Iterator[None]:
    """Limit partition discovery to one task per core, unless the session already sets its parallelism.

    By default Spark launches one task per directory, and task startup takes longer than listing a daily partition.
    """
    if spark.conf.get(_LISTING_TASKS, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_TASKS)


@contextmanager
def writing_without_sort(spark: SparkSession, open_files: int) -> Iterator[None]:
    """Allow at least ``open_files`` concurrent writers per task. Spark falls back to sorting beyond the limit.

    When writes overlap, the last one to finish restores the session's original setting.
    """
    with _settings_lock:
        saved_limits = _saved_max_writers.setdefault(spark, [])
        saved_limits.append(spark.conf.get(_OPEN_FILES))
        spark.conf.set(_OPEN_FILES, max(open_files, int(saved_limits[-1])))
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_OPEN_FILES, saved_limits.pop())


def find_last_file(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last path in ``folder`` matching the glob ``pattern``, or ``None``."""
    fs, glob_path = _get_fs_and_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    matches = fs.globStatus(glob_path)
    return (
        f"{folder}/{matches[len(matches) - 1].getPath().getName()}" if matches else None
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. ``new_path`` must not already exist."""
    fs, source_path = _get_fs_and_path(spark, path)
    _, target_path = _get_fs_and_path(spark, new_path)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(new_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. An existing file is never overwritten."""
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


class ManagedDirectory:
    """A newly created directory with a unique name. These are the only directories this package deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
