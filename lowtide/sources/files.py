"""Folder operations and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve_hadoop_path(spark, path)
    return file_system.exists(target)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path segments below the file system root."""
    file_system, target = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(target).depth()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, target = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(target)


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    file_system, target = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(target)
    file_system.deleteOnExit(target)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a uniquely named folder that is deleted when the context exits."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    file_system, target = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(target)
    try:
        yield path
    finally:
        file_system.delete(target, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted, non-hidden entry names, or an empty list if it does not exist."""
    file_system, target = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(target):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(target))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    file_system, target = _resolve_hadoop_path(spark, path)
    if not file_system.exists(target):
        raise FileNotFoundError(path)
    stream = file_system.open(target)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a new JSON file atomically via a rename; fail if the file already exists."""
    file_system, target = _resolve_hadoop_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(path)
    _, temp_path = _resolve_hadoop_path(
        spark, join(path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode("utf-8"))
    finally:
        stream.close()
    if not file_system.rename(temp_path, target):
        raise OSError(f"could not publish {path}")
