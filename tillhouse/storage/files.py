"""Utilities for directories and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import os
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SINGLE_WRITER = "spark.tillhouse.singleWriter"

# File systems that can publish a file atomically without overwriting an existing one.
_EXCLUSIVE_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs", "abfs", "abfss")


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to `target`, which must not already exist."""
    file_system, target_path = resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Only use this on directories created by the current job."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def create_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a file containing `text` unless it exists. Only one concurrent caller gets `True`."""
    file_system, target = resolve_path(spark, path)
    scheme = target.toUri().getScheme()
    if (
        scheme not in _EXCLUSIVE_SCHEMES
        and spark.conf.get(SINGLE_WRITER, None) != "true"
    ):
        raise ValueError(
            f"{scheme} cannot keep overlapping loads apart; run them singly and set {SINGLE_WRITER}=true"
        )
    temp_path = target.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    try:
        if scheme != "file":
            return not file_system.exists(target) and file_system.rename(
                temp_path, target
            )
        # A POSIX rename would overwrite an existing target, whereas creating a hard link fails.
        os.link(temp_path.toUri().getPath(), target.toUri().getPath())
        return True
    except (FileExistsError, Py4JJavaError):
        if file_system.exists(target):
            return False
        raise
    finally:
        file_system.delete(temp_path, False)
