"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory. The path must exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_json_metadata(spark: SparkSession, path: str, default: Any) -> Any:
    """Parse a small JSON file. Return ``default`` if it is missing or malformed, e.g. after a partial write."""
    try:
        return (
            json.loads(read_metadata_file(spark, path))
            if exists(spark, path)
            else default
        )
    except json.JSONDecodeError:
        return default


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small metadata file, overwriting any existing content."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))
