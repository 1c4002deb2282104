"""File utilities for any Hadoop-compatible file system."""

import json
import posixpath
import re

from pyspark.sql import SparkSession

# Spark creates this file when a write is committed, so it is absent from partial output.
SUCCESS_MARKER = "_SUCCESS"

join = posixpath.join


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or folder."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_marked_subfolders(
    spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER
) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``folder`` that contain the marker file."""
    fs, hadoop_path = get_fs_and_path(spark, join(folder, "*", marker))
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(hadoop_path) or []
    )


def write_marker(spark: SparkSession, folder: str, marker: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, join(folder, marker))
    fs.createNewFile(hadoop_path)


def validate_folder_name(name: str) -> str:
    """Validate and return a single folder name, rejecting hidden names and path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those and _ . -"
        )
    return name


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by ``write_json``, returning None if it is missing or truncated."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
