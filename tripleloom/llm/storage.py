"""Binary file I/O on shared storage for Spark tasks. Supports any file system that Arrow can open by URI."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tripleloom.sources import files


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path as Spark does and return a fully qualified URI that is unambiguous across nodes."""
    file_system, hadoop_path = files.get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its URI. Raise if the path exists, so nothing is overwritten."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already; choose another folder")
    files.make_folder(spark, path)
    return resolve_uri(spark, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for seekable reads of its raw bytes."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temp file and move it to ``uri`` on success, so failed tasks never publish partial output."""
    file_system, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.partial")
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)
