"""Streaming binary file I/O for tasks on shared storage: a mounted directory, HDFS, S3 or GCS."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def open_blob(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, location = _resolve_path(path)
    return file_system.open_input_file(location)


@contextmanager
def create_blob(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    A failed task leaves only a hidden temporary file, which Spark's readers skip.
    """
    file_system, location = _resolve_path(path)
    parent_dir = location.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, location)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (not percent-encoded) to a file system and location."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
