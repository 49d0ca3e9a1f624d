"""Direct binary file I/O from Spark tasks, on any shared filesystem that Arrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from barmart.sources.files import Folder


def prepare_output_dir(spark: SparkSession, location: str) -> str:
    """Return the absolute URI of an output directory, which must be empty or not exist yet."""
    folder = Folder(spark, location)
    if folder.names():
        raise FileExistsError(f"{location} is not empty")
    return folder.uri()


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    Each task attempt writes its own hidden temporary file, and the last to finish wins.
    """
    filesystem, path = _resolve_filesystem(uri)
    parent_dir, name = posixpath.split(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI (unescaped, with `s3a://` for S3)."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
