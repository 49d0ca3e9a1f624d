"""File system utilities for any Hadoop-compatible storage."""

import random
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_STAGING_DIR = "_drafts"
_REPLACED_DIR = "_replaced"
_FILE_SAMPLE_SIZE = 64


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files, extrapolating from a sample if there are many."""
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    sampled_files = random.Random(0).sample(files, min(len(files), _FILE_SAMPLE_SIZE))
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    uri_class = getattr(spark._jvm, "java.net.URI")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = (path_class(uri_class(file)) for file in sampled_files)
    sampled_bytes = sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
    return sampled_bytes * len(files) // max(len(sampled_files), 1)


class Folder:
    """A directory on shared storage. All `name` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._path_class(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path("")).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entries of a subdirectory, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising FileExistsError if it already exists."""
        staging_file = f"{_STAGING_DIR}/{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(staging_file), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._move(staging_file, name)

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield the relative path of a staging directory that replaces `name` on success.

        Readers never see partially written output. The previous output is archived in `_replaced`.
        """
        unique_name = f"{name.replace('/', '-')}-{uuid.uuid4().hex}"
        staging_dir = f"{_STAGING_DIR}/{unique_name}"
        yield staging_dir
        if self.has(name):
            self._move(name, f"{_REPLACED_DIR}/{unique_name}")
        self._move(staging_dir, name)

    def unpublished(self) -> list[str]:
        """Return the paths of replaced outputs and incomplete staged writes."""
        parent_dirs = (_STAGING_DIR, _REPLACED_DIR)
        return [
            self.path(f"{parent}/{name}")
            for parent in parent_dirs
            for name in self.names(parent)
        ]

    def make_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(name))
        self._fs.deleteOnExit(self._path(name))
        return self.path(name)

    def _move(self, source: str, target: str) -> None:
        if self.has(target):
            raise FileExistsError(self.path(target))
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {self.path(source)} to {self.path(target)}")
