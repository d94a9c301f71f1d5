"""File access outside Spark's readers and writers, using Hadoop on the driver and Arrow on executors."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri = self._fs.makeQualified(self._hadoop_path(path)).toString()

    def _path(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        entries = self._fs.listStatus(self._path(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last entry in sort order that matches a glob pattern, or None."""
        matches = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.uri)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        staging_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._path(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or subdirectory to its final name, which must not already exist."""
        if self.exists(name) or not self._fs.rename(
            self._path(staging_name), self._path(name)
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")

    def publish_parts(self, staging_name: str, name: str) -> list[str]:
        """Move Spark part files from a staging subdirectory into ``name`` and return their new URIs."""
        self._fs.mkdirs(self._path(name))
        parts = [file for file in self.names(staging_name) if file.startswith("part-")]
        for part in parts:
            self.publish(f"{staging_name}/{part}", f"{name}/{part}")
        return [f"{self.uri}/{name}/{part}" for part in parts]

    def remove_on_exit(self, name: str) -> None:
        """Mark a subdirectory created by this job for deletion when the application exits."""
        self._fs.deleteOnExit(self._path(name))

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Create a hidden temporary subdirectory, yield its name and delete it on exit."""
        name = f"_scratch-{uuid4().hex}"
        self._fs.mkdirs(self._path(name))
        try:
            yield name
        finally:
            self._fs.delete(self._path(name), True)


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def resolve_arrow_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return arrow_fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
