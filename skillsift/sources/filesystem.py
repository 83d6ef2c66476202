"""Basic file operations for any file system that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway._gateway_client
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = JavaClass("org.apache.hadoop.fs.Path", self._gateway)
        self._fs = self._path(location).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        """List sorted entry names, skipping Spark's hidden files; empty if `folder` is missing."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def make_temporary_folder(self, folder: str) -> None:
        """Create a folder that is deleted on application exit. No-op if it already exists."""
        if not self.exists(folder):
            self.make_folder(folder)
            self._fs.deleteOnExit(self._path(folder))

    @contextmanager
    def temporary_folder(self, folder: str) -> Iterator[None]:
        """Create a folder and delete it when the block exits. It must not already exist."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self.make_folder(folder)
        try:
            yield
        finally:
            self._fs.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`; an existing target is never overwritten."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode("utf-8"))

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically."""
        with self._creating(path) as stream:
            stream.write(content)

    def concatenate(self, parts: Iterable[str], path: str) -> None:
        """Concatenate the files in `parts` into a new file, streaming through a small buffer."""
        io_utils = JavaClass("org.apache.hadoop.io.IOUtils", self._gateway)
        with self._creating(path) as stream:
            for part in map(self._path, parts):
                with closing(part.getFileSystem(self._conf).open(part)) as source:
                    io_utils.copyBytes(source, stream, self._conf, False)

    @contextmanager
    def _creating(self, path: str) -> Iterator[JavaObject]:
        if self.exists(path):
            raise FileExistsError(path)
        folder = self.qualified(path).rpartition("/")[0]
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            yield stream
        self.move(temp_path, path)
