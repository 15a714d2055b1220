"""Basic file operations on any Hadoop-compatible file system.

Publishing relies on atomic renames, as Structured Streaming checkpoints do.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Return a stream reader that reads up to ``max_files`` files per trigger, oldest first (default: no limit)."""
    return (
        spark.readStream
        if max_files is None
        else spark.readStream.option("maxFilesPerTrigger", max_files)
    )


class FileSystem:
    """Wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """List the sorted names in ``directory`` that start with ``prefix``, excluding those hidden from Spark."""
        if not self.exists(directory):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(
            name
            for name in entries
            if name.startswith(prefix) and not name.startswith(("_", "."))
        )

    def rename(self, source: str, target: str) -> None:
        """Atomically rename a file or directory. ``target`` must not exist."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Cannot move {source} to {target}.")

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` exists and is a file."""
        return self.exists(path) and self._fs.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path(path)).getLen()

    def byte_at(self, path: str, offset: int) -> int:
        """Read the byte at ``offset`` in a file."""
        stream = self._fs.open(self._path(path))
        try:
            stream.seek(offset)
            return stream.read()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically, so readers never see partial content."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, target):
            self._replace(temp_path, target)

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Callers must only pass paths they wrote in the current run."""
        self._fs.delete(self._path(path), True)

    def _replace(self, source: JavaObject, target: JavaObject) -> None:
        """Rename over an existing file, which on HDFS requires the explicit ``OVERWRITE`` option."""
        hadoop = self._jvm.org.apache.hadoop.fs
        options = SparkSession.active().sparkContext._gateway.new_array(
            hadoop.Options.Rename, 1
        )
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(self._fs.getUri(), self._settings).rename(
            source, target, options
        )
