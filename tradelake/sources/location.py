"""Paths on any filesystem that Spark can read, for file operations that the DataFrame API does not cover."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from os import PathLike

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Spark ignores files and folders with these prefixes, so they are safe for in-progress writes.
HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A file or folder, accessed through the Hadoop filesystem configured for the session."""

    def __init__(self, spark: SparkSession, path: str | PathLike | Location):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self._text}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> Location:
        """Return the fully qualified location: an absolute path with its scheme."""
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def pattern(self) -> str:
        """Return the path with glob characters escaped, so Spark's readers treat it literally."""
        return re.sub(r"([\\{}\[\]*?])", r"\\\1", self._text)

    def fresh_child(self, prefix: str) -> Location:
        """Return a unique child path with the given prefix."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def read_bytes(self) -> bytes:
        """Read a small file fully into memory."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, content: bytes = b"") -> None:
        """Write a small new file. Raises ``FileExistsError`` if it already exists."""
        fs, path = self._resolve()
        try:
            stream = fs.create(path, False)
        except Py4JJavaError as error:
            if fs.exists(path):
                raise FileExistsError(self._text) from error
            raise
        with closing(stream):
            stream.write(content)

    def touch(self) -> None:
        """Update the modification time of an empty marker file owned by the caller.

        The file is overwritten because object stores have no other way to update the timestamp.
        """
        fs, path = self._resolve()
        fs.create(path, True).close()

    def move_to(self, target: Location) -> None:
        """Rename within the same filesystem. Raises ``FileExistsError`` if the target exists."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path):
            raise FileExistsError(str(target))
        parent = target_path.getParent()
        if not fs.exists(parent):
            fs.mkdirs(parent)
        if not fs.rename(path, target_path):
            raise OSError(f"could not move {self} to {target}")

    def modified_millis(self) -> int:
        fs, path = self._resolve()
        try:
            return fs.getFileStatus(path).getModificationTime()
        except Py4JJavaError as error:
            if not fs.exists(path):
                raise FileNotFoundError(self._text) from error
            raise

    def remove(self) -> None:
        """Delete a file or folder recursively. Use only on paths that the caller has just created."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        """Delete a folder when the application exits. Use only on paths that the caller has just created."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)
