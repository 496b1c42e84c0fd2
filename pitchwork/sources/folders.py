"""Path operations for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._handle)

    def is_folder(self) -> bool:
        """Return whether this path is a folder. The path must exist."""
        return self._files.getFileStatus(self._handle).isDirectory()

    def qualified(self) -> str:
        """Return the fully qualified path, with its scheme, as Spark reports it in file paths."""
        return self._files.makeQualified(self._handle).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or [] if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._handle)
        )

    def files(self, pattern: str) -> Iterator[tuple[str, int, int]]:
        """Recursively yield (relative path, size in bytes, mtime in ms) for files under a glob."""
        root_length = len(self.qualified().rstrip("/")) + 1
        stack = list(self._files.globStatus((self / pattern)._handle) or ())
        while stack:
            entry = stack.pop()
            if entry.isDirectory():
                stack.extend(self._files.listStatus(entry.getPath()))
            else:
                path = entry.getPath().toString()[root_length:]
                yield path, entry.getLen(), entry.getModificationTime()

    def copy_to(self, target: Location) -> None:
        """Copy the file to `target` as a stream, without loading it into memory."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            self._files, self._handle, target._files, target._handle, False, hadoop_conf
        )

    def move_to(self, target: Location) -> None:
        """Move the file or folder to `target`, which must not exist."""
        self._files.mkdirs(target._handle.getParent())
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise FileExistsError(f"{target.path} was written by someone else")

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        temp_path = self._handle.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._handle):
            raise FileExistsError(f"{self.path} was written by someone else")


class UniqueFolder(Location):
    """A folder with a unique random name. This is the only kind of path the library deletes."""

    def __init__(self, parent: Location, prefix: str):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(parent.spark, (parent / self.name).path)

    def make(self) -> None:
        """Create the empty folder."""
        self._files.mkdirs(self._handle)

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._handle, True)

    def discard_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits. It must already exist."""
        self._files.deleteOnExit(self._handle)
