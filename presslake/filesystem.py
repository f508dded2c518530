"""Folder operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._folder = self._fs.makeQualified(hadoop_path)
        self.path: str = self._folder.toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._folder)

    def physical_path(self) -> str:
        """Resolve the path through any mount table. The folder must exist."""
        return self._fs.resolvePath(self._folder).toString()

    def exists(self, name: str) -> bool:
        """Return whether ``name`` exists in the folder."""
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names of the folder or ``subfolder``; empty if it is missing."""
        if not self.exists(subfolder):
            return []
        statuses = self._fs.listStatus(self._child(subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        """Return the size of a file, or the total size of a subfolder, in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def require_all_visible(self) -> None:
        """Raise ``OSError`` if Spark cannot list a direct child of a locally mounted folder.

        Java silently skips names that its locale cannot encode, such as accented ones.
        """
        local_path = self.path.removeprefix("file:")
        if not os.path.isdir(local_path):
            return
        non_ascii_names = {
            name for name in os.listdir(local_path) if not name.isascii()
        }
        if non_ascii_names and (hidden := sorted(non_ascii_names - set(self.names()))):
            raise OSError(
                f"Spark cannot see {hidden} in {local_path}; start it with LC_ALL=C.UTF-8"
            )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raises ``FileExistsError`` if ``name`` exists."""
        tmp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target = self._child(name)
        stream = self._fs.create(tmp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(tmp_path, target):
            self._fs.delete(tmp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._new_path(self._folder, name)


class TemporaryFolder(Folder):
    """A new, randomly named subfolder of ``parent`` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._folder, True)
        self._fs.cancelDeleteOnExit(self._folder)
