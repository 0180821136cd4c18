"""Read and write small text files on the file system where Spark stores its tables."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class SharedFileSystem:
    """Wrapper around the Hadoop file system for `root`, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, for readers that lack Hadoop's defaults."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def qualified(self, path: str) -> str:
        """Return the unescaped, fully qualified path that Spark's readers and catalog expect."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(path)
        )

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files in a folder."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def read(self, path: str) -> str:
        """Read a file as text."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, path: str, text: str) -> None:
        """Create a file via a temporary path and a rename, so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.commit(temp_path, path)

    def commit(self, temp_path: str, path: str) -> None:
        """Rename a completed file or folder to its final path, which must not already exist."""
        final_path = self._path(path)
        if self._system.exists(final_path) or not self._system.rename(
            self._path(temp_path), final_path
        ):
            raise FileExistsError(
                f"Could not create {path}; is another job writing there?"
            )

    def discard(self, folder: str) -> None:
        """Recursively delete a scratch folder. Use only on folders created by this run."""
        self._system.delete(self._path(folder), True)

    def discard_at_exit(self, folder: str) -> None:
        """Mark a scratch folder for deletion on exit. Use only on folders created by this run."""
        self._system.deleteOnExit(self._path(folder))
