"""Directory access on any file system Spark can read: local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for listing a directory and reading and writing small text files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def holds(self, name: str) -> bool:
        """Return whether a path relative to this directory exists."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under a relative path."""
        return self._files.getContentSummary(
            self._hadoop_path(self._root, name)
        ).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def remove(self) -> None:
        """Delete the directory recursively. Use only for scratch directories of the running job."""
        self._files.delete(self._root, True)

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._files.create(self._hadoop_path(self._root, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
