"""Metadata operations on any file system that Spark can access."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI for PyArrow, which uses `s3` in place of `s3a` and `s3n`."""
    return re.sub(r"^s3[an]:", "s3:", uri)


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI that PyArrow can use from any node."""
        return to_arrow_uri(
            self._files.makeQualified(self._path).toUri().toASCIIString()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, without URI percent-encoding."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedFolder(Location):
    """A directory newly created by this process. Only such directories may be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._path, True)
