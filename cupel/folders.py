"""Read and write small metadata files on any file system Spark is configured to access."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Never used to read or write table rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path(path)
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._root = self._files.makeQualified(hadoop_path)

    def location(self) -> str:
        """Return the folder's fully qualified path, including the scheme."""
        return self._root.toString()

    def encoded_location(self) -> str:
        """Return the URI-encoded authority and path, as they appear in ``_metadata.file_path``."""
        uri = self._root.toUri()
        return (uri.getRawAuthority() or "") + uri.getRawPath()

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists in the folder."""
        return self._files.exists(self._child(name))

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None``."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def modified(self, pattern: str) -> dict[str, float]:
        """Map each name matching a glob pattern to its modification time in epoch seconds."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in matches
        }

    def read(self, name: str) -> str:
        """Read a small file as text."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: str | bytes) -> None:
        """Create a file atomically, so readers never see partial content."""
        temp_name = f"_{uuid4().hex}"
        stream = self._files.create(self._child(temp_name))
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def touch(self, name: str) -> None:
        """Create or overwrite an empty file, updating its modification time."""
        self._files.create(self._child(name)).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self._root}")

    @contextmanager
    def temporary(
        self, prefix: str, keep_if: Callable[[], object] | None = None
    ) -> Iterator[str]:
        """Yield a unique temporary name, and delete the file or folder with that name on exit.

        Cleanup is skipped if ``keep_if()`` is true on exit.
        """
        name = f"{prefix}-{uuid4().hex}"
        try:
            yield name
        finally:
            if not (keep_if and keep_if()):
                self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path(self._root, name)
