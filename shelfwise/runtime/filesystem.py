"""Metadata and small-file I/O for any file system Spark can read, including object stores."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, using the session's default scheme and host if needed."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def create(self, content: str | bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
        self._write(temp_path, content)
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.uri())

    def overwrite(self, content: str | bytes) -> None:
        self._write(self._path, content)

    def read(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def signature(self) -> str:
        """Return a fingerprint of the path, modification time and size, for change detection."""
        status = self._files.getFileStatus(self._path)
        summary = self._files.getContentSummary(self._path)
        parts = (
            status.getPath().toString(),
            status.getModificationTime(),
            summary.getLength(),
        )
        return "|".join(map(str, parts))

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def _write(self, path: object, content: str | bytes) -> None:
        stream = self._files.create(path, True)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
