"""File utilities built on the session's Hadoop FileSystem, so they work with any storage backend."""

import uuid

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file rather than a directory."""
        if not self.exists(path):
            raise FileNotFoundError(f"{path} does not exist.")
        return self._fs.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def folders(self, path: str) -> list[str]:
        """Return the immediate subdirectory names of ``path``, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        entries = self._fs.listStatus(self._path(path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` qualified with the scheme and authority of its file system."""
        return self._fs.makeQualified(self._path(path)).toString()

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory at ``path`` that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(f"{path} exists already.")
        self._fs.mkdirs(self._path(path))
        self._fs.deleteOnExit(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically write ``text`` to ``path``. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(f"Another writer has created {path}.")
