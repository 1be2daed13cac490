"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_type(str(location))
        self.file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self.file_system.makeQualified(path).toString()

    def path(self, name: str):
        """Resolve a relative name to a Hadoop path."""
        return self._path_type(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path."""
        return self.file_system.exists(self.path(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names directly under ``subfolder``, or ``[]`` if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self.file_system.listStatus(self.path(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def glob(self, pattern: str) -> list[str]:
        """Return the URIs of files and directories matching a relative glob pattern."""
        entries = self.file_system.globStatus(self.path(pattern)) or []
        return [entry.getPath().toString() for entry in entries]

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self.file_system.open(self.path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        target = self.path(name)
        temp_path = self.path(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.file_system.exists(target) or not self.file_system.rename(
            temp_path, target
        ):
            raise FileExistsError(f"{self.uri}/{name}")
