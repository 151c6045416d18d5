"""File operations for any file system Spark is configured to use: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._path)

    def has_files(self) -> bool:
        """Return whether this path is a file, or a folder with an entry that Spark doesn't treat as hidden."""
        return self.is_file() or bool(
            self._system.globStatus(self._path_class(self._path, "[^_.]*"))
        )

    def make_folder(self) -> None:
        """Create this folder and its parents if they don't exist."""
        self._system.mkdirs(self._path)

    def find(self, pattern: str) -> list[str]:
        """List the full paths under this folder that match a glob pattern."""
        matches = self._system.globStatus(self._path_class(self._path, pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def names(self, pattern: str) -> list[str]:
        """List the names of this folder's entries that match a glob pattern."""
        return [path.rpartition("/")[2] for path in self.find(pattern)]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the modification time in milliseconds since the Unix epoch."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file at this path."""
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Atomically create a small file at this path by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not publish {self._path.toString()}")


class ManagedFolder(Location):
    """A folder created by the current run. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()
        self.path = path

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete this folder, or one of the subfolders written by the current run."""
        self._system.delete(
            self._path_class(self._path, subfolder) if subfolder else self._path, True
        )

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._path)
