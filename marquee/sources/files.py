"""Small-file I/O on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory, which need not exist yet, on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self.location = self._to_path(path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self.file_system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self.file_system.exists(self.location):
            return []
        entries = self.file_system.listStatus(self.location)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self.file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        temp_path = self._child(f".{uuid4().hex}.draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self.file_system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _child(self, name: str):
        return self._to_path(self.location, name)
