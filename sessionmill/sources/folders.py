"""Folder operations on the file system that Spark is configured for."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme that a catalog requires."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def create(self) -> None:
        """Create the folder and its parents if they are missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path) and not file_system.mkdirs(path):
            raise OSError(f"Cannot create {self.path}")

    def create_temporary(self) -> None:
        """Create a folder that is deleted when the application exits. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def read_bytes(self) -> bytes:
        """Read the file at this path into memory. Intended for small files."""
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file at this path. An existing file is never overwritten."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content)

    def move_to(self, target: Folder) -> None:
        """Rename the folder. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        file_system, path = self._resolve()
        if not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
