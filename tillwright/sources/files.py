"""Path operations on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, used for listings and small marker files. Use DataFrames for data I/O."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def modified_at(self) -> int:
        return self._fs.getFileStatus(self._hadoop_path).getModificationTime()

    def folders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        statuses = self._fs.listStatus(self._hadoop_path) if self.exists() else []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Recursively delete this folder. Use only on uniquely named folders that the current job created."""
        self._fs.delete(self._hadoop_path, True)
