"""File system operations not provided by Spark's readers and writers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet data from ``paths``, or return an empty DataFrame if no paths are given."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self.hadoop = self.path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self.hadoop.exists(self.path(path))

    def names(self, folder: str) -> list[str]:
        """List the entry names in ``folder``, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self.hadoop.listStatus(self.path(folder))
        ]

    def make_folder(self, path: str) -> None:
        self.hadoop.mkdirs(self.path(path))

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self.hadoop.create(self.path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        stream = self.hadoop.open(self.path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedFolder:
    """A uniquely named folder created by this run. The library can only delete managed folders."""

    def __init__(self, fs: FileSystem, parent: str, prefix: str):
        self._files = fs
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs.make_folder(self.path)

    def rename(self, target: str) -> None:
        """Move the folder to ``target``, failing if that path already exists."""
        fs = self._files
        if fs.exists(target):
            raise FileExistsError(target)
        if not fs.hadoop.rename(fs.path(self.path), fs.path(target)):
            raise OSError(f"could not rename {self.path} to {target}")
        self.path = target

    def remove(self) -> None:
        self._files.hadoop.delete(self._files.path(self.path), True)

    def remove_at_exit(self) -> None:
        self._files.hadoop.deleteOnExit(self._files.path(self.path))
