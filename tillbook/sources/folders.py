"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class StorageUsage(NamedTuple):
    files: int
    size: int


def input_size_exceeds(df: DataFrame, threshold_bytes: int) -> bool:
    """Return whether the total size of the input files of ``df`` exceeds ``threshold_bytes``."""
    spark = df.sparkSession
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    paths = (
        spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(file))
        for file in df.inputFiles()
    )
    sizes = (
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
    return any(total > threshold_bytes for total in accumulate(sizes))


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        unqualified_path = self._hadoop_path(path)
        self._files = unqualified_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(unqualified_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        subfolder = self._hadoop_path(self / name)
        if not self._files.exists(subfolder):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(subfolder)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def parquet_usage(self, name: str) -> StorageUsage:
        """Return the number of Parquet files in a subfolder and their total size in bytes."""
        statuses = self._files.listStatus(self._hadoop_path(self / name))
        sizes = [
            status.getLen()
            for status in statuses
            if status.getPath().getName().endswith(".parquet")
        ]
        return StorageUsage(len(sizes), sum(sizes))

    def all_paths(self) -> Iterator[str]:
        """Recursively yield all paths in the folder, including hidden ones. Each depth level is fetched in one batch."""
        pattern = self / "*"
        while statuses := self._files.globStatus(self._hadoop_path(pattern)):
            paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
            yield from self._jvm.scala.Predef.genericWrapArray(paths).mkString(
                "\0"
            ).split("\0")
            pattern += "/*"

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._hadoop_path(path))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._hadoop_path(self / name)
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._files.getUri().getScheme() == "file":
                # A local rename would overwrite a concurrently created file, whereas a hard link fails.
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            elif self._files.exists(target_path) or not self._files.rename(
                temp_path, target_path
            ):
                raise FileExistsError(self / name)
        finally:
            self._files.delete(temp_path, False)
