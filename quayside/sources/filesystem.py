"""File system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of ``name`` under this directory."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def glob(self, pattern: str) -> list[list[str]]:
        """Return the relative paths matching a glob pattern, each split into its components."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        matches = self._files.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
        depth = pattern.count("/") + 1
        return [
            match.getPath().toString().split("/")[-depth:] for match in matches or []
        ]

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._hadoop_path(self.child(name)))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        with closing(self._files.create(self._hadoop_path(self.child(name)))) as stream:
            stream.write(text.encode())

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        paths = [self._hadoop_path(self.child(file)) for file in (temp_name, name)]
        if self.has(name) or not self._files.rename(*paths):
            raise FileExistsError(f"another job has written {self.child(name)}")


def write_with_success_marker(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite all of ``path`` with Parquet data, writing the success marker last.

    Both options are set explicitly because readers rely on them regardless of cluster defaults.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(*partition_by)
        .parquet(path)
    )
