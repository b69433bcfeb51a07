"""Versioned tables, where each run writes a full new version alongside the earlier ones."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from quayside.run import RUN_ID_PATTERN
from quayside.sources.filesystem import (
    SUCCESS_MARKER,
    Folder,
    write_with_success_marker,
)


class VersionStore:
    """A directory of Parquet tables named ``<table>_<run id>``.

    A version is visible only once its success marker exists, so partial writes are never read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)

    def path(self, table: str, run_id: str) -> str:
        """Return the path of a table version, whether or not it exists."""
        return self.folder.child(f"{table}_{run_id}")

    def is_complete(self, table: str, run_id: str) -> bool:
        """Return whether a run has finished writing a table."""
        return self.folder.has(f"{table}_{run_id}/{SUCCESS_MARKER}")

    def run_ids(self, table: str) -> list[str]:
        """Return the IDs of the runs with a complete version of a table, oldest first."""
        markers = self.folder.glob(f"{table}_*/{SUCCESS_MARKER}")
        suffixes = (name.removeprefix(f"{table}_") for name, _ in markers)
        return sorted(
            suffix for suffix in suffixes if re.fullmatch(RUN_ID_PATTERN, suffix)
        )

    def read(self, table: str, run_id: str | None = None) -> DataFrame:
        """Read a run's version, defaulting to the complete version with the highest run ID."""
        run_id = run_id or max(self.run_ids(table), default=None)
        if run_id is None or not self.is_complete(table, run_id):
            requested = f"{table}_{run_id}" if run_id else table
            raise FileNotFoundError(
                f"no complete version of {requested} in {self.folder.path}"
            )
        return self.spark.read.parquet(self.path(table, run_id))

    def write(
        self, df: DataFrame, table: str, run_id: str, *partition_by: str
    ) -> DataFrame:
        """Write a run's version, overwriting any earlier attempt of that run, and read it back."""
        path = self.path(table, run_id)
        write_with_success_marker(df, path, *partition_by)
        return self.spark.read.schema(df.schema).parquet(path)
