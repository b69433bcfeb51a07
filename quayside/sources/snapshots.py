"""Storage for a table's named snapshots, many of which can be written in a single Spark job."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.sources.filesystem import Folder
from quayside.sources.manifests import ManifestLog

SNAPSHOT = "snapshot_name"

_LOAD = "load"


class SnapshotFolder:
    """A table whose snapshots are stored under ``load=<id>/snapshot_name=<name>``.

    Each write creates a new load, which is committed once a manifest references it. A partially
    written snapshot is therefore never listed, and its previous version remains readable.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.file_format = file_format
        self._manifests = ManifestLog(self.folder)

    def write(
        self, rows: DataFrame, names: Collection[str] = (), **options: str
    ) -> list[str]:
        """Overwrite the snapshots named in ``rows`` or ``names`` and return their names.

        A name with no rows becomes an empty snapshot. Other snapshots are unchanged. ``options``
        are passed to the DataFrameWriter.
        """
        return self.commit(self.stage(rows, **options), names)

    def stage(self, rows: DataFrame, **options: str) -> dict[str, str]:
        """Write an uncommitted load and return the relative path of each snapshot in it."""
        load_dir = f"{_LOAD}={uuid.uuid4()}"
        # Rebalance so that small snapshots get one file and large ones are split across tasks.
        writer = rows.hint("rebalance", SNAPSHOT).write.partitionBy(SNAPSHOT)
        writer.save(self.folder.child(load_dir), self.file_format, **options)
        return {
            unquote(partition.removeprefix(f"{SNAPSHOT}=")): f"{load_dir}/{partition}"
            for _, partition in self.folder.glob(f"{load_dir}/{SNAPSHOT}=*")
        }

    def commit(
        self, staged: Mapping[str, str], names: Collection[str] = ()
    ) -> list[str]:
        """Commit the staged snapshots, plus any other ``names`` as empty; return their names."""
        new_locations = {**dict.fromkeys(names), **staged}
        self._manifests.append(self._locations() | new_locations)
        return sorted(new_locations)

    def names(self) -> list[str]:
        """Return the sorted names of all committed snapshots, including empty ones."""
        return sorted(self._locations())

    def read(
        self, schema: StructType, names: Collection[str] | None = None
    ) -> DataFrame:
        """Read all snapshots, or only ``names`` without listing the other snapshots' files."""
        locations = self._locations()
        requested = locations.keys() if names is None else set(names)
        if missing := requested - locations.keys():
            raise FileNotFoundError(f"no snapshot {min(missing)} in {self.folder.path}")
        paths = [
            self.folder.child(locations[name]) for name in requested if locations[name]
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.options(basePath=self.folder.path, mode="FAILFAST")
        return reader.load(paths, self.file_format, schema).select(*schema.names)

    def _locations(self) -> dict[str, str | None]:
        """Map each snapshot name to its relative path, or to None if the snapshot is empty."""
        return self._manifests.last() or {}
