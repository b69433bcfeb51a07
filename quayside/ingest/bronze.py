"""Bronze layer storage: raw records as JSON Lines, with one snapshot per entity and run.

Unlike a JSON array, JSON Lines can be written and read in parallel. Files are gzipped because
every line repeats the field names. Uncompressed snapshots can also be read.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.frames import union_all
from quayside.schemas import ENTITIES, WIDE_RECORD_NO_TYPE, Entity
from quayside.sources.snapshots import SNAPSHOT, SnapshotFolder

_MAX_ITEMS_PER_CONTAINER = 10**10
# Gzip is not splittable, so cap the records per file to read large snapshots in parallel.
_FILE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": "500000",
}


def input_position(container_id_col: str, item_no_col: str) -> Column:
    """Build a numeric sort key that orders records by file or response, then by position in it.

    The type is wide enough for any 64-bit ID, so records can be numbered without a prior count.
    """
    position = F.col(container_id_col).cast(
        "decimal(19,0)"
    ) * _MAX_ITEMS_PER_CONTAINER + F.col(item_no_col)
    return position.cast(WIDE_RECORD_NO_TYPE)


class BronzeBatch(NamedTuple):
    """Raw records by entity, with one metadata row per source file.

    ``files`` has at least the columns ``snapshot_name``, ``file_state`` and ``records`` (the
    file's record count).
    """

    records: dict[Entity, DataFrame]
    files: DataFrame


class BronzeFolder:
    """Stores snapshots named ``<raw table>_<run id>``, in one subfolder per raw table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def land(
        self, entity: Entity, records: DataFrame, run_ids: Iterable[str] = ()
    ) -> list[str]:
        """Commit a snapshot for each run in ``records`` or ``run_ids``, and return their names.

        A run without records gets an empty snapshot, so a stale one is not read as the latest.
        Landing a run again overwrites its snapshot. Columns outside the raw schema are preserved.
        """
        names = [entity.snapshot_prefix + run_id for run_id in run_ids]
        return self._snapshots(entity).write(
            _with_snapshot_name(entity, records), names, **_FILE_OPTIONS
        )

    def stage(self, entity: Entity, records: DataFrame) -> dict[str, str]:
        """Stage records for a later :meth:`commit`, and return the staging folder by run ID."""
        staged_folders = self._snapshots(entity).stage(
            _with_snapshot_name(entity, records), **_FILE_OPTIONS
        )
        prefix = entity.snapshot_prefix
        if not all(name.startswith(prefix) for name in staged_folders):
            raise TypeError(
                f"the run_id of a record of {entity.raw_table} is null, not text"
            )
        return {
            name.removeprefix(prefix): folder for name, folder in staged_folders.items()
        }

    def commit(
        self, entity: Entity, staged: Mapping[str, str], run_ids: Iterable[str]
    ) -> None:
        """Commit the staged runs, along with empty snapshots for the remaining ``run_ids``."""
        prefix = entity.snapshot_prefix
        folders = {prefix + run_id: folder for run_id, folder in staged.items()}
        self._snapshots(entity).commit(folders, [prefix + run_id for run_id in run_ids])

    def names(self, entity: Entity) -> list[str]:
        """List the names of an entity's complete snapshots in ascending order."""
        return self._snapshots(entity).names()

    def latest_names(self, entity: Entity, count: int = 1) -> list[str]:
        """Return an entity's last ``count`` snapshot names in descending order."""
        return self.names(entity)[::-1][:count]

    def latest(self) -> dict[Entity, str]:
        """Return the latest snapshot name for each entity that has a snapshot."""
        return {
            entity: name for entity in ENTITIES for name in self.latest_names(entity)
        }

    def read(
        self, entity: Entity, schema: StructType, names: Collection[str] | None = None
    ) -> DataFrame:
        """Read the named snapshots (default: all) with ``schema``, appending ``snapshot_name``."""
        return self._snapshots(entity).read(
            StructType(list(schema)).add(SNAPSHOT, "string"), names
        )

    def records(self, entity: Entity, snapshot_name: str) -> DataFrame:
        """Read one snapshot using the schema of the entity's raw table."""
        schema = StructType.fromDDL(entity.raw_schema(WIDE_RECORD_NO_TYPE))
        return self.read(entity, schema, [snapshot_name]).drop(SNAPSHOT)

    def load(self, snapshots: Mapping[Entity, str]) -> BronzeBatch:
        """Load the records of the given snapshots, along with per-file record counts.

        This class wrote the files, so a corrupt file fails the read instead of being skipped,
        and counting lines is enough to get the record count.
        """
        records = {
            entity: self.records(entity, name) for entity, name in snapshots.items()
        }
        file_stats = union_all(
            self._snapshots(entity, "text")
            .read(StructType().add("value", "string"), [name])
            .groupBy(F.input_file_name().alias("file_path"))
            .agg(F.count("*").alias("records"))
            .withColumns({SNAPSHOT: F.lit(name), "file_state": F.lit("ok")})
            for entity, name in snapshots.items()
        )
        return BronzeBatch(records, file_stats)

    def _snapshots(self, entity: Entity, file_format: str = "json") -> SnapshotFolder:
        return SnapshotFolder(
            self.spark, f"{self.folder}/{entity.raw_table}", file_format
        )


def _with_snapshot_name(entity: Entity, records: DataFrame) -> DataFrame:
    return records.withColumn(
        SNAPSHOT, F.concat(F.lit(entity.snapshot_prefix), "run_id")
    )
