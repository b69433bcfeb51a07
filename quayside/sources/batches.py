"""Incrementally updated Parquet tables with atomic, idempotent batch commits.

Each batch writes only to new directories and is committed once a manifest references them.
Existing files are never modified, interrupted batches are invisible, and replayed batches are
skipped. A table with a time column is partitioned by week, and a batch touches only the affected
weeks. Once a week has enough parts of the same generation, they are compacted into one part of
the next generation, so its part count grows logarithmically with its batch count. Each table
supports only one writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.nulls import fill_null
from quayside.functions.times import week_number
from quayside.sources.filesystem import Folder, write_with_success_marker
from quayside.sources.manifests import ManifestLog

PARTS_PER_GENERATION = 4

_WEEK = "week"
_UNDATED = "undated"

Week = int | None
Reducer = Callable[[DataFrame], DataFrame]


class Part(NamedTuple):
    """A directory of data files. ``generation`` is how many times its rows were compacted."""

    week: Week
    folder: str
    generation: int


def _collect_weeks(rows: DataFrame, time_column: str) -> set[Week]:
    """Collect the distinct weeks in ``rows``. The date range bounds the result size."""
    return {
        week for (week,) in rows.select(week_number(time_column)).distinct().collect()
    }


class BatchTable:
    """Base class providing the storage layout, reads and commits for batch tables."""

    time_column: str | None = None

    def __init__(
        self, spark: SparkSession, folder: str, time_column: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.time_column = time_column or self.time_column
        self._manifests = ManifestLog(self.folder)

    def next_batch_id(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        latest = self._manifests.last()
        return latest["batch"] + 1 if latest else 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        manifest = self._state_before(batch_id + 1)
        return manifest is not None and manifest["batch"] == batch_id

    def progress(self) -> object:
        """Return the most recently committed source progress, or None if none was recorded."""
        return (self._manifests.last() or {}).get("progress")

    def read(
        self, before: int | None = None, weeks: Collection[Week] | None = None
    ) -> DataFrame:
        """Read the current table or its state ``before`` a batch, optionally only ``weeks``."""
        return self._stored(before, weeks)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a batch."""
        return self._scan(self._written_by(batch_id))

    def weeks_of_batch(self, batch_id: int) -> set[Week]:
        """Return the week partitions written by a batch."""
        return {part.week for part in self._written_by(batch_id)}

    def stored_before(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Read the data committed by earlier batches, pruned to the weeks present in ``rows``."""
        if self._state_before(batch_id) is None:
            return rows.limit(0)
        weeks = _collect_weeks(rows, self.time_column) if self.time_column else None
        return self._stored(batch_id, weeks)

    def _stored(self, before: int | None, weeks: Collection[Week] | None) -> DataFrame:
        manifest = (
            self._manifests.last() if before is None else self._state_before(before)
        )
        parts = map(Part._make, manifest["parts"] if manifest else [])
        return self._scan(part for part in parts if weeks is None or part.week in weeks)

    def _state_before(self, batch_id: int) -> dict | None:
        index = bisect_left(
            self._manifests, batch_id, key=lambda manifest: manifest["batch"]
        )
        return self._manifests[index - 1] if index else None

    def _written_by(self, batch_id: int) -> list[Part]:
        manifest = self._state_before(batch_id + 1)
        if manifest is None or manifest["batch"] != batch_id:
            raise FileNotFoundError(
                f"no complete batch {batch_id} in {self.folder.path}"
            )
        return [Part(*part) for part in manifest["written"]]

    def _scan(self, parts: Iterable[Part]) -> DataFrame:
        manifest = self._manifests.last()
        if manifest is None:
            raise FileNotFoundError(f"no table in {self.folder.path}")
        schema = StructType.fromJson(manifest["schema"])
        paths = [self.folder.child(part.folder) for part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(
        self,
        batch_id: int,
        build_rows: Callable[[], DataFrame],
        replaces: bool = False,
        progress: object = None,
    ) -> None:
        """Commit a batch, appending to its week partitions or, if ``replaces``, replacing them."""
        latest = self._manifests.last() or {}
        if latest and batch_id <= latest["batch"]:
            if self.has_batch(batch_id):
                return
            raise ValueError(f"batch {batch_id} is out of order for {self.folder.path}")
        rows = build_rows()
        new_parts = self._write(rows, f"batch-{batch_id}", generation=0)
        replaced_weeks = {part.week for part in new_parts} if replaces else set()
        parts = [Part(*part) for part in latest.get("parts", [])]
        parts = [part for part in parts if part.week not in replaced_weeks] + new_parts
        manifest = {
            "batch": batch_id,
            "schema": latest.get("schema") or rows.schema.jsonValue(),
            "progress": latest.get("progress") if progress is None else progress,
            "written": new_parts,
            "parts": self._compacted(parts, batch_id),
        }
        self._manifests.append(manifest)

    def _compacted(
        self, parts: list[Part], batch_id: int, generation: int = 0
    ) -> list[Part]:
        by_week: dict[Week, list[Part]] = {}
        for part in parts:
            if part.generation == generation:
                by_week.setdefault(part.week, []).append(part)
        eligible = {
            p for ps in by_week.values() if len(ps) >= PARTS_PER_GENERATION for p in ps
        }
        if not eligible:
            return parts
        rows = self._condense(self._scan(eligible))
        compacted = self._write(
            rows, f"compacted-{batch_id}-{generation}", generation + 1
        )
        remaining = [part for part in parts if part not in eligible]
        return self._compacted(remaining + compacted, batch_id, generation + 1)

    def _condense(self, rows: DataFrame) -> DataFrame:
        """Prepare the rows of the parts being compacted for rewriting."""
        return rows if self.time_column else rows.hint("rebalance")

    def _write(self, rows: DataFrame, name: str, generation: int) -> list[Part]:
        path = self.folder.child(name)
        if self.time_column is None:
            write_with_success_marker(rows, path)
            return [Part(None, name, generation)]
        week = fill_null(week_number(self.time_column).cast("string"), _UNDATED)
        write_with_success_marker(
            rows.withColumn(_WEEK, week).hint("rebalance", _WEEK), path, _WEEK
        )
        values = (
            partition.split("=")[1]
            for _, partition in self.folder.glob(f"{name}/{_WEEK}=*")
        )
        return [
            Part(
                None if value == _UNDATED else int(value),
                f"{name}/{_WEEK}={value}",
                generation,
            )
            for value in values
        ]


class AppendOnlyTable(BatchTable):
    """A table whose batches only append rows."""

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append all rows as one batch."""
        self._commit(batch_id, lambda: rows)

    def insert_unseen(
        self,
        batch_id: int,
        rows: DataFrame,
        keys: Sequence[str],
        progress: object = None,
        keys_df: DataFrame | None = None,
    ) -> None:
        """Insert the rows whose key is not already in the table, using null-safe equality.

        ``rows`` must be unique on ``keys``, which must include the table's time column. Partition
        pruning evaluates ``rows`` again, unless ``keys_df`` provides the same keys more cheaply.
        """

        def find_new_rows() -> DataFrame:
            pruning_df = rows if keys_df is None else keys_df
            stored_df = (
                self.stored_before(batch_id, pruning_df).select(*keys).alias("stored")
            )
            join_cond = [
                F.col(f"offered.{key}").eqNullSafe(F.col(f"stored.{key}"))
                for key in keys
            ]
            return rows.alias("offered").join(stored_df, join_cond, "left_anti")

        self._commit(batch_id, find_new_rows, progress=progress)


class CopyOnWriteTable(BatchTable):
    """A table with one row per key, where each batch rewrites the week partitions it changes."""

    def merge(self, batch_id: int, changes: DataFrame, reduce_rows: Reducer) -> None:
        """Upsert ``changes`` by applying ``reduce_rows`` to their union with the existing rows.

        Rows that are merged into one must have the same value in the table's time column.
        """

        def merge_changes() -> DataFrame:
            return reduce_rows(
                self.stored_before(batch_id, changes).unionByName(changes)
            )

        self._commit(batch_id, merge_changes, replaces=True)

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the week partitions present in ``rows``, or the whole unpartitioned table."""
        self._commit(batch_id, lambda: rows, replaces=True)


class MergeOnReadTable(BatchTable):
    """A table with one row per key, where each batch appends only the changed rows.

    ``reduce_rows`` selects one row per key. It runs on every batch, compaction and read, so its
    result must be the same even if subsets of the input have already been reduced.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        reduce_rows: Reducer,
    ) -> None:
        super().__init__(spark, folder)
        self._keys = list(keys)
        self._reduce_rows = reduce_rows

    def update(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert ``changes`` without looking up the existing rows."""
        self._commit(batch_id, lambda: self._reduce_rows(changes))

    def read(
        self, before: int | None = None, weeks: Collection[Week] | None = None
    ) -> DataFrame:
        """Read the merged row for each key, either current or from ``before`` a batch."""
        return self._reduce_rows(self._stored(before, weeks))

    def rows_for(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Look up the pre-batch rows for the keys in ``changes``, without sorting other rows."""
        stored = self.stored_before(batch_id, changes)
        return self._reduce_rows(
            stored.join(changes.select(*self._keys), self._keys, "left_semi")
        )

    def _condense(self, rows: DataFrame) -> DataFrame:
        return self._reduce_rows(rows)
