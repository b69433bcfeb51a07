"""Silver job: clean raw records, write a new table version and reconcile row counts."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.concurrency import map_concurrently, run_concurrently
from quayside.functions.exact import sum_or_zero
from quayside.functions.nulls import fill_null
from quayside.ingest.bronze import BronzeBatch
from quayside.ingest.landing import is_unreadable
from quayside.layers.silver import CLEANERS
from quayside.operators.frames import literal_columns, union_all
from quayside.plans.measures import total_units
from quayside.run import RunContext
from quayside.schemas import ENTITIES, Entity
from quayside.sources.versions import VersionStore

logger = logging.getLogger(__name__)

FILE_AUDIT_TABLE = "bronze_file_states"
LOADED_AT = "silver_loaded_at"


class BronzeSource(Protocol):
    """A source of raw snapshots, implemented by ``LandedFiles`` and ``BronzeFolder``."""

    def latest(self) -> dict[Entity, str]:
        """Return the latest snapshot name for each entity that has a snapshot."""

    def load(self, snapshots: Mapping[Entity, str]) -> BronzeBatch:
        """Load the records and file states of the given snapshots."""


class CleaningResult(NamedTuple):
    """A stored silver version and the number of raw records removed by cleaning."""

    table: DataFrame
    rows_removed: int


def write_silver(
    raw_df: DataFrame, entity: Entity, silver_store: VersionStore, run: RunContext
) -> DataFrame:
    """Clean an entity's raw records, write them as this run's version and read it back."""
    cleaned_df = run.stamp(CLEANERS[entity](raw_df), LOADED_AT)
    return silver_store.write(cleaned_df, entity.silver_table, run.id)


def write_silver_tables(
    raw_tables: Mapping[Entity, DataFrame], silver_store: VersionStore, run: RunContext
) -> dict[Entity, DataFrame]:
    """Run :func:`write_silver` for several entities concurrently."""
    silver_tables = map_concurrently(
        silver_store.spark,
        lambda entity: write_silver(raw_tables[entity], entity, silver_store, run),
        raw_tables,
    )
    return dict(zip(raw_tables, silver_tables))


def clean_table(
    raw_df: DataFrame, entity: Entity, silver_store: VersionStore, run: RunContext
) -> CleaningResult:
    """Write the silver version of one raw table and report how many records were removed."""
    silver_df, rows_in = run_concurrently(
        silver_store.spark,
        lambda: write_silver(raw_df, entity, silver_store, run),
        raw_df.count,
    )
    rows_removed = rows_in - silver_df.count()
    logger.info(
        "%s: removed %d of %d records", entity.silver_table, rows_removed, rows_in
    )
    return CleaningResult(silver_df, rows_removed)


def latest_snapshots(source: BronzeSource) -> dict[Entity, str]:
    """Return each entity's latest snapshot name, or raise ``FileNotFoundError`` if any has none."""
    snapshots = source.latest()
    missing = [entity.raw_table for entity in ENTITIES if entity not in snapshots]
    if missing:
        raise FileNotFoundError(f"no bronze snapshot of {', '.join(missing)}")
    return snapshots


def audit_files(
    files: DataFrame, silver_store: VersionStore, run: RunContext
) -> DataFrame:
    """Write the state of each input file to the audit table and warn about unreadable files.

    Returns ``files``, ``bad_files`` and ``rows_in`` per ``snapshot_name``.
    """
    file_states = silver_store.write(files, FILE_AUDIT_TABLE, run.id)
    unreadable_count = file_states.where(is_unreadable()).count()
    if unreadable_count:
        audit_path = silver_store.path(FILE_AUDIT_TABLE, run.id)
        logger.warning(
            "skipped %d unreadable bronze files; see %s", unreadable_count, audit_path
        )
    return file_states.groupBy("snapshot_name").agg(
        F.count("*").alias("files"),
        F.count_if(is_unreadable()).alias("bad_files"),
        sum_or_zero("records").alias("rows_in"),
    )


def refresh_silver(
    source: BronzeSource, silver_store: VersionStore, run: RunContext
) -> DataFrame:
    """Build all three silver tables from the latest snapshots and return row counts for each."""
    snapshots = latest_snapshots(source)
    raw_tables, files = source.load(snapshots)
    input_metrics, silver_tables = run_concurrently(
        silver_store.spark,
        lambda: audit_files(files, silver_store, run),
        lambda: write_silver_tables(raw_tables, silver_store, run),
    )
    output_metrics = union_all(
        silver_df.agg(
            *literal_columns(entity=entity.name, snapshot_name=snapshots[entity]),
            F.count("*").alias("rows_out"),
            total_units(silver_df),
        )
        for entity, silver_df in silver_tables.items()
    )
    return output_metrics.join(input_metrics, "snapshot_name", "left").select(
        "entity",
        "snapshot_name",
        *(fill_null(name, 0).alias(name) for name in ("files", "bad_files", "rows_in")),
        (fill_null("rows_in", 0) - F.col("rows_out")).alias("rows_removed"),
        "rows_out",
        "total_units",
    )
