"""Full refresh from bronze to the published tables, with support for resuming interrupted runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quayside.concurrency import run_concurrently
from quayside.lake import Lake
from quayside.operators.frames import literal_columns, union_all
from quayside.plans.gold import GOLD_TABLES, refresh_gold
from quayside.plans.measures import row_count, total_units
from quayside.plans.models import MODELS, materialize_models
from quayside.plans.publish import GOLD_SCHEMA, SILVER_SCHEMA, publish_tables
from quayside.plans.silver import (
    BronzeSource,
    audit_files,
    latest_snapshots,
    write_silver_tables,
)
from quayside.run import RunContext
from quayside.schemas import ENTITIES, Entity
from quayside.sources.versions import VersionStore

_PUBLISHED_OBJECTS = (
    *((SILVER_SCHEMA, entity.name) for entity in ENTITIES),
    *((GOLD_SCHEMA, table.name) for table in GOLD_TABLES),
    *((schema, name) for name, schema, _ in MODELS),
)


def build_versions(
    raw_tables: Mapping[Entity, DataFrame],
    lake: Lake,
    run: RunContext,
    resume: bool = False,
) -> set[str]:
    """Write a run's three silver table versions, then build its four gold versions from them.

    With ``resume``, tables that the run has already completed are skipped and their names are
    returned. Progress is inferred from the stored versions; there is no separate state.
    """
    completed = {
        table
        for table, store in _versioned_tables(lake).items()
        if resume and store.is_complete(table, run.id)
    }
    pending_silver = {
        entity: raw_tables[entity]
        for entity in raw_tables
        if entity.silver_table not in completed
    }
    pending_gold = [table for table in GOLD_TABLES if table.name not in completed]
    write_silver_tables(pending_silver, lake.silver, run)
    if pending_gold:
        refresh_gold(
            lake.silver, lake.gold, run, silver_run_id=run.id, tables=pending_gold
        )
    return completed


def resume_refresh(
    raw_tables: Mapping[Entity, DataFrame], lake: Lake, run: RunContext
) -> DataFrame:
    """Resume an interrupted run and report whether each table version was ``kept`` or ``built``."""
    completed = build_versions(raw_tables, lake, run, resume=True)
    return union_all(
        store.read(table, run.id).agg(
            *literal_columns(
                table_name=table, action="kept" if table in completed else "built"
            ),
            row_count(),
        )
        for table, store in _versioned_tables(lake).items()
    )


def full_refresh(
    source: BronzeSource, lake: Lake, run: RunContext, resume: bool = False
) -> DataFrame:
    """Rebuild and publish everything from the latest snapshots; return one row per object.

    Every stage reads this run's versions, even if the lake has newer ones. If a stage fails,
    downstream stages do not run.
    """
    raw_tables, files = source.load(latest_snapshots(source))
    run_concurrently(
        lake.spark,
        lambda: audit_files(files, lake.silver, run),
        lambda: build_versions(raw_tables, lake, run, resume),
    )
    return publish_lake(lake, run)


def publish_lake(lake: Lake, run: RunContext) -> DataFrame:
    """Publish a run's versions and the models to the lake's database; return one row per object."""
    publish_tables(lake.silver, lake.gold, lake.catalog, run.id)
    materialize_models(lake.catalog, run)

    def compute_metrics(schema: str, name: str) -> DataFrame:
        df = lake.catalog.read(schema, name)
        return df.agg(
            *literal_columns(schema_name=schema, object_name=name),
            row_count(),
            total_units(df),
            *literal_columns(refresh_id=run.id),
        )

    return union_all(
        compute_metrics(schema, name.upper()) for schema, name in _PUBLISHED_OBJECTS
    )


def _versioned_tables(lake: Lake) -> dict[str, VersionStore]:
    return {
        **{entity.silver_table: lake.silver for entity in ENTITIES},
        **{table.name: lake.gold for table in GOLD_TABLES},
    }
