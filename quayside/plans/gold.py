"""Gold job that aggregates stored silver versions into business tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayside.concurrency import map_concurrently
from quayside.ingest.landing import is_snapshot_of, read_records
from quayside.layers import gold as aggregates
from quayside.layers.silver import ROUTE_KEY, clean_shipments
from quayside.layers.totals import AggregatedShipments
from quayside.operators.frames import literal_columns, union_all
from quayside.plans.measures import row_count, total_units, total_usd
from quayside.run import RunContext
from quayside.schemas import INVENTORY, SHIPMENTS, Entity
from quayside.sources.snapshots import SNAPSHOT, SnapshotFolder
from quayside.sources.versions import VersionStore

PERFORMANCE_HISTORY = "supplier_performance_history"


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition: its build function, silver inputs and sort key.

    ``build`` may only use shipments through their totals grouped by ``key``.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[Entity, ...]
    key: tuple[str, ...]

    def write(
        self,
        silver: Mapping[Entity, DataFrame | AggregatedShipments],
        gold: VersionStore,
        run: RunContext,
    ) -> DataFrame:
        """Write this run's version of the table and read it back, sorted by key."""
        df = self.build(*(silver[entity] for entity in self.inputs))
        output_df = run.stamp(df, "gold_loaded_at").sortWithinPartitions(*self.key)
        return gold.write(output_df, self.name, run.id).orderBy(*self.key)


SUPPLIER_PERFORMANCE = GoldTable(
    "supplier_performance", aggregates.supplier_performance, (SHIPMENTS,), ("supplier",)
)
WAREHOUSE_INVENTORY_HEALTH = GoldTable(
    "warehouse_inventory_health",
    aggregates.warehouse_inventory_health,
    (INVENTORY,),
    ("warehouse",),
)
ROUTE_ANALYSIS = GoldTable(
    "route_analysis", aggregates.route_analysis, (SHIPMENTS,), ROUTE_KEY
)
CATEGORY_SUMMARY = GoldTable(
    "category_summary",
    aggregates.category_summary,
    (SHIPMENTS, INVENTORY),
    ("category",),
)
GOLD_TABLES = (
    SUPPLIER_PERFORMANCE,
    WAREHOUSE_INVENTORY_HEALTH,
    ROUTE_ANALYSIS,
    CATEGORY_SUMMARY,
)


def refresh_gold(
    silver: VersionStore,
    gold: VersionStore,
    run: RunContext,
    silver_run_id: str | None = None,
    tables: Sequence[GoldTable] = GOLD_TABLES,
) -> DataFrame:
    """Write the gold tables and return the control totals for each.

    Reads the latest complete silver versions unless ``silver_run_id`` is given.
    """
    entities = {entity for table in tables for entity in table.inputs}
    inputs = {
        entity: silver.read(entity.silver_table, silver_run_id) for entity in entities
    }
    # Only shipment totals are computed in a shared pass. Stock totals track every distinct
    # product, so a shared pass would make a task hold each product in memory twice.
    shipment_keys = [table.key for table in tables if SHIPMENTS in table.inputs]
    if len(shipment_keys) > 1:
        inputs[SHIPMENTS] = AggregatedShipments(inputs[SHIPMENTS], shipment_keys)

    def write_and_summarize(table: GoldTable) -> DataFrame:
        df = table.write(inputs, gold, run)
        return df.agg(
            *literal_columns(table_name=table.name),
            row_count(),
            total_units(df),
            total_usd(df),
        )

    return union_all(map_concurrently(gold.spark, write_and_summarize, tables))


def backfill_supplier_performance(files: DataFrame, gold: VersionStore) -> DataFrame:
    """Backfill supplier performance for each shipment snapshot in the landed ``files``.

    Writes one version per snapshot, including empty snapshots, in a single pass. Versions for
    other snapshots are preserved. Returns the full stored history.
    """
    shipments = clean_shipments(read_records(files, SHIPMENTS))
    performance = aggregates.supplier_performance(shipments, within=[SNAPSHOT])
    history = SnapshotFolder(
        gold.spark, gold.folder.child(PERFORMANCE_HISTORY), "parquet"
    )
    snapshot_names_df = (
        files.where(is_snapshot_of(SHIPMENTS)).select(SNAPSHOT).distinct()
    )
    history.write(performance, [name for (name,) in snapshot_names_df.collect()])
    return history.read(performance.schema).select(*performance.columns)
