"""Access to the raw and cleaned tables of a data folder."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.layers import current, silver
from quayside.schemas import ENTITIES, INVENTORY, PRODUCTS, SHIPMENTS, Entity
from quayside.sources.tables import read_table

# Default as-of date for point-in-time reports.
REPORT_DAY = date(2026, 5, 25)


@dataclass(frozen=True)
class Dataset:
    """Lazy DataFrames over the input tables in ``data_dir``, used by the named queries."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def raw(self, entity: Entity) -> DataFrame:
        """Read an entity's raw records across all runs."""
        return self.table(entity.raw_table)

    def raw_tables(self, *entities: Entity) -> dict[Entity, DataFrame]:
        """Read the raw records of the given entities, defaulting to all entities."""
        return {entity: self.raw(entity) for entity in entities or ENTITIES}

    def products(self) -> DataFrame:
        """Return silver products."""
        return silver.clean_products(self.raw(PRODUCTS))

    def shipments(self) -> DataFrame:
        """Return silver shipments, with one row each time a run ingested a shipment."""
        return silver.clean_shipments(self.raw(SHIPMENTS))

    def inventory(self) -> DataFrame:
        """Return silver stock counts."""
        return silver.clean_inventory(self.raw(INVENTORY))

    def all_counts(self) -> DataFrame:
        """Return standardized stock counts, including duplicates."""
        return silver.standardize_inventory(self.raw(INVENTORY))

    def current_shipments(self) -> DataFrame:
        """Return the current record for each shipment."""
        return current.current_shipments(self.shipments())

    def current_stock(self) -> DataFrame:
        """Return the current stock for each product and warehouse."""
        return current.current_stock(self.all_counts())
