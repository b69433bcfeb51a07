"""Staging views that filter silver to valid rows and cast timestamps to dates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.schemas import INVENTORY, SHIPMENTS, Entity


@dataclass(frozen=True)
class StagingView:
    """A SQL filter and projection that can be applied to a DataFrame or used as a catalog view."""

    name: str
    entity: Entity
    condition: str
    columns: tuple[str, ...]

    def passes(self) -> Column:
        """Return whether a silver row satisfies the view's filter condition."""
        return F.expr(self.condition)

    def over(self, silver: DataFrame) -> DataFrame:
        """Apply the view's filter and projection to a silver DataFrame."""
        return silver.where(self.passes()).selectExpr(*self.columns)

    def query(self, silver_table: str) -> str:
        """Return the SQL query that defines the view over ``silver_table``."""
        return f"SELECT {', '.join(self.columns)} FROM {silver_table} WHERE {self.condition}"


# The casts handle both native silver types and tables published with string columns.
STG_SHIPMENTS = StagingView(
    name="stg_shipments",
    entity=SHIPMENTS,
    condition="shipment_id IS NOT NULL AND freight_cost_usd > 0",
    columns=(
        "shipment_id",
        "product_code",
        "product_name",
        "brand",
        "supplier",
        "status",
        "origin_warehouse",
        "dest_warehouse",
        "quantity_units",
        "freight_cost_usd",
        "unit_weight_kg",
        "transit_days",
        "CAST(ship_date AS DATE) AS ship_date",
        "CAST(expected_delivery AS DATE) AS expected_delivery_date",
        "category",
        "silver_loaded_at",
    ),
)
STG_INVENTORY = StagingView(
    name="stg_inventory",
    entity=INVENTORY,
    condition="product_code IS NOT NULL",
    columns=(
        "warehouse",
        "product_code",
        "product_name",
        "brand",
        "category",
        "supplier",
        "stock_units",
        "reorder_point",
        "unit_cost_usd",
        "total_inventory_value",
        "CAST(needs_reorder AS BOOLEAN) AS needs_reorder",
        "CAST(snapshot_date AS DATE) AS snapshot_date",
    ),
)
STAGING_VIEWS = (STG_SHIPMENTS, STG_INVENTORY)
