"""The four gold-layer business tables.

Shipment counts exclude records with a null id, but those records still contribute to status
counts and sums. Means and percentages are rounded half to even.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.exact import half_even, mean_tenths, percentage
from quayside.functions.money import Money
from quayside.layers.silver import ROUTE_KEY
from quayside.layers.totals import Shipments, aggregate_shipments, aggregate_stock


def supplier_performance(shipments: Shipments, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate delivery rate, planned transit time and freight by ``within`` and supplier."""
    keys = [*within, "supplier"]
    return aggregate_shipments(shipments, keys).select(
        *keys,
        F.col("rows_with_id").alias("total_shipments"),
        F.col("delivered").alias("delivered_count"),
        F.col("delayed").alias("delayed_count"),
        _mean_transit().alias("avg_transit_days"),
        _mean_freight().alias("avg_freight_cost_usd"),
        Money.named("freight").dollars().alias("total_freight_cost"),
        F.col("units").alias("total_units_shipped"),
        percentage(F.col("delivered"), F.col("rows_with_id"), half_even).alias(
            "delivery_rate_pct"
        ),
    )


def warehouse_inventory_health(inventory: DataFrame) -> DataFrame:
    """Aggregate stock units, value and reorder alerts per warehouse across all snapshot dates."""
    return build_warehouse_health(aggregate_stock(inventory, ["warehouse"]))


def build_warehouse_health(totals: DataFrame) -> DataFrame:
    """Build the warehouse health table from per-warehouse stock totals.

    Alerts are counted per inventory record but divided by distinct products, so
    ``reorder_alert_pct`` can exceed 100 when a product has multiple records.
    """
    return totals.select(
        "warehouse",
        F.col("skus").alias("total_skus"),
        F.col("units").alias("total_stock_units"),
        Money.named("value").dollars().alias("total_inventory_value"),
        F.col("low_rows").alias("skus_needing_reorder"),
        mean_tenths(F.col("units"), F.col("rows"), half_even).alias(
            "avg_stock_per_sku"
        ),
        Money.named("cost")
        .mean(F.col("rows_with_cost"), half_even)
        .alias("avg_unit_cost"),
        percentage(F.col("low_rows"), F.col("skus"), half_even).alias(
            "reorder_alert_pct"
        ),
    )


def route_analysis(shipments: Shipments) -> DataFrame:
    """Aggregate volume, freight, planned transit time and delays per origin-destination pair."""
    return aggregate_shipments(shipments, ROUTE_KEY).select(
        *ROUTE_KEY,
        F.col("rows_with_id").alias("shipment_count"),
        F.col("units").alias("total_units"),
        _mean_freight().alias("avg_freight_cost"),
        Money.named("freight").dollars().alias("total_freight_cost"),
        _mean_transit().alias("avg_transit_days"),
        F.col("delayed").alias("delayed_shipments"),
        F.concat_ws(" -> ", *ROUTE_KEY).alias("route"),
    )


def category_summary(shipments: Shipments, inventory: DataFrame) -> DataFrame:
    """Full outer join shipment and stock metrics by category, with nulls for a missing side."""
    shipment_metrics = aggregate_shipments(shipments, ["category"]).select(
        "category",
        F.col("rows_with_id").alias("total_shipments"),
        F.col("units").alias("total_units_shipped"),
        Money.named("freight").dollars().alias("total_freight_cost"),
        _mean_transit().alias("avg_transit_days"),
    )
    stock_metrics = aggregate_stock(inventory, ["category"]).select(
        "category",
        Money.named("value").dollars().alias("total_stock_value"),
        F.col("skus").alias("total_skus"),
        F.col("low_rows").alias("skus_needing_reorder"),
    )
    return shipment_metrics.join(stock_metrics, "category", "full")


def _mean_transit() -> Column:
    return mean_tenths(F.col("transit_days"), F.col("rows_with_transit"), half_even)


def _mean_freight() -> Column:
    return Money.named("freight").mean(F.col("rows_with_freight"), half_even)
