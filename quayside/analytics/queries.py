"""Named queries that run each report against a data directory."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from quayside.analytics import (
    movements,
    products,
    replenishment,
    routes,
    shipments,
    sketches,
    stock,
    suppliers,
)
from quayside.dataset import REPORT_DAY, Dataset
from quayside.layers.gold import route_analysis
from quayside.schemas import PRODUCTS


def supplier_grade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade and rank suppliers by month."""
    return suppliers.grade_trend(Dataset(spark, data_dir).shipments())


def supplier_freight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier's freight cost per kilogram with other suppliers on the same routes."""
    return suppliers.freight_index(Dataset(spark, data_dir).shipments())


def product_sourcing_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each product depends on its main supplier."""
    return suppliers.sourcing_risk(Dataset(spark, data_dir).shipments())


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten routes by shipment count, freight cost and delays."""
    return routes.top_routes(route_analysis(Dataset(spark, data_dir).shipments()))


def route_rolling_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's rolling 28-day delay rate and mean freight cost."""
    return routes.rolling_delay_rate(Dataset(spark, data_dir).shipments())


def freight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shipments whose freight cost is a high outlier for their route."""
    return routes.freight_outliers(Dataset(spark, data_dir).shipments())


def route_backhaul_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume in both directions of each route to identify empty backhauls."""
    return routes.backhaul_balance(Dataset(spark, data_dir).current_shipments())


def overdue_shipments(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Build an aging report of shipments that are open and past due at the start of ``as_of``."""
    current_shipments = Dataset(spark, data_dir).current_shipments()
    return shipments.overdue_shipments(
        current_shipments, datetime.combine(as_of, time.min)
    )


def shipment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and duration of shipment status transitions per supplier."""
    return shipments.status_transitions(Dataset(spark, data_dir).shipments())


def daily_units_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipments and units in transit to each warehouse per day."""
    return shipments.daily_units_in_transit(
        Dataset(spark, data_dir).current_shipments()
    )


def consolidation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments dispatched close enough together to have been consolidated."""
    return shipments.consolidation_groups(Dataset(spark, data_dir).current_shipments())


def shipment_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipments by origin region, category and month, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return shipments.kpi_cube(dataset.shipments(), dataset.table("known_warehouses"))


def warehouse_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each warehouse's inbound and outbound units with its stock."""
    dataset = Dataset(spark, data_dir)
    return stock.warehouse_flow_balance(
        dataset.current_shipments(),
        dataset.current_stock(),
        dataset.table("known_warehouses"),
    )


def low_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List continuous low-stock periods per product and warehouse."""
    return stock.low_stock_spells(Dataset(spark, data_dir).inventory())


def stale_stock_counts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """List stock positions whose latest snapshot is stale on the ``as_of`` date."""
    return stock.find_stale_counts(Dataset(spark, data_dir).all_counts(), as_of)


def stock_at_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each shipment and check its quantity using the last stock snapshot at its origin."""
    dataset = Dataset(spark, data_dir)
    return stock.stock_at_dispatch(dataset.shipments(), dataset.inventory())


def stock_age_by_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory age by allocating current stock to the receipts it came from."""
    dataset = Dataset(spark, data_dir)
    return movements.stock_age_by_receipt(
        dataset.current_stock(), dataset.current_shipments()
    )


def stock_movement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile consecutive stock snapshots against shipments and value the discrepancies."""
    dataset = Dataset(spark, data_dir)
    return movements.reconcile_movements(
        dataset.inventory(), dataset.current_shipments()
    )


def daily_inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse's daily stock level and value."""
    return stock.daily_inventory_value(Dataset(spark, data_dir).all_counts())


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products that need reordering according to their latest snapshot in a warehouse."""
    return replenishment.reorder_alerts(Dataset(spark, data_dir).current_stock())


def reorder_alerts_with_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the reorder alerts that are covered by open inbound shipments."""
    dataset = Dataset(spark, data_dir)
    return replenishment.alerts_with_inbound(
        dataset.current_stock(), dataset.current_shipments()
    )


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate days of cover for each stock position and flag idle stock."""
    dataset = Dataset(spark, data_dir)
    return replenishment.days_of_cover(
        dataset.current_stock(), dataset.current_shipments()
    )


def recommended_reorder_points(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute reorder points from lead times and demand in the eight weeks before ``as_of``."""
    dataset = Dataset(spark, data_dir)
    return replenishment.recommended_reorder_points(
        dataset.current_stock(),
        dataset.current_shipments(),
        last_day=as_of - timedelta(days=1),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by stock value."""
    return products.compute_abc_classes(Dataset(spark, data_dir).current_stock())


def product_tag_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipments and stock value by category, country and label tag."""
    dataset = Dataset(spark, data_dir)
    return products.compute_tag_kpis(
        dataset.raw(PRODUCTS), dataset.shipments(), dataset.current_stock()
    )


def product_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalog product with its shipments, stock and rank within its brand."""
    dataset = Dataset(spark, data_dir)
    return products.product_overview(
        dataset.products(), dataset.shipments(), dataset.current_stock()
    )


def approx_distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products shipped per warehouse and month."""
    return sketches.distinct_skus(Dataset(spark, data_dir).shipments())


def approx_freight_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate freight cost and transit time percentiles per route."""
    return sketches.freight_percentiles(Dataset(spark, data_dir).shipments())


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 0.5% of shipment records."""
    return sketches.find_frequent_products(Dataset(spark, data_dir).shipments())
