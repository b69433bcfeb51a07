"""Named queries that run each streaming job by replaying the tables in a data directory.

Jobs store their tables and checkpoints under ``root``, which defaults to a new shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.dataset import Dataset
from quayside.lake import Lake
from quayside.layers.current import COUNT_DETAILS
from quayside.layers.silver import COUNT_KEY
from quayside.schemas import INVENTORY, SHIPMENTS
from quayside.streaming.dispatches import DispatchStockAlerts
from quayside.streaming.inventory import InventoryDedup, ReorderEvents
from quayside.streaming.replay import replay
from quayside.streaming.shipments import (
    BronzeToSilver,
    RouteDailyTotals,
    SupplierScorecard,
)

BATCHES = 3


def stream_bronze_to_silver(
    spark: SparkSession, data_dir: str, root: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Clean landed shipment files as they arrive, and append their records to silver."""
    job = BronzeToSilver(spark, _folder(spark, root, "bronze_to_silver"))
    return replay(
        job, [Dataset(spark, data_dir).table("bronze_files")], "file_id", batches
    )


def stream_inventory_dedup(
    spark: SparkSession, data_dir: str, root: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Deduplicate inventory, keeping the first record per product, warehouse and snapshot time."""
    job = InventoryDedup(spark, _folder(spark, root, "inventory_dedup"))
    inventory_df = replay(
        job, [Dataset(spark, data_dir).raw(INVENTORY)], "record_no", batches
    )
    return inventory_df.select("record_no", *COUNT_KEY, *COUNT_DETAILS).drop(
        "product_name"
    )


def stream_route_daily_totals(
    spark: SparkSession, data_dir: str, root: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Maintain daily totals per route, excluding records reported over 30 days after shipping."""
    job = RouteDailyTotals(spark, _folder(spark, root, "route_daily_totals"))
    return replay(job, [Dataset(spark, data_dir).raw(SHIPMENTS)], "record_no", batches)


def stream_supplier_scorecard(
    spark: SparkSession, data_dir: str, root: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Update the supplier scorecard incrementally as shipment records arrive."""
    job = SupplierScorecard(spark, _folder(spark, root, "supplier_scorecard"))
    return replay(job, [Dataset(spark, data_dir).raw(SHIPMENTS)], "record_no", batches)


def stream_reorder_events(
    spark: SparkSession, data_dir: str, root: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Raise and clear reorder alerts as inventory snapshots arrive, ignoring stale ones."""
    job = ReorderEvents(spark, _folder(spark, root, "reorder_events"))
    return replay(job, [Dataset(spark, data_dir).raw(INVENTORY)], "record_no", batches)


def stream_dispatch_stock_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Flag shipments dispatched within a week after a low-stock snapshot at their origin."""
    dataset = Dataset(spark, data_dir)
    job = DispatchStockAlerts(spark, _folder(spark, root, "dispatch_stock_alerts"))
    return replay(
        job, [dataset.raw(SHIPMENTS), dataset.raw(INVENTORY)], "record_no", batches
    )


def _folder(spark: SparkSession, root: str | None, job_name: str) -> str:
    return Lake(spark, root).path("streams", job_name)
