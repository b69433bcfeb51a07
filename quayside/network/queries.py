"""Named queries that run the network analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.dataset import Dataset
from quayside.lake import Lake
from quayside.network import flows, transfers
from quayside.run import RunContext


def cheapest_route_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest path cost and the direct route cost for each connected warehouse pair."""
    dataset = Dataset(spark, data_dir)
    return flows.cheapest_route_paths(
        dataset.shipments(), dataset.table("known_warehouses")
    )


def warehouse_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each warehouse's centrality in the shipment network."""
    return flows.warehouse_flow_rank(Dataset(spark, data_dir).shipments())


def recall_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace which warehouses the first lot of each product may have reached."""
    return flows.recall_trace(Dataset(spark, data_dir).current_shipments())


def least_cost_stock_transfers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the minimum-cost transfers of surplus stock to shortages and return product totals."""
    dataset = Dataset(spark, data_dir)
    return transfers.store_transfer_plan(
        dataset.current_stock(),
        dataset.shipments(),
        dataset.table("known_warehouses"),
        Lake(spark, root).gold,
        RunContext.start(),
    )
