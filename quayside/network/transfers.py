"""Plan transfers that clear reorder alerts using surplus stock from other warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.concurrency import map_concurrently
from quayside.functions.money import Money
from quayside.layers.silver import POSITION_KEY, ROUTE_KEY
from quayside.layers.totals import add_up, aggregate_shipments
from quayside.network.flows import EDGE_TO_ROUTE_COLUMNS, ROUTE_TO_EDGE_COLUMNS
from quayside.operators.frames import union_all
from quayside.operators.transport import min_cost_transport
from quayside.run import RunContext
from quayside.sources.versions import VersionStore
from quayside.sources.workspace import materialize

TRANSFER_TABLE = "stock_transfers"


def compute_surpluses(stock: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Compute each position's surplus over the minimum stock that avoids a reorder alert.

    Only known warehouses are included. A negative surplus is a shortage.
    """
    on_hand, reorder_point = (
        F.greatest(name, F.lit(0)) for name in ("stock_units", "reorder_point")
    )
    known_positions = stock.join(warehouses, "warehouse", "left_semi")
    return known_positions.select(
        *POSITION_KEY, (on_hand - reorder_point - 1).alias("surplus")
    )


def compute_unit_costs(shipments: DataFrame) -> DataFrame:
    """Compute each route's freight per unit from silver shipments with positive cost and units."""
    charged_shipments = shipments.where(
        (F.col("freight_cost_usd") > 0) & (F.col("quantity_units") > 0)
    )
    unit_cost = Money.named("freight").dollars() / F.col("units")
    return aggregate_shipments(charged_shipments, ROUTE_KEY).select(
        *ROUTE_KEY, unit_cost.alias("unit_cost")
    )


def plan_transfers(positions: DataFrame, costs: DataFrame) -> DataFrame:
    """Plan the direct transfers that satisfy the most demand at minimum cost for each product.

    A product has at most one position per known warehouse, so its problem size is bounded by
    the number of warehouses, regardless of data skew.
    """
    surplus = F.col("surplus")
    supply = positions.where(surplus > 0).select("product_code", "warehouse", surplus)
    demand = positions.where(surplus < 0).select("product_code", "warehouse", -surplus)
    lanes = (
        supply.toDF("product_code", "source", "supply")
        .join(demand.toDF("product_code", "target", "demand"), "product_code")
        .join(costs.withColumnsRenamed(ROUTE_TO_EDGE_COLUMNS), ["source", "target"])
    )
    transfers = min_cost_transport(lanes, "product_code").withColumnsRenamed(
        EDGE_TO_ROUTE_COLUMNS
    )
    cost = F.col("units") * F.col("unit_cost")
    return transfers.select("product_code", *ROUTE_KEY, "units", cost.alias("cost_usd"))


def store_transfer_plan(
    stock: DataFrame,
    shipments: DataFrame,
    warehouses: DataFrame,
    store: VersionStore,
    run: RunContext,
) -> DataFrame:
    """Write the transfer plan and return units needed, units moved and total cost per product."""
    positions, costs = map_concurrently(
        store.spark,
        materialize,
        [compute_surpluses(stock, warehouses), compute_unit_costs(shipments)],
    )
    transfers = store.write(plan_transfers(positions, costs), TRANSFER_TABLE, run.id)
    shortage = -F.col("surplus")
    metric_dfs = [
        positions.where(shortage > 0).select(
            "product_code", shortage.alias("units_needed")
        ),
        transfers.select(
            "product_code",
            F.col("units").alias("units_moved"),
            F.col("cost_usd").alias("total_cost_usd"),
        ),
    ]
    return add_up(union_all(metric_dfs), ["product_code"])
