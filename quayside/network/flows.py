"""Shortest paths, PageRank and recall tracing over the shipment network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.exact import half_even, sum_units
from quayside.functions.money import Money
from quayside.layers.silver import ROUTE_KEY, all_known
from quayside.layers.totals import add_up, aggregate_shipments
from quayside.operators.frames import union_all
from quayside.operators.pagerank import pagerank
from quayside.operators.paths import cheapest_paths
from quayside.operators.spread import trace_affected_legs
from quayside.sources.workspace import materialize

# Map route endpoint columns to the names that the graph operators expect.
ROUTE_TO_EDGE_COLUMNS = {"origin_warehouse": "source", "dest_warehouse": "target"}
EDGE_TO_ROUTE_COLUMNS = {
    edge_col: route_col for route_col, edge_col in ROUTE_TO_EDGE_COLUMNS.items()
}


def cheapest_route_paths(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Find the cheapest paths between known warehouses, weighting routes by mean freight cost."""
    routes = aggregate_shipments(
        shipments.where(F.col("freight_cost_usd") > 0), ROUTE_KEY
    )
    for endpoint_col in ROUTE_KEY:
        routes = routes.join(
            warehouses.select(F.col("warehouse").alias(endpoint_col)), endpoint_col
        )
    mean_cents = F.rint(Money.named("freight").mean(F.col("rows"), half_even) * 100)
    edges = materialize(
        routes.select(*ROUTE_KEY, mean_cents.alias("cost")).withColumnsRenamed(
            ROUTE_TO_EDGE_COLUMNS
        )
    )
    return (
        cheapest_paths(edges)
        .join(
            edges.withColumnRenamed("cost", "direct_cost"), ["source", "target"], "left"
        )
        .withColumnsRenamed(EDGE_TO_ROUTE_COLUMNS)
        .select(
            *ROUTE_KEY,
            (F.col("cost") / 100).alias("cheapest_cost_usd"),
            "legs",
            (F.col("direct_cost") / 100).alias("direct_cost_usd"),
        )
    )


def warehouse_flow_rank(shipments: DataFrame) -> DataFrame:
    """Return each warehouse's unit-weighted PageRank with its outbound and inbound units."""
    flows = materialize(
        shipments.where((F.col("quantity_units") > 0) & all_known(*ROUTE_KEY))
        .groupBy(*ROUTE_KEY)
        .agg(F.sum("quantity_units").alias("weight"))
        .withColumnsRenamed(ROUTE_TO_EDGE_COLUMNS)
    )
    metric_dfs = [
        flows.select("source", "weight").toDF("warehouse", "units_out"),
        flows.select("target", "weight").toDF("warehouse", "units_in"),
        pagerank(flows).toDF("warehouse", "flow_score"),
    ]
    return add_up(union_all(metric_dfs), ["warehouse"])


def recall_trace(current_shipments: DataFrame) -> DataFrame:
    """Find the warehouses that each product's first shipped lot may have reached, and when.

    Goods can continue on any shipment that leaves a warehouse on or after their expected arrival.
    """
    legs = current_shipments.where(
        all_known(*ROUTE_KEY) & (F.col("expected_delivery") >= F.col("ship_date"))
    ).select(
        F.col("product_code").alias("group"),
        *ROUTE_KEY,
        F.col("ship_date").alias("departs"),
        F.col("expected_delivery").alias("arrives"),
        F.col("record_no").alias("leg_id"),
        "quantity_units",
    )
    return (
        trace_affected_legs(legs.withColumnsRenamed(ROUTE_TO_EDGE_COLUMNS))
        .groupBy(
            F.col("group").alias("product_code"), F.col("target").alias("warehouse")
        )
        .agg(
            F.min("arrives").alias("reached_at"),
            F.count("*").alias("affected_shipments"),
            sum_units("quantity_units").alias("affected_units"),
        )
    )
