"""Supplier comparison metrics derived from silver shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.exact import sum_or_zero
from quayside.functions.money import Money
from quayside.functions.nulls import present
from quayside.functions.times import month_of
from quayside.layers.scorecard import supplier_scorecard
from quayside.layers.silver import ROUTE_KEY, all_known
from quayside.operators.ordered import with_rank
from quayside.operators.skew import lookup_join
from quayside.sources.workspace import checkpoint


def grade_trend(shipments: DataFrame) -> DataFrame:
    """Return each supplier's monthly grade and rank, with its previous active month's grade."""
    dated_shipments = shipments.withColumn("ship_month", month_of("ship_date")).where(
        present("ship_month")
    )
    window = Window.partitionBy("supplier").orderBy("ship_month")
    grades = supplier_scorecard(dated_shipments, within=["ship_month"]).select(
        "supplier",
        "ship_month",
        "total_shipments",
        "delivered",
        "delivery_rate_pct",
        "supplier_grade",
        F.lag("supplier_grade").over(window).alias("previous_grade"),
    )
    return with_rank(
        checkpoint(grades),
        ["ship_month"],
        "delivery_rate_pct",
        "supplier",
        name="month_rank",
    )


def freight_index(shipments: DataFrame) -> DataFrame:
    """Compare each supplier's freight cost with its peers' for the same weight and routes.

    Peer totals are the route totals minus the supplier's own, which avoids a self-join on
    suppliers. A ``price_index`` above 1 means the supplier is more expensive than its peers.
    """
    units = F.col("quantity_units")
    weight = F.col("unit_weight_kg")
    supplier_totals = checkpoint(
        shipments.where((F.col("freight_cost_usd") > 0) & (units > 0) & (weight > 0))
        .groupBy(*ROUTE_KEY, "supplier")
        .agg(
            F.count("*").alias("rows"),
            *Money.of("freight_cost_usd").total().alias("freight"),
            *Money.of(units * weight).total().alias("load"),
        )
    )
    freight = Money.named("freight")
    load = Money.named("load")
    route_totals = supplier_totals.groupBy(*ROUTE_KEY).agg(
        *freight.total().alias("route_freight"), *load.total().alias("route_load")
    )
    peer_freight = Money.named("route_freight").minus(freight).dollars()
    peer_load = Money.named("route_load").minus(load).dollars()
    has_peers = peer_load > 0
    return (
        lookup_join(supplier_totals, route_totals, ROUTE_KEY)
        .groupBy("supplier")
        .agg(
            F.sum("rows").alias("priced_rows"),
            sum_or_zero(F.when(has_peers, F.col("rows"))).alias("compared_rows"),
            freight.map(lambda col: F.sum(F.when(has_peers, col)))
            .dollars()
            .alias("freight_usd"),
            F.sum(load.dollars() * F.try_divide(peer_freight, peer_load)).alias(
                "benchmark_usd"
            ),
        )
        .withColumn("price_index", F.try_divide("freight_usd", "benchmark_usd"))
    )


def sourcing_risk(shipments: DataFrame) -> DataFrame:
    """Return each product's top supplier, with that supplier's share of units and grade.

    ``concentration`` is the Herfindahl index: 1 for a single supplier, lower for several.
    """
    units = F.col("units")
    supplier_units = (
        shipments.where(present("product_code"))
        .where((F.col("quantity_units") > 0) & all_known("supplier"))
        .groupBy("product_code", "supplier")
        .agg(F.sum("quantity_units").alias("units"))
    )
    product_metrics = supplier_units.groupBy("product_code").agg(
        F.sum(units).alias("total_units"),
        F.count("*").alias("supplier_count"),
        F.min_by("supplier", F.struct(-units, "supplier")).alias("top_supplier"),
        (F.max(units) / F.sum(units)).alias("top_share"),
        (F.sum(units**2) / F.sum(units) ** 2).alias("concentration"),
    )
    grades = supplier_scorecard(shipments).select(
        F.col("supplier").alias("top_supplier"),
        F.col("supplier_grade").alias("top_supplier_grade"),
    )
    return lookup_join(product_metrics, grades, ["top_supplier"])
