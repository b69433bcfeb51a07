"""Approximate aggregations over silver shipments that shuffle sketches instead of raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.nulls import present
from quayside.functions.times import month_of
from quayside.layers.silver import ROUTE_KEY
from quayside.sources.workspace import checkpoint

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def distinct_skus(shipments: DataFrame) -> DataFrame:
    """Estimate the number of distinct products shipped per origin and month, with all subtotals.

    Subtotals merge the underlying HyperLogLog sketches, so no product is counted twice.
    """
    dimensions = ("origin_warehouse", "ship_month")
    sketches = (
        shipments.withColumn("ship_month", month_of("ship_date"))
        .where(present("product_code", "ship_month"))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("rows"),
            # Hash the code first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("product_code"), _HLL_PRECISION).alias(
                "sketch"
            ),
        )
    )
    merged = F.hll_union_agg("sketch")
    # Union the sketch with itself to make the estimate independent of insertion order.
    estimate = F.hll_sketch_estimate(F.hll_union(merged, merged))
    return sketches.cube(*dimensions).agg(
        F.sum("rows").alias("shipment_rows"), estimate.alias("approx_skus")
    )


def freight_percentiles(shipments: DataFrame) -> DataFrame:
    """Estimate freight cost and transit time percentiles for each route's priced shipments."""
    percentiles = F.percentile_approx(
        "freight_cost_usd", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    return (
        shipments.where(F.col("freight_cost_usd") > 0)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("priced_rows"),
            percentiles[0].alias("freight_p50"),
            percentiles[1].alias("freight_p90"),
            percentiles[2].alias("freight_p99"),
            F.percentile_approx("transit_days", 0.9, _PERCENTILE_ACCURACY).alias(
                "transit_p90"
            ),
        )
    )


def find_frequent_products(
    shipments: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Find products in at least ``1 / inverse_support`` of the records with a product code.

    The first pass finds candidates using a fixed ``2 * inverse_support`` counters. The second
    counts only the candidates to remove false positives. Neither pass shuffles all codes.
    """
    codes = shipments.select("product_code").where(present("product_code"))
    (candidates,) = codes.freqItems(
        ["product_code"], support=0.5 / inverse_support
    ).first()
    code = F.col("product_code")
    counts = checkpoint(
        codes.groupBy(F.when(code.isin(candidates), code).alias("product_code")).agg(
            F.count("*").alias("approx_rows")
        )
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("approx_rows")).scalar()
    )
    is_frequent = F.col("approx_rows") * inverse_support >= F.col("total_rows")
    return with_total.where(code.isNotNull() & is_frequent)
