"""The supplier scorecard.

Unlike the supplier performance table, it counts records with a null id, rounds half away from
zero, and leaves the freight spend null if all of a supplier's freight costs are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.exact import half_away, mean_tenths, percentage
from quayside.functions.money import Money
from quayside.layers.totals import aggregate_shipments

# Minimum delivery rate (percent) for each grade, ordered from best to worst.
GRADE_THRESHOLDS = {"A - Excellent": 80, "B - Good": 60, "C - Average": 40}
LOWEST_GRADE = "D - Poor"


def grade(delivery_rate_pct: Column) -> Column:
    """Map a rounded delivery rate to its grade."""
    cases = (
        F.when(delivery_rate_pct >= cutoff, name)
        for name, cutoff in GRADE_THRESHOLDS.items()
    )
    return F.coalesce(*cases, F.lit(LOWEST_GRADE))


def supplier_scorecard(shipments: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Grade each supplier, additionally grouping by the ``within`` columns."""
    return build_scorecard_from_totals(
        aggregate_shipments(shipments, ["supplier", *within]), within
    )


def build_scorecard_from_totals(
    totals: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Build the scorecard from per-supplier shipment totals."""
    rows = F.col("rows")
    freight_rows = F.col("rows_with_freight")
    freight = Money.named("freight")
    mean_transit = mean_tenths(
        F.col("transit_days"), F.col("rows_with_transit"), half_away
    )
    with_rate = totals.withColumn(
        "delivery_rate_pct", percentage(F.col("delivered"), rows, half_away)
    )
    return with_rate.select(
        "supplier",
        *within,
        grade(F.col("delivery_rate_pct")).alias("supplier_grade"),
        rows.alias("total_shipments"),
        F.col("units").alias("total_units_shipped"),
        "delivered",
        "delayed",
        "delivery_rate_pct",
        percentage(F.col("delayed"), rows, half_away).alias("delay_rate_pct"),
        mean_transit.alias("avg_transit_days"),
        freight.mean(freight_rows, half_away).alias("avg_freight_cost_usd"),
        F.when(freight_rows > 0, freight.dollars()).alias("total_freight_spend"),
    )
