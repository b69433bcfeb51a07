"""Route cost and on-time performance reports."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.exact import sum_or_zero
from quayside.functions.money import Money
from quayside.functions.nulls import present
from quayside.layers.silver import ROUTE_KEY, all_known
from quayside.layers.totals import aggregate_shipments
from quayside.operators.dedup import first_per_key
from quayside.operators.quantiles import exact_quantiles
from quayside.sources.workspace import materialize

RANKED_METRICS = (
    "shipment_count",
    "total_freight_cost",
    "avg_freight_cost",
    "delayed_shipments",
)

_ROLLING_WINDOW_DAYS = 28


def top_routes(
    routes: DataFrame, metrics: Sequence[str] = RANKED_METRICS, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` routes in the route analysis table for each metric."""
    unpivoted = routes.unpivot(
        [*ROUTE_KEY, "route"], list(metrics), "metric", "metric_value"
    )
    order_by = [F.desc("metric_value"), *ROUTE_KEY]
    top_ranked = first_per_key(
        unpivoted.where(present("metric_value")),
        ["metric"],
        order_by,
        limit,
        "route_rank",
    )
    value = F.col("metric_value").cast("double")
    return top_ranked.select("metric", "route_rank", *ROUTE_KEY, "route", value)


def rolling_delay_rate(shipments: DataFrame) -> DataFrame:
    """Compute the rolling 28-day delay rate and mean freight cost per route and shipping day.

    The window runs over daily aggregates, so even the busiest route has at most one row per day.
    """
    with_ship_day = shipments.withColumn("ship_day", F.to_date("ship_date")).where(
        present("ship_day")
    )
    window = (
        Window.partitionBy(*ROUTE_KEY)
        .orderBy(F.unix_date("ship_day"))
        .rangeBetween(1 - _ROLLING_WINDOW_DAYS, Window.currentRow)
    )

    def rolling_sum(column: Column | str) -> Column:
        return F.sum(column).over(window)

    row_count, delayed_count, freight_count = map(
        rolling_sum, ("rows", "delayed", "rows_with_freight")
    )
    freight = Money.named("freight").map(rolling_sum)
    return aggregate_shipments(with_ship_day, [*ROUTE_KEY, "ship_day"]).select(
        *ROUTE_KEY,
        "ship_day",
        F.col("rows").alias("day_rows"),
        row_count.alias("rows_28d"),
        delayed_count.alias("delayed_28d"),
        (delayed_count / row_count).alias("delay_rate_28d"),
        F.try_divide(freight.dollars(), freight_count).alias("avg_freight_28d"),
    )


def freight_outliers(
    shipments: DataFrame, min_rows: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return shipments whose freight cost exceeds their route's ``Q3 + iqr_multiplier * IQR``.

    Routes with fewer than ``min_rows`` priced shipments are skipped, as the sample is too small.
    """
    priced = shipments.where(F.col("freight_cost_usd") > 0)
    quartiles = exact_quantiles(
        priced,
        ROUTE_KEY,
        "freight_cost_usd",
        q1_usd=Fraction(1, 4),
        q3_usd=Fraction(3, 4),
    ).withColumnRenamed("value_count", "route_rows")
    q1_cents, q3_cents = (F.rint(F.col(name) * 100) for name in ("q1_usd", "q3_usd"))
    upper_fence = (q3_cents + iqr_multiplier * (q3_cents - q1_cents)) / 100
    route_fences = quartiles.where(F.col("route_rows") >= min_rows).withColumn(
        "fence_usd", upper_fence
    )
    return (
        shipments.join(materialize(route_fences), list(ROUTE_KEY))
        .where(F.col("freight_cost_usd") > F.col("fence_usd"))
        .select(
            "record_no",
            "shipment_id",
            "supplier",
            *ROUTE_KEY,
            "freight_cost_usd",
            "route_rows",
            "q1_usd",
            "q3_usd",
            "fence_usd",
        )
    )


def backhaul_balance(current_shipments: DataFrame) -> DataFrame:
    """Sum the units shipped in each direction per warehouse pair; ``warehouse_a`` sorts first.

    ``imbalance`` is 0 when both directions carry the same volume and 1 when the backhaul is empty.
    """
    units = F.col("quantity_units")
    is_a_to_b = F.col("origin_warehouse") < F.col("dest_warehouse")
    a_to_b = sum_or_zero(F.when(is_a_to_b, units))
    b_to_a = sum_or_zero(F.when(~is_a_to_b, units))
    return (
        current_shipments.where((units > 0) & all_known(*ROUTE_KEY))
        .groupBy(
            F.least(*ROUTE_KEY).alias("warehouse_a"),
            F.greatest(*ROUTE_KEY).alias("warehouse_b"),
        )
        .agg(
            a_to_b.alias("units_a_to_b"),
            b_to_a.alias("units_b_to_a"),
            (1 - F.least(a_to_b, b_to_a) / F.greatest(a_to_b, b_to_a)).alias(
                "imbalance"
            ),
        )
    )
