"""Replenishment reports built from current stock and current shipments."""

from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.nulls import fill_null
from quayside.layers.silver import OPEN_STATUSES, POSITION_KEY
from quayside.operators.quantiles import exact_quantiles
from quayside.operators.skew import lookup_join
from quayside.sources.workspace import materialize

# Safety stock z-score for a service level of about 95%.
SAFETY_FACTOR = 1.65


def reorder_alerts(stock: DataFrame) -> DataFrame:
    """Return positions whose latest stock level is at or below the reorder point."""
    return stock.where("needs_reorder").select(
        *POSITION_KEY,
        "product_name",
        "supplier",
        "snapshot_date",
        "stock_units",
        "reorder_point",
        (F.col("reorder_point") - F.col("stock_units")).alias("shortfall_units"),
        (F.col("stock_units") <= 0).alias("out_of_stock"),
    )


def alerts_with_inbound(stock: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return reorder alerts with totals of open inbound shipments and whether they cover the alert.

    Only shipments due at or after the position's snapshot are included.
    """
    alerts = reorder_alerts(stock).select(
        *POSITION_KEY, "snapshot_date", "stock_units", "reorder_point"
    )
    with_inbound = _with_shipment_totals(
        alerts,
        _shipments_with_warehouse(
            shipments.where(F.col("status").isin(*OPEN_STATUSES)), "dest_warehouse"
        ),
        F.col("expected_delivery") >= F.col("snapshot_date"),
        inbound_shipments=F.count("*"),
        inbound_units=F.sum("quantity_units"),
        next_delivery=F.min("expected_delivery"),
    ).fillna(0, ["inbound_shipments", "inbound_units"])
    is_covered = F.col("stock_units") + F.col("inbound_units") > F.col("reorder_point")
    return with_inbound.withColumn("covered", is_covered)


def days_of_cover(stock: DataFrame, shipments: DataFrame) -> DataFrame:
    """Estimate days of cover per position from dispatches in the 28 days before its snapshot."""
    lookback_days = 28
    ship_date = F.col("ship_date")
    snapshot_date = F.col("snapshot_date")
    is_recent = ship_date >= snapshot_date - F.make_dt_interval(F.lit(lookback_days))
    with_dispatches = _with_shipment_totals(
        stock.select(
            *POSITION_KEY, "snapshot_date", "stock_units", "total_inventory_value"
        ),
        _shipments_with_warehouse(shipments, "origin_warehouse"),
        ship_date < snapshot_date,
        last_dispatch=F.max(ship_date),
        units_28d=F.sum(F.when(is_recent, F.col("quantity_units"))),
    ).fillna(0, ["units_28d"])
    on_hand = F.greatest("stock_units", F.lit(0))
    recent_units = F.col("units_28d")
    return with_dispatches.withColumns(
        {
            "days_of_cover": F.try_divide(
                on_hand.cast("double") * lookback_days, recent_units
            ),
            "is_idle": (on_hand > 0) & (recent_units == 0),
        }
    )


def recommended_reorder_points(
    stock: DataFrame, shipments: DataFrame, last_day: date, lookback_days: int = 56
) -> DataFrame:
    """Compute each position's reorder point as expected lead-time demand plus safety stock.

    Demand is measured over the ``lookback_days`` ending on ``last_day``. Lead time is the median
    planned transit time to the warehouse.
    """
    shipments = materialize(
        shipments.select(
            "origin_warehouse",
            "dest_warehouse",
            "product_code",
            "ship_date",
            "quantity_units",
            "transit_days",
        )
    )
    arrivals = shipments.where(F.col("transit_days") >= 0).select(
        F.col("dest_warehouse").alias("warehouse"), "transit_days"
    )
    lead_times = exact_quantiles(
        arrivals, ["warehouse"], "transit_days", lead_days=Fraction(1, 2)
    )
    with_demand = stock.join(
        _compute_daily_demand(shipments, last_day, lookback_days),
        list(POSITION_KEY),
        "left",
    )
    mean = fill_null("mean", 0.0)
    stddev = fill_null("deviation", 0.0)
    lead_days = F.col("lead_days")
    return lookup_join(with_demand, lead_times, ["warehouse"]).select(
        *POSITION_KEY,
        "reorder_point",
        mean.alias("mean_daily_units"),
        stddev.alias("sd_daily_units"),
        lead_days,
        (mean * lead_days + SAFETY_FACTOR * stddev * F.sqrt(lead_days)).alias(
            "recommended_point"
        ),
    )


def _compute_daily_demand(
    shipments: DataFrame, last_day: date, lookback_days: int
) -> DataFrame:
    """Compute the mean and standard deviation of daily units shipped per position.

    Days without shipments count as zero demand, without generating rows for them.
    """
    ship_day = F.to_date("ship_date")
    daily_units = (
        _shipments_with_warehouse(shipments, "origin_warehouse")
        .where(ship_day.between(last_day - timedelta(days=lookback_days - 1), last_day))
        .groupBy(*POSITION_KEY, ship_day)
        .agg(F.sum("quantity_units").alias("units"))
    )
    active_day_ratio = F.count("*") / lookback_days
    variance = active_day_ratio * (
        F.var_pop("units") + (1 - active_day_ratio) * F.avg("units") ** 2
    )
    return daily_units.groupBy(*POSITION_KEY).agg(
        (F.sum("units") / lookback_days).alias("mean"),
        F.sqrt(variance).alias("deviation"),
    )


def _shipments_with_warehouse(shipments: DataFrame, warehouse_col: str) -> DataFrame:
    return shipments.where(F.col("quantity_units") > 0).withColumn(
        "warehouse", F.col(warehouse_col)
    )


def _with_shipment_totals(
    positions: DataFrame, shipments: DataFrame, condition: Column, **measures: Column
) -> DataFrame:
    """Add aggregates over each position's shipments matching ``condition``; null if none match.

    A direct outer join would send all shipments for a hot key to one task. To avoid that skew,
    shipments are matched to positions with a lookup join and only the aggregates are joined back.
    """
    positions = materialize(positions)
    totals = (
        lookup_join(
            shipments,
            positions.select(*POSITION_KEY, "snapshot_date"),
            POSITION_KEY,
            "inner",
        )
        .where(condition)
        .groupBy(*POSITION_KEY)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return positions.join(totals, list(POSITION_KEY), "left")
