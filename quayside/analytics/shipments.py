"""Shipment lifecycle and volume reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.exact import sum_units
from quayside.functions.money import Money, sum_money
from quayside.functions.nulls import present
from quayside.functions.parsing import parse_timestamp
from quayside.functions.times import (
    MICROS_PER_HOUR,
    MICROSECOND,
    elapsed_days,
    elapsed_micros,
    moment,
    month_of,
)
from quayside.layers.current import SHIPMENT_KEY
from quayside.layers.silver import OPEN_STATUSES, ROUTE_KEY, all_known
from quayside.layers.totals import add_up, aggregate_shipments
from quayside.operators.balances import daily_balances
from quayside.operators.ordered import latest, ordered_groups
from quayside.operators.skew import tasks_for_rows
from quayside.sources.workspace import checkpoint, materialize

# Minimum days overdue for each age band, oldest band first.
AGE_BANDS = {"90+": 90, "30-89": 30, "7-29": 7, "0-6": 0}


def overdue_shipments(current_shipments: DataFrame, report_time: datetime) -> DataFrame:
    """Aggregate open shipments past their expected delivery by supplier and age band."""
    due_at = F.col("expected_delivery")
    as_of = moment(report_time)
    days_overdue = F.col("days_overdue")
    age_band = F.coalesce(
        *(
            F.when(days_overdue >= min_days, name)
            for name, min_days in AGE_BANDS.items()
        )
    )
    return (
        current_shipments.where(F.col("status").isin(*OPEN_STATUSES) & (due_at < as_of))
        .withColumn("days_overdue", elapsed_days(due_at, as_of))
        .groupBy("supplier", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("shipments"),
            sum_units("quantity_units").alias("units"),
            sum_money("freight_cost_usd").alias("freight_usd"),
            F.max(days_overdue).alias("max_days_overdue"),
        )
    )


def status_transitions(shipments: DataFrame) -> DataFrame:
    """Compute the count and duration of shipment status transitions per supplier.

    Duration is measured from the first silver record with one status to the first record with
    the next status.
    """
    status = F.col("status")
    seen_at = F.col("seen_at")
    status_events = (
        shipments.withColumn("seen_at", parse_timestamp(F.col("extracted_at")))
        .where(present(*SHIPMENT_KEY, "seen_at"))
        .where(all_known("status"))
        .select(*SHIPMENT_KEY, "seen_at", "record_no", "supplier", "status")
    )
    transitions = (
        ordered_groups(
            materialize(status_events), SHIPMENT_KEY, ["seen_at", "record_no"]
        )
        .preceding(from_status=latest(status))
        .where(~status.eqNullSafe(F.col("from_status")))
        .preceding(since=latest(seen_at))
        .rows()
        .where(present("from_status"))
    )
    hours = elapsed_micros(F.col("since"), seen_at) / MICROS_PER_HOUR
    return transitions.groupBy(
        "supplier", "from_status", status.alias("to_status")
    ).agg(
        F.count("*").alias("transitions"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )


def daily_units_in_transit(current_shipments: DataFrame) -> DataFrame:
    """Count shipments and units scheduled to be in transit to each warehouse per shipping day.

    Each shipment expands to one departure and one arrival event, regardless of its transit time.
    """
    ship_day = F.to_date("ship_date")
    # If the due day is null or not after the ship day, the two events cancel out on the same day.
    due_day = F.greatest(ship_day, F.to_date("expected_delivery"))
    sign = 1 - 2 * F.col("is_arrival")
    movements = current_shipments.select(
        "*", F.posexplode(F.array(ship_day, due_day)).alias("is_arrival", "day")
    ).select(
        "dest_warehouse",
        "day",
        sign.alias("shipments"),
        (sign * F.col("quantity_units")).alias("units"),
        (1 - F.col("is_arrival")).alias("departures"),
    )
    daily_deltas = checkpoint(add_up(movements, ["dest_warehouse", "day"]))
    report_days = daily_deltas.where(F.col("departures") > 0).select(
        F.col("day").alias("report_day")
    )
    return (
        daily_balances(
            daily_deltas,
            report_days.distinct(),
            "dest_warehouse",
            ["shipments", "units"],
        )
        .where(F.col("shipments") > 0)
        .select("dest_warehouse", "report_day", "shipments", "units")
    )


def consolidation_groups(
    current_shipments: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Sessionize shipments by supplier and route, returning sessions with multiple shipments.

    Consecutive shipments in a session are at most ``max_gap`` apart.
    """
    lane_key = ("supplier", *ROUTE_KEY)
    ship_date = F.col("ship_date")
    shipments = current_shipments.where(all_known(*lane_key)).select(
        *lane_key,
        "ship_date",
        "record_no",
        "product_code",
        "quantity_units",
        "freight_cost_usd",
    )
    gap_micros = elapsed_micros(F.col("previous"), ship_date)
    new_session_start = F.when(
        gap_micros.isNull() | (gap_micros > max_gap // MICROSECOND), ship_date
    )
    materialized = materialize(shipments)
    # The task that sorts a lane also aggregates its sessions, and there may be one per shipment.
    return (
        ordered_groups(
            materialized,
            lane_key,
            ["ship_date", "record_no"],
            tasks_for_rows(materialized),
        )
        .preceding(previous=latest(ship_date))
        .preceding(earlier_start=latest(new_session_start))
        .rows()
        .groupBy(
            *lane_key,
            F.coalesce(new_session_start, "earlier_start").alias("first_ship_date"),
        )
        .agg(
            F.max(ship_date).alias("last_ship_date"),
            F.count("*").alias("shipments"),
            F.count_distinct("product_code").alias("products"),
            sum_units("quantity_units").alias("units"),
            sum_money("freight_cost_usd").alias("freight_usd"),
        )
        .where(F.col("shipments") > 1)
    )


def kpi_cube(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Build a cube of silver shipment KPIs over origin region, category and month.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for region, 2 for category and 1 for
    month. Shipments are pre-aggregated per supplier, so the cube expands aggregates rather than
    individual records. Each supplier is counted within one task; even the largest supplier has
    fewer aggregate rows than the cube itself.
    """
    dimensions = ("origin_region", "category", "ship_month")
    regions = warehouses.select(
        F.col("warehouse").alias("origin_warehouse"),
        F.col("region_code").alias("origin_region"),
    )
    with_region = shipments.join(regions, "origin_warehouse", "left")
    with_month = with_region.withColumn("ship_month", month_of("ship_date"))
    measures = {
        "shipment_rows": F.sum("rows"),
        "delivered": F.sum("delivered"),
        "delayed": F.sum("delayed"),
        "total_units": sum_units("units"),
        "total_freight_cost": Money.named("freight").total().dollars(),
        "suppliers": F.count_distinct("supplier"),
    }
    measure_cols = ("rows", "delivered", "delayed", "units", *Money.named("freight"))
    keys = [*dimensions, "supplier"]
    totals = materialize(
        aggregate_shipments(with_month, keys).select(*keys, *measure_cols)
    )
    # Unlike ``cube``, ``inline`` preserves partitioning, so the expanded rows are not shuffled.
    return (
        totals.repartition(tasks_for_rows(totals), "supplier")
        .select(F.inline(_cube_grouping_keys(dimensions)), "supplier", *measure_cols)
        .groupBy("rolled_up", *dimensions)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )


def _cube_grouping_keys(dimensions: Sequence[str]) -> Column:
    """Return an array of a row's grouping keys, one struct per grouping set of the cube."""
    value_or_null = [(F.col(name), F.lit(None).alias(name)) for name in dimensions]
    grouping_sets = enumerate(product(*value_or_null))
    return F.array(
        *(
            F.struct(F.lit(grouping_id).alias("rolled_up"), *cols)
            for grouping_id, cols in grouping_sets
        )
    )
