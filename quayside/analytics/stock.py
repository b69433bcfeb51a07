"""Inventory level analytics over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.exact import round_to_hundredths
from quayside.functions.money import Money
from quayside.functions.nulls import present
from quayside.layers.current import to_current_stock_schema
from quayside.layers.silver import DELIVERED, POSITION_KEY, ROUTE_KEY, all_known
from quayside.layers.totals import add_up
from quayside.operators.asof import asof_join
from quayside.operators.balances import daily_balances
from quayside.operators.dedup import first_per_key
from quayside.operators.frames import literal_columns, union_all
from quayside.operators.ordered import ordered_groups, total
from quayside.sources.workspace import checkpoint, materialize


def low_stock_spells(inventory: DataFrame) -> DataFrame:
    """Return each streak of silver stock counts at or below the reorder point, and when it ended.

    Uses gaps-and-islands grouping: the counts in a streak and the recovery count that ends it
    are all preceded by the same number of counts above the reorder point.
    """
    is_low = F.col("needs_reorder")
    count_time = F.col("snapshot_date")
    stock = F.col("stock_units")
    counts = materialize(
        to_current_stock_schema(inventory).select(
            *POSITION_KEY, count_time, stock, is_low
        )
    )
    return (
        ordered_groups(counts, POSITION_KEY, [count_time])
        .preceding(good_counts=total((~is_low).cast("int")))
        .rows()
        .groupBy(*POSITION_KEY, "good_counts")
        .agg(
            F.min(F.when(is_low, count_time)).alias("started_at"),
            F.max(F.when(is_low, count_time)).alias("last_low_at"),
            F.min(F.when(~is_low, count_time)).alias("recovered_at"),
            F.count_if(is_low).alias("low_counts"),
            F.count_if(is_low & (stock <= 0)).alias("stockout_counts"),
            F.min(F.when(is_low, stock)).alias("min_stock_units"),
        )
        .where(F.col("low_counts") > 0)
        .drop("good_counts")
    )


def find_stale_counts(
    inventory: DataFrame, report_day: date, max_intervals: int = 2
) -> DataFrame:
    """Return positions not counted for more than ``max_intervals`` times their average interval.

    Current stock retains a position's latest count indefinitely, so these figures may be stale.
    Positions counted on only one day have no average interval and are excluded.
    """
    day = F.to_date("snapshot_date")
    avg_interval = F.try_divide(
        F.datediff(F.max(day), F.min(day)), F.count_distinct(day) - 1
    )
    return (
        inventory.where(
            present("product_code") & all_known("warehouse") & (day < report_day)
        )
        .groupBy(*POSITION_KEY)
        .agg(
            F.max(day).alias("last_counted_on"),
            F.datediff(F.lit(report_day), F.max(day)).alias("days_since_count"),
            avg_interval.alias("usual_interval_days"),
        )
        .where(F.col("days_since_count") > max_intervals * F.col("usual_interval_days"))
    )


def stock_at_dispatch(shipments: DataFrame, inventory: DataFrame) -> DataFrame:
    """As-of join each silver shipment to its product's latest origin stock count, of any age."""
    units = F.col("quantity_units")
    dispatches = shipments.select(
        "record_no", "origin_warehouse", "product_code", "ship_date", units
    )
    counts = inventory.where(all_known("warehouse")).select(
        F.col("warehouse").alias("origin_warehouse"),
        "product_code",
        "snapshot_date",
        "stock_units",
        "unit_cost_usd",
    )
    joined = asof_join(
        dispatches,
        counts,
        keys=["origin_warehouse", "product_code"],
        event_time="ship_date",
        state_time="snapshot_date",
        event_id="record_no",
    )
    return joined.withColumns(
        {
            "goods_value_usd": round_to_hundredths(units * F.col("unit_cost_usd")),
            "exceeds_stock": units > F.col("stock_units"),
        }
    )


def daily_inventory_value(inventory: DataFrame) -> DataFrame:
    """Return stock totals per warehouse and count day, forward-filling each product's last count.

    Accumulating deltas between consecutive counts avoids a cross join of products and days.
    Counts are first deduplicated to one per day, so the number of days bounds the size of each
    window partition.
    """
    counts = to_current_stock_schema(inventory).withColumn(
        "day", F.to_date("snapshot_date")
    )
    closing_counts = first_per_key(
        counts, [*POSITION_KEY, "day"], [F.desc("snapshot_date"), "record_no"]
    )
    window = Window.partitionBy(*POSITION_KEY).orderBy("day")
    value = Money.of("total_inventory_value")
    measures = {
        "skus_needing_reorder": F.col("needs_reorder").cast("int"),
        "stock_units": F.col("stock_units"),
        "value_cents": value.cents,
        "value_excess": value.excess,
    }
    deltas = closing_counts.withColumns(measures).select(
        "warehouse",
        "day",
        *literal_columns(skus_counted=1),
        (F.row_number().over(window) == 1).cast("int").alias("skus"),
        *(
            (F.col(name) - F.lag(name, 1, 0).over(window)).alias(name)
            for name in measures
        ),
    )
    daily_deltas = checkpoint(add_up(deltas, ["warehouse", "day"]))
    report_days = daily_deltas.select(F.col("day").alias("report_day")).distinct()
    skus_counted = F.when(
        F.col("report_day") == F.col("day"), F.col("skus_counted")
    ).otherwise(0)
    return daily_balances(
        daily_deltas, report_days, "warehouse", ["skus", *measures]
    ).select(
        "warehouse",
        "report_day",
        "skus",
        skus_counted.alias("skus_counted"),
        "skus_needing_reorder",
        "stock_units",
        Money.named("value").dollars().alias("inventory_value_usd"),
    )


def warehouse_flow_balance(
    current_shipments: DataFrame, stock: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Return units received, expected and sent per warehouse, along with its current stock."""
    units = F.col("quantity_units")
    is_delivered = F.col("status") == DELIVERED
    is_inbound = F.col("end") == "dest_warehouse"
    flows = current_shipments.unpivot(
        ["quantity_units", "status"], list(ROUTE_KEY), "end", "warehouse"
    )
    movements = [
        flows.select(
            "warehouse",
            F.when(is_inbound & is_delivered, units).alias("units_received"),
            F.when(is_inbound & ~is_delivered, units).alias("units_expected"),
            F.when(~is_inbound, units).alias("units_sent"),
            F.when(is_inbound, units).otherwise(-units).alias("net_units"),
        ),
        stock.select("warehouse", "stock_units"),
    ]
    totals = add_up(union_all(movements), ["warehouse"])
    return (
        warehouses.select("warehouse", "region_code")
        .join(totals, "warehouse", "full")
        .fillna(0)
    )
