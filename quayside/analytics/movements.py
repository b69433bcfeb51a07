"""Stock aging and reconciliation of inventory snapshots against shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.exact import round_to_hundredths
from quayside.functions.nulls import present
from quayside.functions.times import elapsed_days
from quayside.layers.current import to_current_stock_schema
from quayside.layers.silver import DELIVERED, POSITION_KEY
from quayside.operators.frames import literal_columns, union_all
from quayside.operators.ordered import latest, ordered_groups, total
from quayside.operators.skew import lookup_join
from quayside.sources.workspace import materialize

# Running totals can overflow 64 bits even when every final result fits.
_WIDE_DECIMAL = "decimal(20,0)"


def stock_age_by_receipt(stock: DataFrame, current_shipments: DataFrame) -> DataFrame:
    """Allocate each position's current stock to the receipts it came from.

    Assumes FIFO, so stock is allocated to the receipts before its snapshot, newest first.
    Any unallocated remainder is returned as a row with null receipt columns.
    """
    positions = materialize(
        stock.where(F.col("stock_units") > 0).select(
            *POSITION_KEY, "snapshot_date", "stock_units"
        )
    )
    receipts = lookup_join(
        _receipts(current_shipments), positions, POSITION_KEY, "inner"
    )
    receipts = receipts.where(F.col("time") < F.col("snapshot_date"))
    candidates = materialize(
        union_all([receipts, positions.withColumn("units", F.col("stock_units"))])
    )
    units = F.col("units")
    unallocated = F.col("stock_units") - F.col("newer_units")
    return (
        ordered_groups(
            candidates, POSITION_KEY, [F.desc_nulls_last("time"), F.desc("record_no")]
        )
        .preceding(newer_units=total(units.cast(_WIDE_DECIMAL)))
        .rows()
        .where(unallocated > 0)
        .select(
            *POSITION_KEY,
            F.col("record_no").alias("receipt_record_no"),
            "supplier",
            F.col("time").alias("received_at"),
            F.least(units, unallocated).cast("bigint").alias("units_on_hand"),
            elapsed_days(F.col("time"), F.col("snapshot_date")).alias("age_days"),
        )
    )


def reconcile_movements(
    inventory: DataFrame, current_shipments: DataFrame
) -> DataFrame:
    """Compute the stock change between consecutive silver snapshots that shipments do not explain.

    Snapshots and movements are sorted into one timeline. Each period's units are the difference
    between running totals, which avoids joining snapshots to shipments. Periods are
    start-inclusive.
    """
    snapshots = to_current_stock_schema(inventory).select(
        *POSITION_KEY,
        F.col("snapshot_date").alias("time"),
        "stock_units",
        "unit_cost_usd",
    )
    inbound = (
        _receipts(current_shipments)
        .drop("supplier")
        .withColumnRenamed("units", "units_in")
    )
    outbound = current_shipments.where(F.col("quantity_units") > 0).select(
        F.col("origin_warehouse").alias("warehouse"),
        "product_code",
        "record_no",
        F.col("ship_date").alias("time"),
        F.col("quantity_units").alias("units_out"),
    )
    timeline = materialize(
        union_all(
            [snapshots.select("*", *literal_columns(is_count=True)), inbound, outbound]
        )
    )
    opening = F.col("opening")
    units_in, units_out = (
        F.col(name) - opening[name] for name in ("ever_in", "ever_out")
    )
    unexplained = units_out - units_in + F.col("stock_units") - opening["stock_units"]
    return (
        ordered_groups(timeline, POSITION_KEY, ["time", F.asc_nulls_first("record_no")])
        .preceding(
            ever_in=total(F.col("units_in").cast(_WIDE_DECIMAL)),
            ever_out=total(F.col("units_out").cast(_WIDE_DECIMAL)),
        )
        .where(F.col("is_count"))
        .preceding(
            opening=latest(F.struct("time", "stock_units", "ever_in", "ever_out"))
        )
        .rows()
        .where(present("opening"))
        .select(
            *POSITION_KEY,
            opening["time"].alias("opened_at"),
            F.col("time").alias("closed_at"),
            opening["stock_units"].alias("opening_units"),
            F.col("stock_units").alias("closing_units"),
            units_in.cast("bigint").alias("units_in"),
            units_out.cast("bigint").alias("units_out"),
            unexplained.cast("bigint").alias("unexplained_units"),
            round_to_hundredths(unexplained * F.col("unit_cost_usd")).alias(
                "unexplained_usd"
            ),
        )
    )


def _receipts(current_shipments: DataFrame) -> DataFrame:
    is_receipt = (F.col("status") == DELIVERED) & (F.col("quantity_units") > 0)
    return current_shipments.where(is_receipt & present("expected_delivery")).select(
        F.col("dest_warehouse").alias("warehouse"),
        "product_code",
        "record_no",
        "supplier",
        F.col("expected_delivery").alias("time"),
        F.col("quantity_units").alias("units"),
    )
