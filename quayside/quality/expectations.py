"""Data quality expectations on the staging views. A failed check does not stop the others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.exact import sum_or_zero
from quayside.layers.silver import COUNT_KEY, ROUTE_KEY, UNKNOWN
from quayside.operators.frames import union_all
from quayside.operators.skew import lookup_join

_ROW_COUNT = "_rows"


def check_staging(
    shipments: DataFrame,
    inventory: DataFrame,
    suppliers: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Return one row per expectation with its checked and failing row counts."""
    warehouse_names = warehouses.select("warehouse")
    shipment_groups = _count_by(
        shipments,
        "supplier",
        *ROUTE_KEY,
        (F.col("ship_date").isNull() | F.col("expected_delivery_date").isNull()).alias(
            "undated"
        ),
        (F.col("transit_days") < 0).alias("reversed"),
        (F.col("status") == UNKNOWN).alias("status_unknown"),
    )
    shipment_groups = _join_reference(
        shipment_groups, ["supplier"], suppliers.select("supplier")
    )
    shipment_groups = _join_reference(shipment_groups, ROUTE_KEY, warehouse_names)
    inventory_groups = inventory.groupBy(*COUNT_KEY).agg(
        F.count("*").alias(_ROW_COUNT),
        F.count_if(F.col("stock_units") < 0).alias("negative_rows"),
    )
    is_duplicate = F.col(_ROW_COUNT) > 1
    results = [
        _summarize_checks(
            _count_by(shipments, "shipment_id"),
            {"shipment_id_unique": _row_count_if(is_duplicate)},
        ),
        _summarize_checks(
            shipment_groups,
            {
                "shipment_dates_present": _row_count_if(F.col("undated")),
                "shipment_transit_not_negative": _row_count_if(F.col("reversed")),
                "shipment_status_known": _row_count_if(F.col("status_unknown")),
                "shipment_supplier_listed": _row_count_if(
                    _missing_from_reference("supplier")
                ),
                "shipment_warehouses_listed": _row_count_if(
                    _missing_from_reference("origin_warehouse")
                    | _missing_from_reference("dest_warehouse")
                ),
            },
        ),
        _summarize_checks(
            _join_reference(inventory_groups, ["warehouse"], warehouse_names),
            {
                "inventory_key_unique": _row_count_if(is_duplicate),
                "inventory_stock_not_negative": F.col("negative_rows"),
                "inventory_warehouse_listed": _row_count_if(
                    _missing_from_reference("warehouse")
                ),
            },
        ),
    ]
    return union_all(results)


def _count_by(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias(_ROW_COUNT))


def _join_reference(
    df: DataFrame, columns: Sequence[str], reference_df: DataFrame
) -> DataFrame:
    for column_name in columns:
        lookup_df = reference_df.toDF(column_name).withColumn(
            f"_listed_{column_name}", F.lit(True)
        )
        df = lookup_join(df, lookup_df, [column_name])
    return df


def _missing_from_reference(column_name: str) -> Column:
    return F.col(f"_listed_{column_name}").isNull()


def _row_count_if(condition: Column) -> Column:
    return F.when(condition, F.col(_ROW_COUNT))


def _summarize_checks(
    grouped_df: DataFrame, failure_counts: Mapping[str, Column]
) -> DataFrame:
    totals = grouped_df.agg(
        sum_or_zero(_ROW_COUNT).alias("checked_rows"),
        *(sum_or_zero(count).alias(name) for name, count in failure_counts.items()),
    )
    return totals.unpivot(
        "checked_rows", list(failure_counts), "test_name", "failing_rows"
    ).select(
        "test_name",
        "checked_rows",
        "failing_rows",
        (F.col("failing_rows") == 0).alias("passed"),
    )
