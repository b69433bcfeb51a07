"""Cleaning rules that turn raw records into typed silver rows.

``standardize_*`` functions are row-level and drop no rows, so they also suit streaming and
audits. ``clean_*`` functions additionally filter or deduplicate. Columns without a rule pass
through unchanged, and "first" means the lowest ``record_no``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.exact import round_to_hundredths
from quayside.functions.nulls import fill_null
from quayside.functions.parsing import parse_amount, parse_timestamp, parse_whole_number
from quayside.functions.text import flatten_tags, strip
from quayside.functions.times import elapsed_days
from quayside.operators.dedup import first_per_key
from quayside.schemas import INVENTORY, PRODUCTS, SHIPMENTS, TAG_FIELDS

UNKNOWN = "Unknown"
UNCATEGORIZED = "Uncategorized"

# Valid shipment statuses; any other value is mapped to UNKNOWN.
DELAYED = "Delayed"
DELIVERED = "Delivered"
OPEN_STATUSES = ("Pending", "Processing", "In Transit", DELAYED)
STATUSES = (*OPEN_STATUSES, DELIVERED)

PRODUCT_ATTRIBUTES = ("product_name", "brand", "quantity", "packaging")
ROUTE_KEY = ("origin_warehouse", "dest_warehouse")
POSITION_KEY = ("warehouse", "product_code")
COUNT_KEY = (*POSITION_KEY, "snapshot_date")


@dataclass(frozen=True)
class Coercion:
    """A string column's parser, and whether missing or unparseable values become zero or null."""

    parse: Callable[[Column], Column]
    zero_fill: bool = False

    def apply(self, column: str) -> Column:
        """Parse a string column into its target type."""
        parsed = self.parse(F.col(column))
        return fill_null(parsed, 0) if self.zero_fill else parsed


_TIMESTAMP_COERCION = Coercion(parse_timestamp)
_AMOUNT_COERCION = Coercion(parse_amount)
_UNITS_COERCION = Coercion(parse_whole_number, zero_fill=True)

SHIPMENT_COERCIONS = {
    "ship_date": _TIMESTAMP_COERCION,
    "expected_delivery": _TIMESTAMP_COERCION,
    "quantity_units": _UNITS_COERCION,
    "unit_weight_kg": _AMOUNT_COERCION,
    "freight_cost_usd": _AMOUNT_COERCION,
}
INVENTORY_COERCIONS = {
    "snapshot_date": _TIMESTAMP_COERCION,
    "stock_units": _UNITS_COERCION,
    "reorder_point": _UNITS_COERCION,
    "unit_cost_usd": _AMOUNT_COERCION,
}


def standardize_products(raw: DataFrame) -> DataFrame:
    """Rename the code and brand columns, null-fill and trim attributes, and flatten tag lists."""
    return raw.withColumnsRenamed(
        {"code": "product_code", "brands": "brand"}
    ).withColumns(
        {
            **{name: strip(fill_null(name, UNKNOWN)) for name in PRODUCT_ATTRIBUTES},
            **{name: flatten_tags(name) for name in TAG_FIELDS},
        }
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Standardize the first record for each product code. Codes are compared unnormalized."""
    return standardize_products(first_per_key(raw, ["code"], ["record_no"]))


def standardize_shipments(raw: DataFrame) -> DataFrame:
    """Parse dates and numbers, validate the status and add the planned ``transit_days``."""
    status = F.col("status")
    typed = raw.withColumns(
        {
            **{
                name: coercion.apply(name)
                for name, coercion in SHIPMENT_COERCIONS.items()
            },
            **_fill_missing_labels("supplier", *ROUTE_KEY),
            "status": F.when(status.isin(*STATUSES), status).otherwise(UNKNOWN),
        }
    )
    return typed.withColumn(
        "transit_days", elapsed_days(F.col("ship_date"), F.col("expected_delivery"))
    )


def is_self_shipment() -> Column:
    """Return whether a standardized shipment's origin and destination match or are both missing."""
    return F.col("origin_warehouse") == F.col("dest_warehouse")


def clean_shipments(raw: DataFrame) -> DataFrame:
    """Standardize shipments and drop self-shipments. Ids are not unique, so duplicates are kept."""
    return standardize_shipments(raw).where(~is_self_shipment())


def standardize_inventory(raw: DataFrame) -> DataFrame:
    """Parse the date and numbers, and add the inventory value and the reorder flag."""
    stock = F.col("stock_units")
    typed = raw.withColumns(
        {
            **{
                name: coercion.apply(name)
                for name, coercion in INVENTORY_COERCIONS.items()
            },
            **_fill_missing_labels("supplier", "warehouse"),
        }
    )
    return typed.withColumns(
        {
            "total_inventory_value": round_to_hundredths(
                stock * F.col("unit_cost_usd")
            ),
            "needs_reorder": stock <= F.col("reorder_point"),
        }
    )


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Standardize inventory, keeping the first record per warehouse, product and parsed time."""
    return first_per_key(standardize_inventory(raw), COUNT_KEY, ["record_no"])


def all_known(*columns: str) -> Column:
    """Return whether none of the standardized columns equals the ``UNKNOWN`` placeholder."""
    return ~F.lit(UNKNOWN).isin(*map(F.col, columns))


def _fill_missing_labels(*names: str) -> dict[str, Column]:
    return {
        **{name: fill_null(name, UNKNOWN) for name in names},
        "category": strip(fill_null("category", UNCATEGORIZED)),
    }


CLEANERS = {
    PRODUCTS: clean_products,
    SHIPMENTS: clean_shipments,
    INVENTORY: clean_inventory,
}
