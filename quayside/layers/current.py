"""Current-state tables for products, shipments and stock positions, plus catalog change history.

Each ``current_*`` function accepts rows in its own output schema and deduplicates them by key.
The functions are idempotent and order-independent, so a merge only has to reapply them to the
union of the previous result and the new records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.nulls import present
from quayside.functions.parsing import parse_timestamp
from quayside.functions.text import join_matching_names
from quayside.layers.silver import POSITION_KEY, PRODUCT_ATTRIBUTES
from quayside.operators.dedup import first_per_key
from quayside.schemas import TAG_FIELDS, WIDE_RECORD_NO_TYPE

# Shipment ids restart for each category, so the id alone is not a unique key.
SHIPMENT_KEY = ("shipment_id", "product_code", "ship_date")
SHIPMENT_DETAILS = (
    "supplier",
    "origin_warehouse",
    "dest_warehouse",
    "status",
    "expected_delivery",
    "transit_days",
    "quantity_units",
    "unit_weight_kg",
    "freight_cost_usd",
    "category",
    "extracted_at",
)
COUNT_DETAILS = (
    "product_name",
    "category",
    "supplier",
    "stock_units",
    "reorder_point",
    "unit_cost_usd",
    "total_inventory_value",
    "needs_reorder",
)
_PRODUCT_DETAILS = (*PRODUCT_ATTRIBUTES, *TAG_FIELDS)


def current_shipments(shipments: DataFrame) -> DataFrame:
    """Return the latest record per shipment by ``extracted_at``, then by highest ``record_no``.

    Records with a null key column are dropped, and unparseable timestamps count as oldest.
    """
    with_key = shipments.where(present(*SHIPMENT_KEY))
    newest_first = [
        F.desc_nulls_last(parse_timestamp(F.col("extracted_at"))),
        F.desc("record_no"),
    ]
    return first_per_key(
        to_current_shipment_schema(with_key), SHIPMENT_KEY, newest_first
    )


def to_current_shipment_schema(shipments: DataFrame) -> DataFrame:
    """Project silver shipments to the current shipment table schema."""
    return shipments.select(*SHIPMENT_KEY, "record_no", *SHIPMENT_DETAILS)


def to_current_stock_schema(inventory: DataFrame) -> DataFrame:
    """Project stock counts with a product code and date to the current stock table schema."""
    valid_counts = inventory.where(present("product_code", "snapshot_date"))
    return valid_counts.select(
        *POSITION_KEY, "record_no", "snapshot_date", *COUNT_DETAILS
    )


def current_stock(inventory: DataFrame) -> DataFrame:
    """Return the latest stock count for each warehouse and product.

    Ties are broken by lowest ``record_no``, as in silver. Standardized input therefore gives
    the same result as cleaned input and saves one shuffle.
    """
    return first_per_key(
        to_current_stock_schema(inventory),
        POSITION_KEY,
        [F.desc("snapshot_date"), "record_no"],
    )


def to_current_product_schema(products: DataFrame) -> DataFrame:
    """Project standardized products with a non-null code to the current product table schema."""
    return products.where(present("product_code")).select(
        "product_code",
        "record_no",
        *_PRODUCT_DETAILS,
        F.col("run_id").alias("first_run_id"),
        F.col("run_id").alias("last_run_id"),
    )


def current_products(sightings: DataFrame) -> DataFrame:
    """Return each product's first record from its latest run, with its first and last run ids."""
    precedence = F.struct("last_run_id", -F.col("record_no").cast(WIDE_RECORD_NO_TYPE))
    return (
        sightings.groupBy("product_code")
        .agg(
            F.max_by(F.struct("record_no", *_PRODUCT_DETAILS), precedence).alias(
                "winner"
            ),
            F.min("first_run_id").alias("first_run_id"),
            F.max("last_run_id").alias("last_run_id"),
        )
        .select("product_code", "winner.*", "first_run_id", "last_run_id")
    )


def product_change_history(products: DataFrame) -> DataFrame:
    """Build an SCD Type 2 product history from the standardized records of multiple runs.

    A new version starts when the name, brand, quantity or packaging changes. Records are first
    deduplicated by product and run, so the number of runs bounds the window partition size.
    """
    run_window = Window.partitionBy("product_code").orderBy("run_id")
    attributes = F.struct(*PRODUCT_ATTRIBUTES)
    next_version_run = F.lead("run_id").over(run_window)
    with_code = products.where(present("product_code"))
    return (
        first_per_key(with_code, ["product_code", "run_id"], ["record_no"])
        .withColumn(
            "unchanged", attributes.eqNullSafe(F.lag(attributes).over(run_window))
        )
        .where(~F.col("unchanged"))
        .select(
            "product_code",
            F.row_number().over(run_window).alias("version_no"),
            *PRODUCT_ATTRIBUTES,
            F.col("run_id").alias("valid_from_run"),
            next_version_run.alias("valid_to_run"),
            next_version_run.isNull().alias("is_current"),
        )
    )


def diff_catalogs(old_products: DataFrame, new_products: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between two silver product tables."""

    def nest_details(products: DataFrame, name: str) -> DataFrame:
        with_code = products.where(present("product_code"))
        return with_code.select("product_code", F.struct(*_PRODUCT_DETAILS).alias(name))

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    differences = {name: old[name] != new[name] for name in _PRODUCT_DETAILS}
    return (
        nest_details(old_products, "old")
        .join(nest_details(new_products, "new"), "product_code", "full")
        .where(~old.eqNullSafe(new))
        .select(
            "product_code",
            change_type.alias("change_type"),
            join_matching_names(differences).alias("changed_fields"),
            old["product_name"].alias("old_name"),
            new["product_name"].alias("new_name"),
        )
    )
