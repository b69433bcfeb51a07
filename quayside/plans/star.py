"""Reporting star schema: shipment facts with supplier, warehouse and versioned product dimensions.

Surrogate keys are hashes of the natural keys, so they are stable across runs and can be computed
for facts without a dimension lookup. A post-write integrity check detects hash collisions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.concurrency import map_concurrently
from quayside.layers.silver import PRODUCT_ATTRIBUTES, ROUTE_KEY
from quayside.layers.totals import add_up
from quayside.operators.asof import asof_join
from quayside.operators.frames import literal_columns, union_all
from quayside.run import RunContext
from quayside.sources.versions import VersionStore
from quayside.sources.workspace import materialize

FACT_TABLE = "fact_shipment"
DIMENSION_TABLES = ("dim_product", "dim_supplier", "dim_warehouse")

_MEASURES = ("record_no", "ship_date", "status", "quantity_units", "freight_cost_usd")


class StarSchema(NamedTuple):
    """The stored fact and dimension tables."""

    facts: DataFrame
    products: DataFrame
    suppliers: DataFrame
    warehouses: DataFrame

    def check(self) -> None:
        """Raise ``ValueError`` unless every foreign key matches exactly one dimension row."""
        dimensions = {
            "product_key": self.products.select("product_key"),
            "supplier_key": self.suppliers.select("supplier_key"),
            "origin_key": self.warehouses.select("warehouse_key"),
            "dest_key": self.warehouses.select("warehouse_key"),
        }
        fact_keys = self.facts.unpivot([], list(dimensions), "role", "key").select(
            "*", *literal_columns(facts=1)
        )
        dimension_keys = (
            keys.toDF("key").select("key", *literal_columns(role=role, members=1))
            for role, keys in dimensions.items()
        )
        key_counts = add_up(union_all([fact_keys, *dimension_keys]), ["role", "key"])
        if violation := key_counts.where("facts > 0 AND members != 1").first():
            raise ValueError(
                f"{violation.role} {violation.key} finds {violation.members} members"
            )

    def flattened(self) -> DataFrame:
        """Return the facts denormalized with their dimension attributes."""
        warehouses = self.warehouses.select("warehouse_key", "warehouse", "region_code")
        return (
            self.facts.join(self.products, "product_key")
            .join(self.suppliers, "supplier_key")
            .join(
                warehouses.toDF("origin_key", "origin_warehouse", "origin_region"),
                "origin_key",
            )
            .join(
                warehouses.toDF("dest_key", "dest_warehouse", "dest_region"), "dest_key"
            )
            .select(
                *_MEASURES,
                *("product_code", "version_no", "product_name", "brand"),
                *("supplier", "supplier_listed"),
                *(*ROUTE_KEY, "origin_region", "dest_region"),
            )
        )


def build_star_schema(
    current_shipments: DataFrame,
    product_history: DataFrame,
    known_suppliers: DataFrame,
    known_warehouses: DataFrame,
    gold_store: VersionStore,
    run: RunContext,
) -> StarSchema:
    """Write and validate a run's version of the three dimensions and the fact table.

    Natural keys found only in shipments are added as inferred dimension members; inferred
    products get version 0.
    """
    shipments, history = map_concurrently(
        gold_store.spark, materialize, [current_shipments, product_history]
    )
    dimensions = [
        _build_dim_product(shipments, history),
        _build_dim_supplier(shipments, known_suppliers),
        _build_dim_warehouse(shipments, known_warehouses),
    ]
    stored_dims = map_concurrently(
        gold_store.spark,
        lambda df_and_name: gold_store.write(*df_and_name, run.id),
        zip(dimensions, DIMENSION_TABLES),
    )
    star = StarSchema(
        gold_store.write(
            _build_fact_shipment(shipments, stored_dims[0]), FACT_TABLE, run.id
        ),
        *stored_dims,
    )
    star.check()
    return star


def _build_dim_product(shipments: DataFrame, history: DataFrame) -> DataFrame:
    unmatched_codes = (
        shipments.select("product_code")
        .distinct()
        .join(history, "product_code", "left_anti")
    )
    return union_all(
        [history, unmatched_codes.select("*", *literal_columns(version_no=0))]
    ).select(
        F.xxhash64("product_code", "version_no").alias("product_key"),
        "product_code",
        "version_no",
        *PRODUCT_ATTRIBUTES,
        "valid_from_run",
        "valid_to_run",
        "is_current",
    )


def _build_dim_supplier(shipments: DataFrame, known_suppliers: DataFrame) -> DataFrame:
    supplier_dfs = [
        shipments.select("supplier", *literal_columns(listed=False)),
        known_suppliers.select("supplier", *literal_columns(listed=True)),
    ]
    suppliers = (
        union_all(supplier_dfs)
        .groupBy("supplier")
        .agg(F.max("listed").alias("supplier_listed"))
    )
    return suppliers.select(F.xxhash64("supplier").alias("supplier_key"), "*")


def _build_dim_warehouse(
    shipments: DataFrame, known_warehouses: DataFrame
) -> DataFrame:
    combined_df = union_all(
        [
            known_warehouses,
            shipments.select(F.explode(F.array(*ROUTE_KEY)).alias("warehouse")),
        ]
    )
    warehouses = combined_df.groupBy("warehouse").agg(
        F.max("region_code").alias("region_code")
    )
    return warehouses.select(F.xxhash64("warehouse").alias("warehouse_key"), "*")


def _build_fact_shipment(shipments: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Build the fact table, joining each shipment to the product version valid at its ship date.

    A product's first version also applies to shipments that predate its first run.
    """
    valid_from = F.when(F.col("version_no") > 1, F.col("valid_from_run")).otherwise("")
    versions = dim_product.select(
        "product_code", "product_key", valid_from.alias("valid_from")
    )
    ship_date_as_run_id = F.translate(
        F.substring(F.col("ship_date").cast("string"), 1, 19), " -:", "_"
    )
    facts = shipments.select(
        *_MEASURES,
        "product_code",
        "supplier",
        *ROUTE_KEY,
        ship_date_as_run_id.alias("sent"),
    )
    return asof_join(
        facts, versions, ["product_code"], "sent", "valid_from", "record_no"
    ).select(
        *_MEASURES,
        "product_key",
        F.xxhash64("supplier").alias("supplier_key"),
        F.xxhash64("origin_warehouse").alias("origin_key"),
        F.xxhash64("dest_warehouse").alias("dest_key"),
    )
