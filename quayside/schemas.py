"""Schemas for the raw records and the other input tables.

Raw scalar fields are read as strings so that no values are lost to casting before cleaning.
"""

from __future__ import annotations

from dataclasses import dataclass

TAG_FIELDS = ("categories_tags", "countries_tags", "labels_tags")
# Wide enough for any record_no, including one built from a 64-bit file ID and a record offset.
WIDE_RECORD_NO_TYPE = "decimal(29,0)"


@dataclass(frozen=True)
class Entity:
    """A raw record type, with its fields and table names.

    ``number_fields`` is the subset of ``text_fields`` that cleaning parses as numbers.
    """

    name: str
    text_fields: tuple[str, ...]
    list_fields: tuple[str, ...] = ()
    number_fields: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        return self.text_fields + self.list_fields

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def silver_table(self) -> str:
        return f"{self.name}_silver"

    @property
    def snapshot_prefix(self) -> str:
        return f"{self.raw_table}_"

    def raw_schema(self, record_no_type: str = "bigint") -> str:
        """Return the DDL schema: input position, ingestion run ID, then the entity's fields."""
        return ", ".join(
            [
                f"record_no {record_no_type}",
                "run_id string",
                *(f"{field} string" for field in self.text_fields),
                *(f"{field} array<string>" for field in self.list_fields),
            ]
        )


PRODUCTS = Entity(
    "products", ("code", "product_name", "brands", "quantity", "packaging"), TAG_FIELDS
)
SHIPMENTS = Entity(
    "shipments",
    (
        "shipment_id",
        "product_code",
        "product_name",
        "brand",
        "quantity_units",
        "origin_warehouse",
        "dest_warehouse",
        "supplier",
        "status",
        "ship_date",
        "expected_delivery",
        "unit_weight_kg",
        "freight_cost_usd",
        "category",
        "packaging",
        "extracted_at",
    ),
    number_fields=("quantity_units", "unit_weight_kg", "freight_cost_usd"),
)
INVENTORY = Entity(
    "inventory",
    (
        "snapshot_date",
        "warehouse",
        "product_code",
        "product_name",
        "brand",
        "category",
        "stock_units",
        "reorder_point",
        "unit_cost_usd",
        "supplier",
        "extracted_at",
    ),
    number_fields=("stock_units", "reorder_point", "unit_cost_usd"),
)
ENTITIES = (PRODUCTS, SHIPMENTS, INVENTORY)

INPUT_SCHEMAS = {
    **{entity.raw_table: entity.raw_schema() for entity in ENTITIES},
    "search_responses": (
        "response_id bigint, run_id string, category string, page int, http_status int, body string"
    ),
    "bronze_files": (
        "file_id bigint, snapshot_name string, modified_at timestamp_ntz, file_text string"
    ),
    "known_suppliers": "supplier string",
    "known_warehouses": "warehouse string, region_code string",
    "fetch_categories": "category string, category_tag string",
}
