"""Builders for synthetic raw records, with defaults so tests specify only the relevant fields."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quayside.schemas import INPUT_SCHEMAS

RUN_ID = "20260301_230000"

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_ROW_VALUES = {
    "products_raw": {"run_id": RUN_ID, "code": "007", "product_name": "Tea"},
    "shipments_raw": {
        "run_id": RUN_ID,
        "shipment_id": "SHP-00001",
        "product_code": "007",
        "quantity_units": "10",
        "origin_warehouse": "A",
        "dest_warehouse": "B",
        "supplier": "Acme",
        "status": "Delivered",
        "ship_date": "2026-03-01T08:00:00",
        "expected_delivery": "2026-03-04T08:00:00",
        "unit_weight_kg": "2",
        "freight_cost_usd": "100",
        "category": "teas",
        "extracted_at": "2026-03-01T23:00:00",
    },
    "inventory_raw": {
        "run_id": RUN_ID,
        "snapshot_date": "2026-03-01",
        "warehouse": "A",
        "product_code": "007",
        "category": "teas",
        "stock_units": "100",
        "reorder_point": "50",
        "unit_cost_usd": "2.5",
        "supplier": "Acme",
    },
    "search_responses": {
        "run_id": RUN_ID,
        "category": "teas",
        "page": 1,
        "http_status": 200,
    },
    "bronze_files": {
        "snapshot_name": f"products_raw_{RUN_ID}",
        "modified_at": datetime(2026, 3, 1),
    },
}


def build_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow input table. The first column defaults to the 1-based row number."""
    columns = [column.split() for column in INPUT_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    rows_with_defaults = [
        {schema.names[0]: row_number, **_DEFAULT_ROW_VALUES.get(table_name, {}), **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def create_input_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def create_raw_products_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_input_df(spark, "products_raw", *rows)


def create_raw_shipments_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_input_df(spark, "shipments_raw", *rows)


def create_raw_inventory_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_input_df(spark, "inventory_raw", *rows)


def build_landed_file_row(raw_table: str, run_id: str, *records: dict) -> dict:
    """Build a landed-file row containing the given raw table records as a JSON array."""
    file_text = json.dumps(
        [{**_DEFAULT_ROW_VALUES[raw_table], **record} for record in records], indent=2
    )
    return {"snapshot_name": f"{raw_table}_{run_id}", "file_text": file_text}


def write_input_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)
