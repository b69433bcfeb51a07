"""Test helpers for collecting DataFrame results and comparing them with reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterator

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from quayside.registry import render_sql
from quayside.schemas import INPUT_SCHEMAS

# These columns depend on when the job runs, so the reference SQL cannot reproduce them.
RUN_METADATA_COLUMNS = {
    "silver_loaded_at",
    "gold_loaded_at",
    "mart_refreshed_at",
    "refresh_id",
}


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns (all by default) in row order as tuples, or as scalars for a single column."""
    table = df.select(*columns or df.columns).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))


def collect_single_row(df: DataFrame) -> dict:
    (row,) = df.toArrow().to_pylist()
    return row


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(query_name: str, data_dir: str) -> list[dict]:
    return run_sql(render_sql(query_name), data_dir).to_pylist()


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL; run metadata need only be constant and non-null."""
    actual, expected = result_df.toArrow(), run_sql(render_sql(query_name), data_dir)
    metadata_columns = [
        column
        for column in actual.column_names
        if column.lower() in RUN_METADATA_COLUMNS
    ]
    for column in metadata_columns:
        assert actual[column].null_count == 0 and len(actual[column].unique()) <= 1
    actual = actual.drop_columns(metadata_columns)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected.select(actual.column_names))
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type) for field in table.schema]


def _get_sorted_rows(table: pa.Table) -> list[dict]:
    def floats_last_key(row: dict) -> list[str]:
        sort_columns = sorted(row, key=lambda name: name in float_columns)
        return [
            repr(row[name] + 0.0 if row[name] == 0.0 else row[name])
            for name in sort_columns
        ]

    float_columns = {
        field.name for field in table.schema if pa.types.is_floating(field.type)
    }
    return sorted(table.to_pylist(), key=floats_last_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right
