"""Column expressions shared by several operators. None of them uses a Python UDF."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 128


def text_or_empty(column: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Without this binding, Spark re-evaluates an expression inside a lambda for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of longs. ``combine`` must have identity 0.

    Appending to an array copies it, so large arrays are scanned in blocks and each block's total
    is carried into the following blocks.
    """

    def scan(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(F.lit(0).cast("long")),
            lambda acc, x: F.concat(acc, F.array(combine(_last(acc), x))),
        )

    def scan_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: scan(F.slice(values, start, _SCAN_BLOCK_SIZE))
        )

    def propagate_carries(blocks: Column) -> Column:
        carries = F.slice(scan(F.transform(blocks, _last)), 1, F.size(blocks))
        return F.zip_with(
            blocks,
            carries,
            lambda block, carry: F.transform(
                F.slice(block, 2, _SCAN_BLOCK_SIZE), lambda value: combine(carry, value)
            ),
        )

    return F.flatten(let(let(numbers, scan_blocks), propagate_carries))


def _last(values: Column) -> Column:
    return F.element_at(values, -1)
