"""Control totals for reconciling the tables produced by a refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.exact import sum_units
from quayside.functions.money import sum_money
from quayside.functions.nulls import fill_null

_UNIT_COLUMNS = (
    "quantity_units",
    "stock_units",
    "total_units_shipped",
    "total_stock_units",
    "total_units",
)
_MONEY_COLUMNS = ("total_freight_cost", "total_inventory_value")


def row_count() -> Column:
    """Return an aggregate expression that counts rows."""
    return F.count("*").alias("row_count")


def total_units(df: DataFrame) -> Column:
    """Return an aggregate expression for total units, or a null literal if no unit column exists."""
    column = _first_existing_column(df, _UNIT_COLUMNS)
    total = fill_null(sum_units(column), 0) if column else F.lit(None).cast("bigint")
    return total.alias("total_units")


def total_usd(df: DataFrame) -> Column:
    """Return an aggregate expression for total freight cost, falling back to inventory value."""
    return sum_money(_first_existing_column(df, _MONEY_COLUMNS)).alias("total_usd")


def _first_existing_column(df: DataFrame, candidates: Sequence[str]) -> str | None:
    column_lookup = {name.lower(): name for name in df.columns}
    return next(
        (column_lookup[name] for name in candidates if name in column_lookup), None
    )
