"""Exact intermediate aggregates for the gold tables.

Means and percentages are derived from these in the final step, which lets batch, incremental
and streaming jobs share one definition. Spark prunes the aggregates that a query does not use.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.exact import sum_or_zero, sum_units
from quayside.functions.money import Money
from quayside.functions.nulls import fill_null
from quayside.layers.silver import DELAYED, DELIVERED
from quayside.sources.workspace import materialize

_GROUPING_SET_COLUMN = "key_set"


class AggregatedShipments:
    """Silver shipments, aggregated over several grouping sets in one pass and materialized.

    Can replace row-level shipments as input to any table that only needs the totals for one of
    those grouping sets.
    """

    def __init__(
        self, shipments: DataFrame, grouping_sets: Iterable[Sequence[str]]
    ) -> None:
        key_sets = sorted({tuple(sorted(keys)) for keys in grouping_sets})
        all_keys = sorted(set().union(*key_sets))
        set_label = F.concat_ws(
            ",", *(F.when(F.grouping(key) == 0, key) for key in all_keys)
        )
        grouped = shipments.groupingSets([list(keys) for keys in key_sets], *all_keys)
        totals = materialize(
            grouped.agg(set_label.alias(_GROUPING_SET_COLUMN), *_shipment_aggregates())
        )
        self._figures = totals.drop(*all_keys, _GROUPING_SET_COLUMN).columns
        self._totals = {
            keys: totals.where(F.col(_GROUPING_SET_COLUMN) == ",".join(keys))
            for keys in key_sets
        }

    def by(self, keys: Sequence[str]) -> DataFrame:
        """Return the totals for one of the precomputed grouping sets."""
        return self._totals[tuple(sorted(keys))].select(*keys, *self._figures)


Shipments = DataFrame | AggregatedShipments


def aggregate_shipments(shipments: Shipments, keys: Sequence[str]) -> DataFrame:
    """Compute counts and sums of silver shipments per key."""
    if isinstance(shipments, AggregatedShipments):
        return shipments.by(keys)
    return shipments.groupBy(*keys).agg(*_shipment_aggregates())


def _shipment_aggregates() -> tuple[Column, ...]:
    return (
        F.count("*").alias("rows"),
        F.count("shipment_id").alias("rows_with_id"),
        F.count("freight_cost_usd").alias("rows_with_freight"),
        F.count("transit_days").alias("rows_with_transit"),
        F.count_if(F.col("status") == DELIVERED).alias("delivered"),
        F.count_if(F.col("status") == DELAYED).alias("delayed"),
        sum_units("quantity_units").alias("units"),
        *Money.of("freight_cost_usd").total().alias("freight"),
        sum_or_zero("transit_days").alias("transit_days"),
    )


def aggregate_stock(inventory: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts, sums and distinct products (``skus``) of silver inventory per key."""
    return inventory.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.count("unit_cost_usd").alias("rows_with_cost"),
        F.count_if("needs_reorder").alias("low_rows"),
        sum_units("stock_units").alias("units"),
        *Money.of("unit_cost_usd").total().alias("cost"),
        *Money.of("total_inventory_value").total().alias("value"),
        F.count_distinct("product_code").alias("skus"),
    )


def add_up(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key to merge partial aggregates from multiple batches."""
    sums = (
        (
            fill_null(sum_units(name), 0) if dtype == "bigint" else sum_or_zero(name)
        ).alias(name)
        for name, dtype in totals.dtypes
        if name not in keys
    )
    return totals.groupBy(*keys).agg(*sums)
