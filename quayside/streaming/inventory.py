"""Streaming jobs over inventory snapshots.

Deduplication keeps the first record per key, so batches must arrive in ascending ``record_no``
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayside.concurrency import run_concurrently
from quayside.functions.nulls import fill_null
from quayside.layers.current import to_current_stock_schema
from quayside.layers.silver import POSITION_KEY, standardize_inventory
from quayside.operators.ordered import max_fold, latest, ordered_groups
from quayside.plans.merges import CurrentStock, InventoryHistory
from quayside.sources.batches import AppendOnlyTable
from quayside.sources.workspace import cached
from quayside.streaming.job import StreamJob


class InventoryDedup(StreamJob):
    """Append the first snapshot per key to silver, dropping duplicates however late they arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._history = InventoryHistory(spark, f"{folder}/inventory")

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return a writer that deduplicates each micro-batch against the stored weeks it covers."""
        return {"inventory": raw_df.writeStream.foreachBatch(self._history.add)}

    def result(self) -> DataFrame:
        """Return the silver inventory table."""
        return self._history.read()


class ReorderEvents(StreamJob):
    """Emit an event when a stock position falls to its reorder point and when it recovers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._stock = CurrentStock(spark, f"{folder}/stock")
        self._events = AppendOnlyTable(spark, f"{folder}/events")

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return a writer that updates the events and current stock tables."""
        return {"events": raw_df.writeStream.foreachBatch(self.apply)}

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Derive a micro-batch's events from the stored stock state, and update that state."""
        with cached(
            to_current_stock_schema(standardize_inventory(raw_df))
        ) as inventory_df:
            current_stock_df = self._stock.rows_for(batch_id, inventory_df)
            run_concurrently(
                self.spark,
                lambda: self._events.append(
                    batch_id, reorder_events(current_stock_df, inventory_df)
                ),
                lambda: self._stock.update(batch_id, inventory_df),
            )

    def result(self) -> DataFrame:
        """Return the reorder events table."""
        return self._events.read()


def reorder_events(current_stock_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Return the ``inventory_df`` rows that raise or clear an alert, given ``current_stock_df``.

    Snapshots are processed in ``record_no`` order. A snapshot is ignored as stale unless it is
    newer than all preceding ones for its stock position.
    """
    snapshot_date = F.col("snapshot_date")
    needs_reorder = F.col("needs_reorder")
    value_columns = ("snapshot_date", "stock_units", "reorder_point")
    timeline_df = (
        current_stock_df.withColumn("is_new", F.lit(False))
        .unionByName(inventory_df.withColumn("is_new", F.lit(True)))
        .select("record_no", *POSITION_KEY, *value_columns, needs_reorder, "is_new")
    )
    event_type = F.when(needs_reorder, "raised").otherwise("cleared")
    return (
        ordered_groups(timeline_df, POSITION_KEY, ["is_new", "record_no"])
        .preceding(newest=max_fold(snapshot_date))
        .where(fill_null(snapshot_date > F.col("newest"), True))
        .preceding(was_low=latest(needs_reorder))
        .rows()
        .where(F.col("is_new") & (needs_reorder != fill_null("was_low", False)))
        .select(
            "record_no", *POSITION_KEY, event_type.alias("event_type"), *value_columns
        )
    )
