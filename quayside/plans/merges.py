"""Tables that are updated incrementally from new raw records instead of being rebuilt.

Late and duplicate records are supported, and an interrupted merge leaves the table unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.concurrency import run_concurrently
from quayside.functions.nulls import present
from quayside.layers import current, silver
from quayside.layers.gold import build_warehouse_health
from quayside.layers.totals import add_up, aggregate_stock
from quayside.operators.batching import ascending_batches
from quayside.operators.frames import literal_columns, union_all
from quayside.sources.batches import AppendOnlyTable, MergeOnReadTable, CopyOnWriteTable

logger = logging.getLogger(__name__)


class ProductCatalog(MergeOnReadTable):
    """One row per product code, taken from the latest run that included the product."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, ["product_code"], current.current_products)

    def upsert(self, raw_df: DataFrame) -> None:
        """Upsert products by code. Products absent from ``raw_df`` are retained."""
        updates_df = current.to_current_product_schema(
            silver.standardize_products(raw_df)
        )
        self.update(self.next_batch_id(), updates_df)


class CurrentShipments(CopyOnWriteTable):
    """One row per shipment, with its most recently extracted status."""

    time_column = "ship_date"

    def upsert(self, raw_df: DataFrame) -> int:
        """Upsert shipments and return the number of records skipped for a missing key field."""
        updates_df = current.to_current_shipment_schema(silver.clean_shipments(raw_df))
        _, skipped_count = run_concurrently(
            self.spark,
            lambda: self.merge(
                self.next_batch_id(), updates_df, current.current_shipments
            ),
            updates_df.where(~present(*current.SHIPMENT_KEY)).count,
        )
        logger.info(
            "%d shipment records lack an id, a product code or a ship date",
            skipped_count,
        )
        return skipped_count


class CurrentStock(MergeOnReadTable):
    """The latest stock count for each product in each warehouse."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, silver.POSITION_KEY, current.current_stock)

    def upsert(self, raw_df: DataFrame) -> None:
        """Upsert stock counts. A late-arriving older count does not overwrite a newer one."""
        updates_df = current.to_current_stock_schema(
            silver.standardize_inventory(raw_df)
        )
        self.update(self.next_batch_id(), updates_df)


class InventoryHistory(AppendOnlyTable):
    """Append-only silver inventory that inserts only stock counts with new keys.

    Stores all silver columns by default, or a subset given by ``columns`` that includes the key.
    """

    time_column = "snapshot_date"

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str] = ("*",)
    ) -> None:
        super().__init__(spark, folder)
        self._columns = columns

    def add(
        self, raw_df: DataFrame, batch_id: int | None = None, progress: object = None
    ) -> DataFrame:
        """Insert the first stock count for each new key and return the inserted rows."""
        batch_id = self.next_batch_id() if batch_id is None else batch_id
        counts_df = silver.clean_inventory(raw_df).select(*self._columns)
        # Duplicates share a timestamp, so the affected weeks can be found without deduplicating.
        timestamps_df = silver.standardize_inventory(raw_df)
        self.insert_unseen(
            batch_id, counts_df, silver.COUNT_KEY, progress, timestamps_df
        )
        return self.read_batch(batch_id)

    def add_and_report(self, raw_df: DataFrame) -> DataFrame:
        """Insert new stock counts and return daily before, input, inserted and after row counts."""
        inserted_df = self.add(raw_df)
        day = F.to_date("snapshot_date").alias("snapshot_day")
        one = F.lit(1)
        stored_df = self.read().withColumnRenamed("stock_units", "stock_units_after")
        metric_dfs = [
            silver.standardize_inventory(raw_df).select(day, one.alias("rows_offered")),
            inserted_df.select(day, one.alias("rows_inserted")),
            stored_df.select(day, one.alias("rows_after"), "stock_units_after"),
        ]
        return add_up(union_all(metric_dfs), ["snapshot_day"]).select(
            "snapshot_day",
            (F.col("rows_after") - F.col("rows_inserted")).alias("rows_before"),
            "rows_offered",
            "rows_inserted",
            "rows_after",
            "stock_units_after",
        )


class IncrementalWarehouseHealth:
    """The warehouse health table, updated incrementally from each batch of stock counts.

    In addition to the gold rows, it stores the counts and stock positions seen so far to identify
    new records in a batch, and the unrounded totals from which the gold rows are derived.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._counts = InventoryHistory(spark, f"{folder}/counts")
        self._positions = AppendOnlyTable(spark, f"{folder}/positions")
        self._totals = CopyOnWriteTable(spark, f"{folder}/totals")
        self._health = CopyOnWriteTable(spark, f"{folder}/health")

    def apply(self, raw_df: DataFrame) -> None:
        """Process one batch of raw stock counts. Previously seen counts are ignored."""
        (max_record_no,) = raw_df.agg(F.max("record_no")).first()
        offsets = [
            int(x) for x in (self._counts.progress(), max_record_no) if x is not None
        ]
        self._counts.add(raw_df, progress=max(offsets, default=None))
        self._update_gold()

    def catch_up(self, raw_df: DataFrame, batches: int = 1) -> None:
        """Process the records appended to a raw table since the last processed offset."""
        last_offset = self._counts.progress()
        new_df = (
            raw_df
            if last_offset is None
            else raw_df.where(F.col("record_no") > last_offset)
        )
        for batch_df in ascending_batches(new_df, "record_no", batches):
            self.apply(batch_df)

    def read(self) -> DataFrame:
        """Read the gold table as of the last completed batch."""
        return self._health.read()

    def _update_gold(self) -> None:
        """Apply all pending batches to gold, including any left by an interrupted run."""
        for batch_id in range(
            self._health.next_batch_id(), self._counts.next_batch_id()
        ):
            counts = self._counts.read_batch(batch_id)
            positions = (
                counts.where(present("product_code"))
                .select(*silver.POSITION_KEY)
                .distinct()
            )
            self._positions.insert_unseen(batch_id, positions, silver.POSITION_KEY)
            deltas = union_all(
                [
                    aggregate_stock(counts, ["warehouse"]).drop("skus"),
                    self._positions.read_batch(batch_id).select(
                        "warehouse", *literal_columns(skus=1)
                    ),
                ]
            )
            self._totals.merge(batch_id, deltas, lambda df: add_up(df, ["warehouse"]))
            self._health.replace(
                batch_id, build_warehouse_health(self._totals.read_batch(batch_id))
            )
