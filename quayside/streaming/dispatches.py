"""Join the shipment stream with the inventory snapshot stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayside.concurrency import run_concurrently
from quayside.functions.nulls import present
from quayside.functions.times import week_number
from quayside.layers.silver import COUNT_KEY, POSITION_KEY, all_known, clean_shipments
from quayside.operators.frames import union_all
from quayside.plans.merges import InventoryHistory
from quayside.sources.batches import AppendOnlyTable
from quayside.sources.workspace import cached
from quayside.streaming.job import StreamJob

# Raw columns that are not needed for inventory cleaning or for alerts.
_UNUSED_COUNT_FIELDS = ("run_id", "product_name", "brand", "extracted_at")
_STORED_COUNT_COLUMNS = ("record_no", *COUNT_KEY, "stock_units", "needs_reorder")
_NEW_DISPATCH = "is_new_dispatch"


class DispatchStockAlerts(StreamJob):
    """Flag shipments dispatched within a week after a low-stock snapshot at their origin.

    Either side of the join can arrive arbitrarily late, so both are persisted. A match is emitted
    by the micro-batch containing its later record, which reads only the same and adjacent weeks
    of the other side.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._counts = InventoryHistory(
            spark, f"{folder}/counts", columns=_STORED_COUNT_COLUMNS
        )
        self._dispatches = AppendOnlyTable(
            spark, f"{folder}/dispatches", time_column="ship_date"
        )
        self._alerts = AppendOnlyTable(spark, f"{folder}/alerts")

    def writers(
        self, shipments_df: DataFrame, inventory_df: DataFrame
    ) -> dict[str, DataStreamWriter]:
        """Return a single writer, so that both streams share micro-batches and a checkpoint."""
        # Filters and projections inside foreachBatch are not pushed down, so apply them first.
        dispatches_df = _dispatches(shipments_df)
        raw_inventory_df = inventory_df.drop(*_UNUSED_COUNT_FIELDS)
        combined_df = union_all(
            [
                dispatches_df.withColumn("is_shipment", F.lit(True)),
                raw_inventory_df.withColumn("is_shipment", F.lit(False)),
            ]
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) as cached_df:
                # Materialize the cache first, or both sides would race to read the same files.
                cached_df.write.format("noop").mode("append").save()
                self._store(
                    cached_df.where(F.col("is_shipment")).select(
                        *dispatches_df.columns
                    ),
                    cached_df.where(~F.col("is_shipment")).select(
                        *raw_inventory_df.columns
                    ),
                    batch_id,
                )

        return {"alerts": combined_df.writeStream.foreachBatch(process_batch)}

    def apply(
        self, raw_shipments_df: DataFrame, raw_inventory_df: DataFrame, batch_id: int
    ) -> None:
        """Persist a micro-batch of each input, then append alerts for the new matches."""
        self._store(_dispatches(raw_shipments_df), raw_inventory_df, batch_id)

    def result(self) -> DataFrame:
        """Return the alerts table."""
        return self._alerts.read()

    def _store(
        self, dispatches_df: DataFrame, raw_inventory_df: DataFrame, batch_id: int
    ) -> None:
        run_concurrently(
            self.spark,
            lambda: self._counts.add(raw_inventory_df, batch_id),
            lambda: self._dispatches.append(batch_id, dispatches_df),
        )
        self._alerts.append(batch_id, self._pairs_completed_by(batch_id))

    def _pairs_completed_by(self, batch_id: int) -> DataFrame:
        """Join new snapshots to all dispatches, and earlier snapshots to new dispatches only."""
        inventory_weeks = _with_adjacent_weeks(
            self._dispatches.weeks_of_batch(batch_id), -1
        )
        dispatch_weeks = _with_adjacent_weeks(self._counts.weeks_of_batch(batch_id), 1)
        new_flag, earlier_flag = F.lit(True), F.lit(False)
        both_flags = F.explode(F.array(new_flag, earlier_flag))
        dispatch_dfs = [
            self._dispatches.read_batch(batch_id).withColumn(_NEW_DISPATCH, new_flag),
            self._dispatches.read(batch_id, dispatch_weeks).withColumn(
                _NEW_DISPATCH, earlier_flag
            ),
        ]
        inventory_dfs = [
            self._counts.read_batch(batch_id).withColumn(_NEW_DISPATCH, both_flags),
            self._counts.read(batch_id, inventory_weeks).withColumn(
                _NEW_DISPATCH, new_flag
            ),
        ]
        return _join_dispatches_to_counts(
            union_all(dispatch_dfs), union_all(inventory_dfs)
        )


def _dispatches(raw_shipments_df: DataFrame) -> DataFrame:
    return (
        clean_shipments(raw_shipments_df)
        .where(all_known("origin_warehouse"))
        .where(present("product_code", "ship_date"))
        .select(
            F.col("record_no").alias("shipment_record_no"),
            F.col("origin_warehouse").alias("warehouse"),
            "product_code",
            "ship_date",
            "quantity_units",
        )
    )


def _with_adjacent_weeks(weeks: set[int | None], step: int) -> set[int]:
    return {week + offset for week in weeks if week is not None for offset in (0, step)}


def _join_dispatches_to_counts(
    dispatches_df: DataFrame, inventory_df: DataFrame
) -> DataFrame:
    """Range join binned by week, to avoid cross joining a stock position's full history."""
    ship_date = F.col("ship_date")
    snapshot_date = F.col("snapshot_date")
    candidate_weeks = F.array(
        week_number(snapshot_date), week_number(snapshot_date) + 1
    )
    low_stock_df = inventory_df.where("needs_reorder").withColumn(
        "week", F.explode(candidate_weeks)
    )
    return (
        dispatches_df.withColumn("week", week_number(ship_date))
        .join(low_stock_df, [*POSITION_KEY, "week", _NEW_DISPATCH])
        .where(
            (snapshot_date <= ship_date)
            & (ship_date < snapshot_date + F.expr("INTERVAL 7 DAYS"))
        )
        .select(
            "shipment_record_no",
            F.col("record_no").alias("count_record_no"),
            *POSITION_KEY,
            snapshot_date,
            "stock_units",
            ship_date,
            "quantity_units",
        )
    )
