"""Streaming jobs over shipments. All of them accept out-of-order records."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayside.concurrency import run_concurrently
from quayside.functions.money import Money
from quayside.functions.nulls import present
from quayside.functions.parsing import parse_timestamp
from quayside.functions.times import MICROSECOND, elapsed_micros
from quayside.ingest.landing import is_snapshot_of, read_records, get_unreadable_files
from quayside.layers.scorecard import supplier_scorecard
from quayside.layers.silver import ROUTE_KEY, clean_shipments
from quayside.layers.totals import add_up, aggregate_shipments
from quayside.operators.dedup import first_per_key
from quayside.schemas import SHIPMENTS
from quayside.sources.batches import AppendOnlyTable, MergeOnReadTable, CopyOnWriteTable
from quayside.sources.workspace import checkpoint
from quayside.streaming.job import StreamJob, with_shuffle_partitions

_ROUTE_DAY = (*ROUTE_KEY, "ship_day")


class BronzeToSilver(StreamJob):
    """Append cleaned records from landed shipment files, and quarantine unreadable files."""

    def writers(self, files_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return two file sink writers, whose metadata logs guarantee exactly-once output."""
        tables = {
            "shipments": clean_shipments(read_records(files_df, SHIPMENTS)),
            "bad_files": get_unreadable_files(
                files_df.where(is_snapshot_of(SHIPMENTS))
            ),
        }
        return {
            name: df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )
            for name, df in tables.items()
        }

    def result(self) -> DataFrame:
        """Return the silver shipments table."""
        return self.spark.read.parquet(f"{self.folder}/shipments")

    def bad_files(self) -> DataFrame:
        """Return the quarantined files with their raw text."""
        return self.spark.read.parquet(f"{self.folder}/bad_files")


class RouteDailyTotals(StreamJob):
    """Maintain totals per route and day, and quarantine undated or late-reported records.

    Lateness is the lag from ``ship_date`` to ``extracted_at``, so arrival order does not matter.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_lag: timedelta = timedelta(days=30)
    ) -> None:
        super().__init__(spark, folder)
        self.max_lag = max_lag
        self.set_aside = AppendOnlyTable(spark, f"{folder}/set_aside")
        self._totals = CopyOnWriteTable(
            spark, f"{folder}/totals", time_column="ship_day"
        )

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return a writer that updates the totals and quarantine tables."""
        return {"totals": raw_df.writeStream.foreachBatch(self.apply)}

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch's totals into the affected weeks."""
        ship_date = F.col("ship_date")
        lag_micros = elapsed_micros(ship_date, parse_timestamp(F.col("extracted_at")))
        reason = F.when(ship_date.isNull(), "undated").when(
            lag_micros > self.max_lag // MICROSECOND, "late"
        )
        shipments_df = clean_shipments(raw_df).withColumns(
            {"ship_day": F.to_date(ship_date), "reason": reason}
        )
        batch_totals_df = aggregate_shipments(
            shipments_df.where(~present("reason")), _ROUTE_DAY
        ).select(
            *_ROUTE_DAY, "rows_with_id", "units", *Money.named("freight"), "delayed"
        )
        sum_by_route_day = partial(add_up, keys=_ROUTE_DAY)
        run_concurrently(
            self.spark,
            lambda: self.set_aside.append(
                batch_id, shipments_df.where(present("reason"))
            ),
            lambda: self._totals.merge(
                batch_id, checkpoint(batch_totals_df), sum_by_route_day
            ),
        )

    def result(self) -> DataFrame:
        """Return the daily totals per route."""
        return self._totals.read().select(
            *_ROUTE_DAY,
            F.col("rows_with_id").alias("shipment_count"),
            F.col("units").alias("total_units"),
            Money.named("freight").dollars().alias("total_freight_cost"),
            F.col("delayed").alias("delayed_shipments"),
        )


class SupplierScorecard(StreamJob):
    """Maintain the scorecard with a streaming aggregation that keeps one state row per supplier.

    Every state store partition writes files in every micro-batch, so the partition count defaults
    to the number of cores instead of ``spark.sql.shuffle.partitions``. It cannot be changed after
    the job first starts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )
        # Shipment counts only grow, so a supplier's latest row has the highest count.
        keep_latest = partial(
            first_per_key, keys=["supplier"], order=[F.desc("total_shipments")]
        )
        self._scorecard = MergeOnReadTable(
            spark, f"{folder}/scorecard", ["supplier"], keep_latest
        )

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return an update-mode writer that receives the suppliers whose metrics have changed."""
        shipments_df = clean_shipments(
            with_shuffle_partitions(raw_df, self.state_partitions)
        )
        scorecard_df = supplier_scorecard(shipments_df)
        return {
            "scorecard": scorecard_df.writeStream.outputMode("update").foreachBatch(
                self.apply
            )
        }

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of the changed suppliers."""
        if self._scorecard.has_batch(batch_id):
            # Spark commits state as the rows are consumed, so even a retried batch must be read.
            updates_df.write.format("noop").mode("append").save()
            return
        self._scorecard.update(batch_id, updates_df)

    def result(self) -> DataFrame:
        """Return the supplier scorecard."""
        return self._scorecard.read()
