"""Silver shipment history, appended nightly and compacted into monthly partitions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.exact import sum_units
from quayside.functions.nulls import fill_null
from quayside.functions.times import month_of
from quayside.sources.filesystem import Folder
from quayside.sources.manifests import ManifestLog

TARGET_FILE_ROWS = 500_000


class ShipmentHistory:
    """A manifest-tracked table of uncompacted loads and compacted monthly partitions.

    Files are never overwritten: compacted files become visible to readers only after they are
    validated and a new manifest is committed. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        self._manifests = ManifestLog(self.folder)

    def add_new_runs(self, shipments: DataFrame) -> None:
        """Append the silver shipments of runs that are not yet stored, partitioned by run."""
        manifest = self._manifests.last()
        load_dir = f"load-{uuid.uuid4().hex}"
        if manifest:
            existing_runs = self.read().select("run_id").distinct()
            shipments = shipments.join(existing_runs, "run_id", "left_anti")
        else:
            manifest = {
                "schema": shipments.schema.jsonValue(),
                "loads": [],
                "months": {},
                "target": 0,
            }
        rebalanced_df = shipments.withColumn("run", F.col("run_id")).hint(
            "rebalance", "run"
        )
        rebalanced_df.write.partitionBy("run").parquet(self.folder.child(load_dir))
        self._manifests.append({**manifest, "loads": [*manifest["loads"], load_dir]})

    def read(self, month: str | None = None) -> DataFrame:
        """Read all rows, or only those of a month such as ``2026-03`` or ``undated``.

        When ``month`` is given, the compacted partitions of other months are pruned.
        """
        manifest = self._state()
        month_dirs = [
            path for name, path in manifest["months"].items() if month in (None, name)
        ]
        df = self._scan([*manifest["loads"], *month_dirs])
        return df if month is None else df.where(_month_name() == month)

    def compact(self, target_rows: int = TARGET_FILE_ROWS) -> list[str]:
        """Compact the months that have new rows and return their names.

        All months are rewritten if ``target_rows`` has changed. Each file has at most
        ``target_rows`` rows, and each month has at most twice the minimum number of files.
        """
        manifest = self._state()
        uncompacted_months_df = (
            self._scan(manifest["loads"]).select(_month_name()).distinct()
        )
        months = {name for (name,) in uncompacted_months_df.collect()}
        if target_rows != manifest["target"]:
            months |= manifest["months"].keys()
        if not months:
            return []
        stale_dirs = [
            path for name, path in manifest["months"].items() if name in months
        ]
        df = self._scan([*manifest["loads"], *stale_dirs])
        checksums = _monthly_checksums(df)
        output_dir = f"compacted-{uuid.uuid4().hex}"
        num_files = {
            name: -(-count // target_rows) for name, (count, _) in checksums.items()
        }
        num_files_map = F.map_from_arrays(
            F.lit(list(num_files)), F.lit(list(num_files.values()))
        )
        (
            df.withColumn("month", _month_name())
            .repartition(
                "month", F.pmod(F.xxhash64("record_no"), num_files_map[F.col("month")])
            )
            .write.option("maxRecordsPerFile", target_rows)
            .partitionBy("month")
            .parquet(self.folder.child(output_dir))
        )
        new_dirs = {name: f"{output_dir}/month={name}" for name in months}
        if _monthly_checksums(self._scan(list(new_dirs.values()))) != checksums:
            raise RuntimeError(
                f"the compaction of {self.folder.path} lost or changed rows"
            )
        month_dirs = manifest["months"] | new_dirs
        self._manifests.append(
            {**manifest, "loads": [], "months": month_dirs, "target": target_rows}
        )
        return sorted(months)

    def layout(self) -> DataFrame:
        """Return row, run, unit and file statistics for each month."""
        month = month_of("ship_date").alias("ship_month")
        file = F.input_file_name().alias("file")
        df = self.read().select(month, file, "run_id", "quantity_units", "record_no")
        file_stats_df = df.groupBy("ship_month", "file").agg(
            F.count("*").alias("rows"),
            F.collect_set("run_id").alias("run_ids"),
            sum_units("quantity_units").alias("units"),
            F.min("record_no").alias("first"),
            F.max("record_no").alias("last"),
        )
        exploded_df = file_stats_df.select(
            "*", F.posexplode("run_ids").alias("place", "run_id")
        )
        is_first_in_file = F.col("place") == 0
        return exploded_df.groupBy("ship_month").agg(
            F.sum(F.when(is_first_in_file, F.col("rows"))).alias("row_count"),
            F.count_distinct("run_id").alias("runs"),
            sum_units(F.when(is_first_in_file, F.col("units"))).alias("total_units"),
            F.min("first").alias("first_record_no"),
            F.max("last").alias("last_record_no"),
            F.count_if(is_first_in_file).alias("files"),
            F.max("rows").alias("largest_file_rows"),
        )

    def _state(self) -> dict:
        manifest = self._manifests.last()
        if manifest is None:
            raise FileNotFoundError(f"no table in {self.folder.path}")
        return manifest

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._state()["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = map(self.folder.child, folders)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _month_name() -> Column:
    return fill_null(F.substring(F.col("ship_date").cast("string"), 1, 7), "undated")


def _monthly_checksums(df: DataFrame) -> dict[str, tuple]:
    """Return the row count and the sum of row hashes for each month.

    There is only one result row per month, so collecting to the driver is safe.
    """
    hash_sum = F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))
    totals_df = df.groupBy(_month_name()).agg(F.count("*"), hash_sum)
    return {name: (count, checksum) for name, count, checksum in totals_df.collect()}
