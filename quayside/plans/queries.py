"""Batch jobs exposed as named queries over a data directory.

Each job writes its tables under ``root`` and returns the result read back from storage. If no
root is given, it uses a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.concurrency import map_concurrently, run_concurrently
from quayside.dataset import Dataset
from quayside.ingest.landing import LandedFiles
from quayside.lake import Lake
from quayside.layers import current
from quayside.layers.silver import CLEANERS, standardize_products
from quayside.layers.staging import STG_INVENTORY, STG_SHIPMENTS, StagingView
from quayside.operators.frames import literal_columns, union_all
from quayside.plans import (
    bronze,
    compaction,
    gold,
    merges,
    models,
    publish,
    refresh,
    silver,
    star,
)
from quayside.run import RunContext
from quayside.schemas import INVENTORY, PRODUCTS, SHIPMENTS, Entity

# The merge queries use runs before this ID as the initial load and merge the rest incrementally.
FIRST_MERGED_RUN = "20260401"


def extract_products_to_bronze(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the valid products from the search responses as one JSON snapshot per run."""
    responses = Dataset(spark, data_dir).table("search_responses")
    return bronze.extract_products(responses, Lake(spark, root).bronze).products


def land_bronze_snapshots(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all raw records as JSON snapshots and return metrics for each snapshot."""
    return bronze.land_snapshots(
        Dataset(spark, data_dir).raw_tables(), Lake(spark, root).bronze
    )


def commit_extraction_runs(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Commit each run's three snapshots, even if empty, and clean the latest into silver."""
    dataset = Dataset(spark, data_dir)
    responses = dataset.table("search_responses")
    raw_tables = dataset.raw_tables(SHIPMENTS, INVENTORY)
    return bronze.commit_runs(
        responses, raw_tables, Lake(spark, root), RunContext.start()
    )


def clean_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a silver products version: normalized text, flattened tags, deduplicated by code."""
    return _build_silver_table(spark, data_dir, root, PRODUCTS)


def clean_shipments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a silver shipments version: typed, with transit days, excluding self-shipments."""
    return _build_silver_table(spark, data_dir, root, SHIPMENTS)


def clean_inventory(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a silver inventory version: typed, deduplicated, with stock value and reorder flag."""
    return _build_silver_table(spark, data_dir, root, INVENTORY)


def refresh_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the silver tables from the latest landed snapshots and reconcile row counts."""
    source = _load_landed_files(spark, data_dir)
    return silver.refresh_silver(source, Lake(spark, root).silver, RunContext.start())


def supplier_performance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a version of the gold table of delivery rate, transit time and freight per supplier."""
    return _build_gold_table(spark, data_dir, root, gold.SUPPLIER_PERFORMANCE)


def warehouse_inventory_health(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a version of the gold table of stock, value and reorder alerts per warehouse."""
    return _build_gold_table(spark, data_dir, root, gold.WAREHOUSE_INVENTORY_HEALTH)


def route_analysis(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a version of the gold table of volume, freight and delays per route."""
    return _build_gold_table(spark, data_dir, root, gold.ROUTE_ANALYSIS)


def category_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a version of the gold table of shipments and stock per category."""
    return _build_gold_table(spark, data_dir, root, gold.CATEGORY_SUMMARY)


def refresh_gold(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write silver shipments and inventory, build all gold tables and return totals for each."""
    lake, run = Lake(spark, root), RunContext.start()
    raw_tables = Dataset(spark, data_dir).raw_tables(SHIPMENTS, INVENTORY)
    silver.write_silver_tables(raw_tables, lake.silver, run)
    return gold.refresh_gold(lake.silver, lake.gold, run)


def publish_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the silver and gold versions, publish them to the catalog and return row counts."""
    lake = Lake(spark, root)
    refresh.build_versions(
        Dataset(spark, data_dir).raw_tables(), lake, RunContext.start()
    )
    return publish.publish_tables(lake.silver, lake.gold, lake.catalog)


def publish_inventory_as_text(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish silver inventory with uppercase names, and timestamps and booleans as strings."""
    inventory = _build_silver_rows(spark, data_dir, INVENTORY, RunContext.start())
    return publish.publish_table(
        inventory,
        Lake(spark, root).catalog,
        publish.SILVER_SCHEMA,
        INVENTORY.name,
        as_text=True,
    )


def materialize_models(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish silver shipments and inventory, materialize the models and return their metrics."""
    catalog = Lake(spark, root).catalog
    run = RunContext.start()

    def publish_silver(entity: Entity) -> None:
        silver_df = _build_silver_rows(spark, data_dir, entity, run)
        publish.publish_table(silver_df, catalog, publish.SILVER_SCHEMA, entity.name)

    map_concurrently(spark, publish_silver, [SHIPMENTS, INVENTORY])
    models.materialize_models(catalog, run)
    return models.compute_model_metrics(catalog)


def stg_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register shipments that have an ID and a freight cost as the temp view ``stg_shipments``."""
    return _create_session_view(spark, data_dir, STG_SHIPMENTS)


def stg_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register stock counts that reference a product as the temp view ``stg_inventory``."""
    return _create_session_view(spark, data_dir, STG_INVENTORY)


def supplier_scorecard(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Grade suppliers from A to D and write the scorecard as a gold table."""
    shipments = Dataset(spark, data_dir).shipments()
    return models.store_scorecard(
        shipments, Lake(spark, root).catalog, RunContext.start()
    )


def full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the full pipeline from the latest landed snapshots to the published tables and models."""
    return refresh.full_refresh(
        _load_landed_files(spark, data_dir), Lake(spark, root), RunContext.start()
    )


def publish_to_named_databases(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the latest snapshots to database LATEST and all raw records to database HISTORY."""
    parent_lake = Lake(spark, root)
    run = RunContext.start()
    db_names = ("LATEST", "HISTORY")
    latest_lake, history_lake = (
        Lake(spark, parent_lake.path(name.lower()), name) for name in db_names
    )

    def publish_history() -> DataFrame:
        refresh.build_versions(Dataset(spark, data_dir).raw_tables(), history_lake, run)
        return refresh.publish_lake(history_lake, run)

    source = _load_landed_files(spark, data_dir)
    reports = run_concurrently(
        spark, lambda: refresh.full_refresh(source, latest_lake, run), publish_history
    )
    return union_all(
        report.select(*literal_columns(database_name=name), "*").drop("refresh_id")
        for name, report in zip(db_names, reports)
    )


def build_shipment_star(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the shipment star schema and return the facts joined to their dimensions."""
    dataset = Dataset(spark, data_dir)
    return star.build_star_schema(
        dataset.current_shipments(),
        current.product_change_history(standardize_products(dataset.raw(PRODUCTS))),
        dataset.table("known_suppliers"),
        dataset.table("known_warehouses"),
        Lake(spark, root).gold,
        RunContext.start(),
    ).flattened()


def compact_shipment_history(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    target_rows: int = compaction.TARGET_FILE_ROWS,
) -> DataFrame:
    """Append new runs to the shipment history and compact the files of each month."""
    history = compaction.ShipmentHistory(
        spark, Lake(spark, root).path("history", "shipments")
    )
    history.add_new_runs(Dataset(spark, data_dir).shipments())
    history.compact(target_rows)
    return history.layout()


def backfill_supplier_performance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill supplier performance as of each landed shipment snapshot."""
    files = Dataset(spark, data_dir).table("bronze_files")
    return gold.backfill_supplier_performance(files, Lake(spark, root).gold)


def upsert_product_catalog(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    split_at: str = FIRST_MERGED_RUN,
) -> DataFrame:
    """Load the current products table from runs before ``split_at``, then upsert the rest."""
    table = merges.ProductCatalog(spark, Lake(spark, root).path("current", "products"))
    for batch_df in _split_by_run_id(spark, data_dir, PRODUCTS, split_at):
        table.upsert(batch_df)
    return table.read()


def upsert_current_shipments(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    split_at: str = FIRST_MERGED_RUN,
) -> DataFrame:
    """Load the current shipments table from runs before ``split_at``, then upsert the rest."""
    table = merges.CurrentShipments(
        spark, Lake(spark, root).path("current", "shipments")
    )
    for batch_df in _split_by_run_id(spark, data_dir, SHIPMENTS, split_at):
        table.upsert(batch_df)
    return table.read()


def upsert_current_stock(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    split_at: str = FIRST_MERGED_RUN,
) -> DataFrame:
    """Load the current stock table from runs before ``split_at``, then upsert the rest."""
    table = merges.CurrentStock(spark, Lake(spark, root).path("current", "stock"))
    for batch_df in _split_by_run_id(spark, data_dir, INVENTORY, split_at):
        table.upsert(batch_df)
    return table.read().drop("product_name")


def merge_late_inventory(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    split_at: str = FIRST_MERGED_RUN,
) -> DataFrame:
    """Merge late-arriving stock counts into the inventory history and report the daily impact."""
    history = merges.InventoryHistory(
        spark, Lake(spark, root).path("history", "inventory")
    )
    initial_df, late_df = _split_by_run_id(spark, data_dir, INVENTORY, split_at)
    history.add(initial_df)
    return history.add_and_report(late_df)


def incremental_warehouse_health(
    spark: SparkSession, data_dir: str, root: str | None = None, batches: int = 2
) -> DataFrame:
    """Build the warehouse health table incrementally, without reprocessing earlier batches."""
    table_path = Lake(spark, root).path("current", "warehouse_health")
    table = merges.IncrementalWarehouseHealth(spark, table_path)
    table.catch_up(Dataset(spark, data_dir).raw(INVENTORY), batches)
    return table.read()


def product_change_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 product history, with the range of runs each version was valid for."""
    products = standardize_products(Dataset(spark, data_dir).raw(PRODUCTS))
    history = current.product_change_history(products)
    return Lake(spark, root).silver.write(
        history, "product_history", RunContext.start().id
    )


def catalog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between the two latest landed catalog snapshots."""
    source = _load_landed_files(spark, data_dir)
    snapshot_names = [*source.latest_names(PRODUCTS, 2), None, None]
    latest_df, previous_df = (
        CLEANERS[PRODUCTS](source.records(PRODUCTS, name))
        for name in snapshot_names[:2]
    )
    return current.diff_catalogs(previous_df, latest_df)


def _load_landed_files(spark: SparkSession, data_dir: str) -> LandedFiles:
    return LandedFiles(Dataset(spark, data_dir).table("bronze_files"))


def _build_silver_rows(
    spark: SparkSession, data_dir: str, entity: Entity, run: RunContext
) -> DataFrame:
    return run.stamp(
        CLEANERS[entity](Dataset(spark, data_dir).raw(entity)), silver.LOADED_AT
    )


def _build_silver_table(
    spark: SparkSession, data_dir: str, root: str | None, entity: Entity
) -> DataFrame:
    raw_df = Dataset(spark, data_dir).raw(entity)
    return silver.clean_table(
        raw_df, entity, Lake(spark, root).silver, RunContext.start()
    ).table


def _build_gold_table(
    spark: SparkSession, data_dir: str, root: str | None, table: gold.GoldTable
) -> DataFrame:
    run = RunContext.start()
    inputs = {
        entity: _build_silver_rows(spark, data_dir, entity, run)
        for entity in table.inputs
    }
    return table.write(inputs, Lake(spark, root).gold, run)


def _create_session_view(
    spark: SparkSession, data_dir: str, view: StagingView
) -> DataFrame:
    staged_df = view.over(
        _build_silver_rows(spark, data_dir, view.entity, RunContext.start())
    )
    staged_df.createOrReplaceTempView(view.name)
    return spark.table(view.name)


def _split_by_run_id(
    spark: SparkSession, data_dir: str, entity: Entity, split_at: str
) -> tuple[DataFrame, DataFrame]:
    raw_df = Dataset(spark, data_dir).raw(entity)
    return raw_df.where(F.col("run_id") < split_at), raw_df.where(
        F.col("run_id") >= split_at
    )
