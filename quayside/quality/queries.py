"""Data quality checks exposed as named queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.dataset import Dataset
from quayside.lake import Lake
from quayside.layers.silver import INVENTORY_COERCIONS, SHIPMENT_COERCIONS
from quayside.layers.staging import STG_INVENTORY, STG_SHIPMENTS
from quayside.operators.frames import union_all
from quayside.plans.silver import LOADED_AT
from quayside.quality import (
    accounting,
    expectations,
    files,
    matching,
    profiling,
    quarantine,
)
from quayside.run import RunContext
from quayside.schemas import INVENTORY, PRODUCTS, SHIPMENTS


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, dropped and output records of the cleaning step per entity and run."""
    raw_dfs = Dataset(spark, data_dir).raw_tables()
    return union_all(
        accounting.cleaning_row_counts(entity, df) for entity, df in raw_dfs.items()
    )


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipment and inventory records by the delay in days from extraction to landing."""
    raw_dfs = Dataset(spark, data_dir).raw_tables(SHIPMENTS, INVENTORY)
    return union_all(
        accounting.landing_delays(entity, df) for entity, df in raw_dfs.items()
    )


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every bronze file and report whether its snapshot is valid."""
    return files.file_audit(Dataset(spark, data_dir).table("bronze_files"))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that are added, removed or change JSON type between snapshots."""
    return files.schema_drift(Dataset(spark, data_dir).table("bronze_files"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of the three raw tables."""
    raw_dfs = Dataset(spark, data_dir).raw_tables()
    return profiling.profile_columns(
        {entity.raw_table: df for entity, df in raw_dfs.items()}
    )


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date and numeric values that cleaning coerces to null or zero."""
    data = Dataset(spark, data_dir)
    return union_all(
        profiling.coercion_losses(entity.raw_table, data.raw(entity), coercions)
        for entity, coercions in (
            (SHIPMENTS, SHIPMENT_COERCIONS),
            (INVENTORY, INVENTORY_COERCIONS),
        )
    )


def shipment_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine invalid shipment records and return them with their failure reasons."""
    raw_df = Dataset(spark, data_dir).raw(SHIPMENTS)
    bad_df = quarantine.quarantine_shipments(
        raw_df, Lake(spark, root).silver, RunContext.start()
    )
    return bad_df.select(
        "record_no", "run_id", "shipment_id", "supplier", "reasons", "last_layer"
    )


def inventory_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where deduplication drops inventory counts and whether their values conflict."""
    return accounting.find_duplicate_conflicts(Dataset(spark, data_dir).all_counts())


def staging_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the staging views for duplicates, nulls, invalid values and unknown names."""
    data = Dataset(spark, data_dir)
    return expectations.check_staging(
        STG_SHIPMENTS.over(RunContext.start().stamp(data.shipments(), LOADED_AT)),
        STG_INVENTORY.over(data.inventory()),
        data.table("known_suppliers"),
        data.table("known_warehouses"),
    )


def supplier_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each supplier's shipment counts across tables."""
    return accounting.supplier_count_reconciliation(
        Dataset(spark, data_dir).raw(SHIPMENTS)
    )


def orphan_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shipment and inventory product codes missing from the catalog, with suggested fixes."""
    data = Dataset(spark, data_dir)
    return matching.orphan_product_codes(
        data.raw(PRODUCTS), data.shipments(), data.inventory()
    )


def supplier_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelled supplier names to approved ones."""
    data = Dataset(spark, data_dir)
    return matching.supplier_name_matches(
        data.shipments(), data.table("known_suppliers")
    )


def merged_supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier scorecard after merging spelling variants of each name."""
    data = Dataset(spark, data_dir)
    return matching.merged_supplier_scorecard(
        data.shipments(), data.table("known_suppliers")
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog codes that refer to the same product."""
    return matching.product_identity_groups(Dataset(spark, data_dir).raw(PRODUCTS))
