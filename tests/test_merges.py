"""Merges produce the same table regardless of batching, record order or duplicates."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from quayside.dataset import Dataset
from quayside.plans import merges
from quayside.schemas import INVENTORY, PRODUCTS, SHIPMENTS
from quayside.sources.batches import CopyOnWriteTable
from tests.records import create_raw_inventory_df, create_raw_shipments_df
from tests.support import assert_matches_sql, values


@pytest.mark.parametrize(
    ("table_type", "entity", "name"),
    [
        (merges.ProductCatalog, PRODUCTS, "upsert_product_catalog"),
        (merges.CurrentShipments, SHIPMENTS, "upsert_current_shipments"),
        (merges.CurrentStock, INVENTORY, "upsert_current_stock"),
    ],
)
def test_upsert_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path, table_type, entity, name
):
    raw_df = Dataset(spark, awkward_dir).raw(entity)
    table = table_type(spark, tmp_path)
    for remainder in (1, 0, 1):
        table.upsert(raw_df.where(F.pmod("record_no", F.lit(2)) == remainder))
    stored_df = (
        table.read().drop("product_name") if entity == INVENTORY else table.read()
    )
    assert_matches_sql(stored_df, name, awkward_dir)


def test_upsert_ignores_stale_records_and_counts_missing_keys(spark, tmp_path):
    table = merges.CurrentShipments(spark, tmp_path)
    assert (
        table.upsert(create_raw_shipments_df(spark, {"extracted_at": "2026-03-09"}))
        == 0
    )
    late_df = create_raw_shipments_df(
        spark, {"shipment_id": None}, {"ship_date": "soon"}, {"status": "Pending"}
    )
    assert table.upsert(late_df) == 2
    assert values(table.read(), "status") == ["Delivered"]


def test_inventory_history_merge_is_idempotent(spark, tmp_path):
    history = merges.InventoryHistory(spark, tmp_path)
    inventory_df = create_raw_inventory_df(
        spark, {}, {}, {"product_code": None}, {"snapshot_date": None}
    )
    assert [history.add(inventory_df).count() for _ in range(2)] == [3, 0]


def test_warehouse_health_recovers_from_mid_batch_failure(spark, awkward_dir, tmp_path):
    raw_df = Dataset(spark, awkward_dir).raw(INVENTORY)
    with mock.patch.object(
        CopyOnWriteTable, "replace", side_effect=OSError
    ), pytest.raises(OSError):
        merges.IncrementalWarehouseHealth(spark, tmp_path).catch_up(raw_df, batches=3)
    restarted_job = merges.IncrementalWarehouseHealth(spark, tmp_path)
    with mock.patch.object(
        restarted_job, "apply", wraps=restarted_job.apply
    ) as mock_apply:
        restarted_job.catch_up(raw_df)
    assert mock_apply.call_args.args[0].count() < 0.75 * raw_df.count()
    restarted_job.apply(raw_df)
    assert_matches_sql(restarted_job.read(), "warehouse_inventory_health", awkward_dir)


def test_high_water_mark_includes_dropped_duplicates(spark, tmp_path):
    raw_df = create_raw_inventory_df(spark, {}, {}, {}, {})
    job = merges.IncrementalWarehouseHealth(spark, tmp_path)
    job.catch_up(raw_df)
    with mock.patch.object(job, "apply") as mock_apply:
        job.catch_up(raw_df)
    assert mock_apply.call_args.args[0].isEmpty()
