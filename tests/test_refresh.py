"""Test the batch jobs from bronze through to the published tables."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from quayside.analytics.replenishment import days_of_cover
from quayside.ingest.landing import LandedFiles
from quayside.lake import Lake
from quayside.layers.current import current_shipments, current_stock
from quayside.layers.silver import ROUTE_KEY, clean_inventory, clean_shipments
from quayside.layers.staging import STG_INVENTORY
from quayside.network.flows import recall_trace
from quayside.plans import gold, models, publish, queries, refresh, silver
from quayside.plans.bronze import land_snapshots
from quayside.plans.merges import ProductCatalog
from quayside.run import RunContext
from quayside.schemas import ENTITIES, INVENTORY, PRODUCTS, SHIPMENTS
from quayside.sources.targets import JdbcTarget
from tests.records import (
    create_input_df,
    build_landed_file_row,
    create_raw_inventory_df,
    create_raw_products_df,
    create_raw_shipments_df,
)
from tests.support import with_read_counter, values

FIRST = "20260101_000000"
SECOND = "20260102_000000"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path)


@pytest.fixture
def raw(spark):
    return {
        PRODUCTS: create_raw_products_df(spark, {}, {}),
        SHIPMENTS: create_raw_shipments_df(
            spark, {}, {"shipment_id": None}, {"dest_warehouse": "A"}
        ),
        INVENTORY: create_raw_inventory_df(
            spark, {}, {}, {"warehouse": "B", "product_code": None}
        ),
    }


def test_cleaning_reports_removed_rows_and_keeps_older_versions(lake, raw):
    for run_id in (FIRST, SECOND):
        result = silver.clean_table(
            raw[SHIPMENTS], SHIPMENTS, lake.silver, RunContext.start(run_id)
        )
        assert result.rows_removed == 1
    assert lake.silver.run_ids("shipments_silver") == [FIRST, SECOND]


def test_full_refresh_from_bronze_uses_single_run_id_and_load_timestamp(lake, raw):
    land_snapshots(raw, lake.bronze)
    report_df = refresh.full_refresh(lake.bronze, lake, RunContext.start(FIRST))
    assert sorted(values(report_df, "object_name", "row_count", "total_units")) == [
        ("CATEGORY_SUMMARY", 1, 20),
        ("INVENTORY", 2, 200),
        ("PRODUCTS", 1, None),
        ("ROUTE_ANALYSIS", 1, 20),
        ("SHIPMENTS", 2, 20),
        ("STG_INVENTORY", 1, 100),
        ("STG_SHIPMENTS", 1, 10),
        ("SUPPLIER_PERFORMANCE", 1, 20),
        ("SUPPLIER_SCORECARD", 1, 20),
        ("WAREHOUSE_INVENTORY_HEALTH", 2, 200),
    ]
    assert set(values(report_df, "refresh_id")) == {FIRST}
    silver_loaded_at = values(
        lake.catalog.read("SILVER", "PRODUCTS"), "SILVER_LOADED_AT"
    )
    assert (
        values(lake.catalog.read("GOLD", "ROUTE_ANALYSIS"), "GOLD_LOADED_AT")
        == silver_loaded_at
    )


def test_landed_records_and_silver_tables_feed_downstream_jobs(spark, lake):
    file_rows = [
        build_landed_file_row(
            "products_raw", FIRST, {"brands": "first"}, {"brands": "second"}
        ),
        build_landed_file_row(
            "shipments_raw", FIRST, {"quantity_units": 99}, {"quantity_units": 14}
        ),
        build_landed_file_row("inventory_raw", FIRST, {"snapshot_date": "2026-03-02"}),
    ]
    source = LandedFiles(create_input_df(spark, "bronze_files", *file_rows))
    silver.refresh_silver(source, lake.silver, RunContext.start())
    shipments_df = current_shipments(lake.silver.read("shipments_silver"))
    stock_df = current_stock(lake.silver.read("inventory_silver"))
    assert values(days_of_cover(stock_df, shipments_df), "days_of_cover") == [200.0]
    assert values(recall_trace(shipments_df), "warehouse", "affected_units") == [
        ("B", 14)
    ]
    catalog = ProductCatalog(spark, lake.path("catalog"))
    catalog.upsert(source.records(PRODUCTS, f"products_raw_{FIRST}"))
    assert values(catalog.read(), "brand") == ["first"]


def test_gold_tables_share_one_scan_of_silver_shipments(lake, raw):
    silver_dfs = silver.write_silver_tables(raw, lake.silver, RunContext.start())
    shipments_df, rows_read = with_read_counter(silver_dfs[SHIPMENTS])
    dfs_by_table = {
        SHIPMENTS.silver_table: shipments_df,
        INVENTORY.silver_table: silver_dfs[INVENTORY],
    }
    with mock.patch.object(
        lake.silver, "read", lambda table, run_id: dfs_by_table[table]
    ):
        report_df = gold.refresh_gold(lake.silver, lake.gold, RunContext.start())
    assert values(report_df, "total_units") == [20, 200, 20, 20]
    assert rows_read.value == 2


def test_combined_gold_build_matches_standalone_builds(spark, lake, raw):
    key_values = [None, "", "A", "category"]
    key_cols = ("supplier", "category", "origin_warehouse")
    metric_cols = (
        "shipment_id",
        "quantity_units",
        "freight_cost_usd",
        "ship_date",
        "status",
    )
    rows = [{key: value} for key in key_cols for value in key_values]
    rows += [
        {"supplier": "Blank", **dict.fromkeys(metric_cols)},
        {"freight_cost_usd": "1e30"},
    ]
    # Cleaning fills null grouping keys with "Unknown", so restore the nulls.
    shipments_df = clean_shipments(create_raw_shipments_df(spark, *rows * 2)).replace(
        "Unknown", None, key_cols
    )
    inputs = {SHIPMENTS: shipments_df, INVENTORY: clean_inventory(raw[INVENTORY])}
    for entity, table in inputs.items():
        lake.silver.write(table, entity.silver_table, FIRST)
    gold.refresh_gold(lake.silver, lake.gold, RunContext.start())
    for table in gold.GOLD_TABLES:
        expected_df = table.build(*(inputs[entity] for entity in table.inputs))
        actual_df = lake.gold.read(table.name).drop("gold_loaded_at")
        assert actual_df.dtypes == expected_df.dtypes
        assert values(actual_df.orderBy(*table.key)) == values(
            expected_df.orderBy(*table.key)
        )


def test_empty_snapshots_produce_empty_tables_and_views(spark, lake):
    files_df = create_input_df(
        spark,
        "bronze_files",
        *(build_landed_file_row(e.raw_table, FIRST) for e in ENTITIES),
    )
    report_df = refresh.full_refresh(LandedFiles(files_df), lake, RunContext.start())
    assert values(report_df, "row_count") == [0] * 10


def test_missing_input_fails_job_before_any_write(spark, lake, tmp_path):
    files_df = create_input_df(
        spark, "bronze_files", build_landed_file_row("products_raw", FIRST)
    )
    with pytest.raises(FileNotFoundError, match="shipments_raw, inventory_raw"):
        refresh.full_refresh(LandedFiles(files_df), lake, RunContext.start())
    with pytest.raises(FileNotFoundError, match="_silver"):
        gold.refresh_gold(lake.silver, lake.gold, RunContext.start())
    with pytest.raises(FileNotFoundError, match="products_silver"):
        publish.publish_tables(lake.silver, lake.gold, lake.catalog)
    assert not list(tmp_path.iterdir())


def test_failed_refresh_resumes_without_rewriting_completed_tables(lake, raw):
    run = RunContext.start(FIRST)
    failing_df = raw[INVENTORY].withColumn(
        "brand", F.raise_error("power cut").cast("string")
    )
    with pytest.raises(Exception, match="power cut"):
        refresh.build_versions({**raw, INVENTORY: failing_df}, lake, run)
    assert not lake.silver.run_ids("inventory_silver")
    assert not lake.gold.run_ids("supplier_performance")
    completed_files = set(Path(lake.silver.path("shipments_silver", FIRST)).iterdir())

    resume_report = values(
        refresh.resume_refresh(raw, lake, run), "action", "row_count"
    )
    assert resume_report == [
        ("kept", 1),
        ("kept", 2),
        *(("built", row_count) for row_count in (2, 1, 2, 1, 1)),
    ]
    assert (
        set(Path(lake.silver.path("shipments_silver", FIRST)).iterdir())
        == completed_files
    )
    assert values(refresh.resume_refresh(raw, lake, run), "action") == ["kept"] * 7


def test_views_reflect_new_load_but_scorecard_is_stale_until_rebuilt(spark, lake, raw):
    def get_units_by_model():
        return dict(
            values(
                models.compute_model_metrics(lake.catalog), "model_name", "total_units"
            )
        )

    refresh.build_versions(raw, lake, RunContext.start(FIRST))
    publish.publish_tables(lake.silver, lake.gold, lake.catalog)
    models.materialize_models(lake.catalog, RunContext.start())
    assert get_units_by_model() == {
        "stg_shipments": 10,
        "stg_inventory": 100,
        "supplier_scorecard": 20,
    }
    new_shipments_df = create_raw_shipments_df(spark, {"quantity_units": "7"})
    silver.write_silver(
        new_shipments_df, SHIPMENTS, lake.silver, RunContext.start(SECOND)
    )
    for as_text in (False, True):
        publish.publish_tables(lake.silver, lake.gold, lake.catalog, as_text=as_text)
        assert get_units_by_model() == {
            "stg_shipments": 7,
            "stg_inventory": 100,
            "supplier_scorecard": 20,
        }
    models.materialize_models(lake.catalog, RunContext.start())
    assert get_units_by_model()["supplier_scorecard"] == 7


def test_table_published_as_text_round_trips(spark, lake):
    timestamps = ["2026-03-08T02:30:00.250", "2026-03-01", None]
    inventory_df = clean_inventory(
        create_raw_inventory_df(spark, *({"snapshot_date": ts} for ts in timestamps))
    )
    published_df = publish.publish_table(
        inventory_df, lake.catalog, "SILVER", "inventory", as_text=True
    )
    assert values(
        published_df.orderBy("RECORD_NO"), "SNAPSHOT_DATE", "NEEDS_REORDER"
    ) == [
        ("2026-03-08 02:30:00.25", "False"),
        ("2026-03-01 00:00:00", "False"),
        (None, "False"),
    ]
    assert set(values(STG_INVENTORY.over(published_df))) == set(
        values(STG_INVENTORY.over(inventory_df))
    )


def test_failed_publish_reports_table_name_and_preserves_existing_data(spark, lake):
    publish.publish_table(spark.range(2), lake.catalog, "GOLD", "numbers")
    with pytest.raises(publish.PublishError, match="GOLD.NUMBERS"):
        publish.publish_table(
            spark.range(3).where("1 / id > 0"), lake.catalog, "GOLD", "numbers"
        )
    assert lake.catalog.read("GOLD", "NUMBERS").count() == 2


def test_unreachable_jdbc_target_raises_error_with_table_name(spark, lake, raw):
    refresh.build_versions(raw, lake, RunContext.start())
    with pytest.raises(publish.PublishError, match="SILVER.PRODUCTS"):
        publish.publish_tables(
            lake.silver, lake.gold, JdbcTarget(spark, "jdbc:made-up")
        )


def test_jdbc_load_overwrites_table_and_validates_row_count():
    mock_session, mock_df = mock.Mock(), mock.Mock()
    target = JdbcTarget(mock_session, "jdbc:made-up")
    mock_df.count.return_value = 5
    mock_session.read.jdbc().selectExpr().first.return_value = (5,)
    target.replace("GOLD", "NUMBERS", mock_df)
    mock_jdbc_write = mock_df.write.option().jdbc
    mock_jdbc_write.assert_called_once_with(
        "jdbc:made-up", "GOLD.NUMBERS", "overwrite", {}
    )
    mock_session.read.jdbc().selectExpr().first.return_value = (6,)
    with pytest.raises(RuntimeError, match="6 rows instead of 5"):
        target.replace("GOLD", "NUMBERS", mock_df)
    with pytest.raises(ValueError, match="identifier"):
        target.create_schema("GOLD; --")


def test_backfill_overwrites_only_input_snapshots(spark, lake):
    file_rows = [
        build_landed_file_row("shipments_raw", run_id, {}) for run_id in (FIRST, SECOND)
    ]
    gold.backfill_supplier_performance(
        create_input_df(spark, "bronze_files", *file_rows), lake.gold
    )
    corrected_df = create_input_df(
        spark,
        "bronze_files",
        build_landed_file_row("shipments_raw", SECOND, {}, {}, {}),
    )
    history_df = gold.backfill_supplier_performance(corrected_df, lake.gold)
    assert values(history_df.orderBy("snapshot_name"), "total_shipments") == [1, 3]


def test_route_analysis_and_supplier_scorecard_are_sorted(spark, awkward_dir):
    routes = values(queries.route_analysis(spark, awkward_dir), *ROUTE_KEY)
    rates = values(queries.supplier_scorecard(spark, awkward_dir), "delivery_rate_pct")
    assert routes == sorted(routes)
    assert rates == sorted(rates, reverse=True)
