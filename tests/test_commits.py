"""Tests for atomic commits and isolation between lakes."""

import gzip
import json
from unittest import mock

import pytest

from quayside.ingest import landing
from quayside.lake import Lake
from quayside.layers.silver import clean_shipments
from quayside.plans import bronze, gold, publish, refresh, silver
from quayside.plans.compaction import ShipmentHistory
from quayside.plans.star import StarSchema
from quayside.run import RunContext
from quayside.schemas import ENTITIES, INVENTORY, PRODUCTS, SHIPMENTS
from quayside.sources.manifests import ManifestLog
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


def build_api_response(run_id, *codes):
    products = [{"code": code, "product_name": "Tea"} for code in codes]
    return {"run_id": run_id, "body": json.dumps({"products": products})}


def patch_commit_failure():
    return mock.patch.object(ManifestLog, "append", side_effect=OSError("power cut"))


def test_empty_latest_run_writes_empty_typed_silver_tables(spark, lake):
    responses_df = create_input_df(
        spark,
        "search_responses",
        build_api_response(FIRST, "1"),
        build_api_response(SECOND),
    )
    raw_dfs = {
        SHIPMENTS: create_raw_shipments_df(spark, {"run_id": FIRST}),
        INVENTORY: create_raw_inventory_df(spark, {"run_id": SECOND}),
    }
    report_df = bronze.commit_runs(responses_df, raw_dfs, lake, RunContext.start())
    assert sorted(
        values(report_df, "entity", "run_id", "records", "is_latest", "silver_rows")
    ) == [
        ("inventory", FIRST, 0, False, None),
        ("inventory", SECOND, 1, True, 1),
        ("products", FIRST, 1, False, None),
        ("products", SECOND, 0, True, 0),
        ("shipments", FIRST, 1, False, None),
        ("shipments", SECOND, 0, True, 0),
    ]
    assert (
        dict(lake.silver.read("shipments_silver").dtypes)["ship_date"]
        == "timestamp_ntz"
    )
    row_counts_df = silver.refresh_silver(
        lake.bronze, lake.silver, RunContext.start(FIRST)
    )
    assert sorted(values(row_counts_df, "entity", "files", "rows_in", "rows_out")) == [
        ("inventory", 1, 1, 1),
        ("products", 0, 0, 0),
        ("shipments", 0, 0, 0),
    ]


def test_commit_runs_reads_each_raw_record_once(spark, lake):
    shipments_df, shipment_reads = with_read_counter(
        create_raw_shipments_df(spark, {"run_id": FIRST}, {"run_id": FIRST})
    )
    inventory_df, inventory_reads = with_read_counter(
        create_raw_inventory_df(spark, {"run_id": SECOND})
    )
    raw_dfs = {SHIPMENTS: shipments_df, INVENTORY: inventory_df}
    report_df = bronze.commit_runs(
        create_input_df(spark, "search_responses"), raw_dfs, lake, RunContext.start()
    )
    assert sorted(values(report_df, "records")) == [0, 0, 0, 0, 1, 2]
    assert (shipment_reads.value, inventory_reads.value) == (2, 1)


def test_commit_runs_handles_unusual_run_ids_duplicates_and_reruns(spark, lake):
    def commit_and_get_counts(response_rows, shipment_rows, inventory_rows):
        raw_dfs = {
            SHIPMENTS: create_raw_shipments_df(spark, *shipment_rows),
            INVENTORY: create_raw_inventory_df(spark, *inventory_rows),
        }
        responses_df = create_input_df(spark, "search_responses", *response_rows)
        report_df = bronze.commit_runs(responses_df, raw_dfs, lake, RunContext.start())
        rows = values(report_df, "entity", "run_id", "records", "silver_rows")
        return {row[:2]: row[2:] for row in rows}

    run_ids = ["", " ", "007", "50%25", "a/b=c", "shipments_raw_1", "z"]
    shipment_rows = [
        {"run_id": run_id, "record_no": 1, "shipment_id": None} for run_id in run_ids
    ] * 2
    expected = {
        (entity.name, run_id): (0, None) for entity in ENTITIES for run_id in run_ids
    }
    expected |= {("shipments", run_id): (2, None) for run_id in run_ids}
    expected |= {
        ("products", "z"): (0, 0),
        ("shipments", "z"): (2, 2),
        ("inventory", "z"): (2, 1),
    }
    assert (
        commit_and_get_counts(
            [], shipment_rows, [{"run_id": "z", "product_code": None}] * 2
        )
        == expected
    )
    expected |= {
        ("products", "z"): (1, 1),
        ("shipments", "z"): (0, 0),
        ("inventory", "z"): (0, 0),
    }
    assert commit_and_get_counts([build_api_response("z", "1")], [], []) == expected


def test_null_run_id_fails_before_any_commit(spark, lake):
    raw_dfs = {
        SHIPMENTS: create_raw_shipments_df(spark, {}),
        INVENTORY: create_raw_inventory_df(spark, {}, {"run_id": None}),
    }
    with pytest.raises(TypeError):
        bronze.commit_runs(
            create_input_df(spark, "search_responses"),
            raw_dfs,
            lake,
            RunContext.start(),
        )
    assert lake.bronze.latest() == {}


def test_committed_snapshots_are_gzip_compressed(spark, lake, tmp_path):
    responses_df = create_input_df(
        spark, "search_responses", build_api_response(FIRST, *map(str, range(200)))
    )
    rows = [{"run_id": FIRST}] * 200
    raw_dfs = {
        SHIPMENTS: create_raw_shipments_df(spark, *rows),
        INVENTORY: create_raw_inventory_df(spark, *rows),
    }
    assert (
        values(
            bronze.commit_runs(responses_df, raw_dfs, lake, RunContext.start()),
            "records",
        )
        == [200] * 3
    )
    for entity in ENTITIES:
        (part_file,) = (tmp_path / "bronze" / entity.raw_table).rglob("part-*")
        decompressed = gzip.decompress(part_file.read_bytes())
        assert [json.loads(line)["run_id"] for line in decompressed.splitlines()] == [
            FIRST
        ] * 200
        assert part_file.stat().st_size < len(decompressed) / 5


def test_extraction_returns_only_current_run_and_empty_rerun_overwrites_it(spark, lake):
    def extract_codes(*response_rows):
        extraction = bronze.extract_products(
            create_input_df(spark, "search_responses", *response_rows), lake.bronze
        )
        return values(extraction.products, "code")

    lake.bronze.land(PRODUCTS, create_raw_products_df(spark, {"run_id": FIRST}))
    assert (
        extract_codes(build_api_response(SECOND, "1")),
        extract_codes(build_api_response(SECOND)),
    ) == (["1"], [])
    record_counts = [
        lake.bronze.records(PRODUCTS, name).count()
        for name in lake.bronze.names(PRODUCTS)
    ]
    assert record_counts == [1, 0]


def test_failed_commit_leaves_latest_snapshot_unchanged(spark, lake):
    (snapshot_name,) = lake.bronze.land(
        PRODUCTS, create_raw_products_df(spark, {"run_id": FIRST, "code": "old"})
    )
    with patch_commit_failure(), pytest.raises(OSError):
        lake.bronze.land(
            PRODUCTS,
            create_raw_products_df(spark, {"run_id": FIRST}, {"run_id": SECOND}),
        )
    assert lake.bronze.latest() == {PRODUCTS: snapshot_name}
    assert values(lake.bronze.records(PRODUCTS, snapshot_name), "code") == ["old"]


def test_backfill_removes_rows_when_snapshot_becomes_empty(spark, lake):
    for records in ([{}], []):
        files_df = create_input_df(
            spark,
            "bronze_files",
            build_landed_file_row("shipments_raw", FIRST, *records),
        )
        assert gold.backfill_supplier_performance(files_df, lake.gold).count() == len(
            records
        )


def test_trailing_text_after_json_array_marks_file_as_bad(spark):
    # Synthetic injection suffixes that try to close and reopen any wrapper the parser adds.
    suffixes = [
        ',null],"x":[1',
        ',null],"x":[[]',
        ',null],"_closed":true} junk',
        ",null]}} junk",
        '],"values":[[{"code":"2"}]',
        ',null],"x":null},"y":{"values":[[]',
    ]
    files_df = create_input_df(
        spark,
        "bronze_files",
        *({"file_text": f'[{{"code":"1"}}]{suffix}'} for suffix in suffixes),
    )
    assert set(values(landing.classify_files(files_df), "file_state")) == {"bad"}
    assert landing.read_records(files_df, PRODUCTS).isEmpty()


def test_lakes_in_same_session_publish_in_isolation(spark, tmp_path):
    run = RunContext.start()
    for database, units in (("NORTH", "3"), (None, "5")):
        target_lake = Lake(spark, tmp_path / units, database)
        shipments_df = create_raw_shipments_df(spark, {"quantity_units": units})
        raw_dfs = {
            PRODUCTS: create_raw_products_df(spark),
            SHIPMENTS: shipments_df,
            INVENTORY: create_raw_inventory_df(spark),
        }
        refresh.build_versions(raw_dfs, target_lake, run)
        refresh.publish_lake(target_lake, run)
    assert values(spark.table("NORTH_SILVER.STG_SHIPMENTS"), "quantity_units") == [3]
    assert values(
        spark.table("NORTH_GOLD.SUPPLIER_SCORECARD"), "total_units_shipped"
    ) == [3]
    assert values(spark.table("GOLD.SUPPLIER_SCORECARD"), "total_units_shipped") == [5]
    north_catalog = Lake(spark, tmp_path / "3", "NORTH").catalog
    with pytest.raises(publish.PublishError, match="NORTH_GOLD.NUMBERS"):
        publish.publish_table(
            spark.range(3).where("1 / id > 0"), north_catalog, "GOLD", "numbers"
        )


def test_compaction_preserves_rows_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    rows = [{"run_id": str(i % 5)} for i in range(95)] + [{"ship_date": None}]
    shipments_df = clean_shipments(create_raw_shipments_df(spark, *rows))
    history = ShipmentHistory(spark, tmp_path)
    history.add_new_runs(shipments_df)
    with patch_commit_failure(), pytest.raises(OSError):
        history.compact(target_rows=10)
    assert history.read().count() == 96
    assert history.compact(target_rows=10) == ["2026-03", "undated"]
    assert values(history.read().orderBy("record_no")) == values(shipments_df)
    assert len(history.read("undated").inputFiles()) == 1
    march_stats = history.layout().where("ship_month IS NOT NULL").first()
    assert (march_stats.row_count, march_stats.runs) == (95, 5)
    assert march_stats.files <= 20 and march_stats.largest_file_rows <= 10

    history.add_new_runs(shipments_df)
    assert history.compact(target_rows=10) == []
    history.add_new_runs(
        clean_shipments(
            create_raw_shipments_df(spark, {"run_id": "new", "ship_date": None})
        )
    )
    assert history.compact(target_rows=10) == ["undated"]


@pytest.mark.parametrize("supplier_keys", [[2], [1, 1]])
def test_star_schema_check_fails_on_missing_or_duplicate_dimension_key(
    spark, supplier_keys
):
    def create_dimension_df(key_column, key_values=(1,)):
        return spark.createDataFrame([(key,) for key in key_values], [key_column])

    fact_df = spark.createDataFrame(
        [(1,) * 4], ["product_key", "supplier_key", "origin_key", "dest_key"]
    )
    star_schema = StarSchema(
        fact_df,
        create_dimension_df("product_key"),
        create_dimension_df("supplier_key", supplier_keys),
        create_dimension_df("warehouse_key"),
    )
    with pytest.raises(ValueError, match="supplier_key 1 finds"):
        star_schema.check()
