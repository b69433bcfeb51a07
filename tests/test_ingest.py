"""Tests for parsing API responses and files and landing snapshots. Malformed inputs are synthetic."""

import json
import os
from datetime import datetime
from unittest import mock

from pyspark.sql import functions as F

from quayside.ingest import landing, responses
from quayside.lake import Lake
from quayside.plans.bronze import extract_products, land_snapshots
from quayside.quality.files import schema_drift
from quayside.schemas import PRODUCTS
from quayside.sources.snapshots import SNAPSHOT, SnapshotFolder
from tests.records import RUN_ID, create_input_df, create_raw_products_df
from tests.support import collect_single_row, values


def test_extraction_reports_rejected_counts_and_preserves_input_order(spark, tmp_path):
    items = [{"code": "1", "product_name": ""}, 5, {"code": 2, "product_name": " "}]
    body = json.dumps({"products": items})
    responses_df = create_input_df(
        spark,
        "search_responses",
        *[{"response_id": 2**62, "body": body}] * 2,
        {
            "response_id": -1,
            "body": '{"products": [{"code": 1.50, "product_name": "a"}]}',
        },
        {"http_status": 503, "body": body},
        {"body": "<html>"},
        {"body": "{}"},
    )
    bronze = Lake(spark, tmp_path).bronze
    extraction = extract_products(responses_df, bronze)
    assert (extraction.rejected_responses, extraction.rejected_products) == (3, 2)
    assert sorted(values(extraction.products, "item_no", "code")) == [
        (1, "1.50"),
        (3, "2"),
    ]
    stored_df = bronze.records(PRODUCTS, f"products_raw_{RUN_ID}")
    assert values(stored_df.orderBy("record_no"), "code") == ["1.50", "2"]


def test_shipment_ids_are_zero_padded_without_truncation(spark):
    numbers_df = spark.createDataFrame([(1,), (123456,)], "n bigint")
    ids_df = numbers_df.select(responses.shipment_id(F.col("n")).alias("id"))
    assert values(ids_df) == ["SHP-00001", "SHP-123456"]


def test_string_tag_is_wrapped_in_array_even_if_it_looks_like_json(spark):
    tags = ["en:a", '["x", "y"]', "[]", ["b", None, 1], [], None]
    file_text = json.dumps(
        [{"labels_tags": value, "Code": "other case"} for value in tags]
    )
    records_df = landing.read_records(
        create_input_df(spark, "bronze_files", {"file_text": file_text}), PRODUCTS
    )
    expected = [["en:a"], ['["x", "y"]'], ["[]"], ["b", None, "1"], [], None]
    assert values(records_df, "labels_tags") == expected
    assert set(values(records_df, "code")) == {None}


def test_schema_drift_counts_duplicate_key_once_using_last_value(spark):
    file_text = '[{"a": 1, "a": "1", "": [], "A": {"x": 1, "x": 2}}, {}]'
    drift_df = schema_drift(
        create_input_df(spark, "bronze_files", {"file_text": file_text})
    ).orderBy("field")
    assert values(drift_df.drop("snapshot_name", "entity")) == [
        ("", 2, 1, 0, 0, 0, 1, 0),
        ("A", 2, 1, 0, 0, 0, 0, 1),
        ("a", 2, 1, 0, 1, 0, 0, 0),
    ]


def test_landed_records_round_trip_unchanged(spark, tmp_path):
    raw_df = create_raw_products_df(
        spark,
        {
            "product_name": '\t"é" \\\n😀',
            "brands": "",
            "labels_tags": [],
            "countries_tags": [None],
        },
        {"code": None, "product_name": None},
    )
    bronze = Lake(spark, tmp_path).bronze
    bronze.land(PRODUCTS, raw_df)
    (snapshot_name,) = bronze.latest_names(PRODUCTS)
    assert values(
        bronze.records(PRODUCTS, snapshot_name).orderBy("record_no")
    ) == values(raw_df)


def test_rerun_overwrites_only_its_own_snapshot(spark, tmp_path):
    bronze = Lake(spark, tmp_path).bronze
    land_snapshots(
        {
            PRODUCTS: create_raw_products_df(
                spark, *[{"run_id": "1"}, {"run_id": "2"}] * 2
            )
        },
        bronze,
    )
    report_df = land_snapshots(
        {PRODUCTS: create_raw_products_df(spark, {"run_id": "2"})}, bronze
    )
    record_counts = dict(values(report_df, "snapshot_name", "records"))
    assert record_counts == {"products_raw_1": 2, "products_raw_2": 1}


def test_large_snapshot_is_split_into_gzip_files_without_data_loss(spark, tmp_path):
    raw_dfs = {PRODUCTS: create_raw_products_df(spark, *[{}] * 25)}
    with mock.patch.dict(
        "quayside.ingest.bronze._FILE_OPTIONS", maxRecordsPerFile="10"
    ):
        report_df = land_snapshots(raw_dfs, Lake(spark, tmp_path).bronze)
    assert values(report_df, "records", "first_record_no", "last_record_no") == [
        (25, 1, 25)
    ]
    assert [file.suffix for file in tmp_path.rglob("part-*")] == [".gz"] * 3


def test_uncompressed_and_gzip_snapshots_are_read_together(spark, tmp_path):
    bronze = Lake(spark, tmp_path).bronze
    older_df = create_raw_products_df(spark, {"run_id": "1"}).withColumn(
        SNAPSHOT, F.lit("products_raw_1")
    )
    SnapshotFolder(spark, f"{bronze.folder}/products_raw", "json").write(older_df)
    report_df = land_snapshots(
        {PRODUCTS: create_raw_products_df(spark, *[{"run_id": "2"}] * 2)}, bronze
    )
    assert dict(values(report_df, "run_id", "records")) == {"1": 1, "2": 2}
    assert sorted(file.suffix for file in tmp_path.rglob("part-*")) == [".gz", ".json"]


def test_unusual_run_ids_create_distinct_snapshots(spark, tmp_path):
    run_ids = ["", " 1", "../1", "01", "1", "a%20=*", "é"]
    bronze = Lake(spark, tmp_path).bronze
    bronze.land(
        PRODUCTS,
        create_raw_products_df(spark, *({"run_id": run_id} for run_id in run_ids)),
    )
    snapshot_names = reversed(bronze.latest_names(PRODUCTS, 10))
    assert [
        collect_single_row(bronze.records(PRODUCTS, name))["run_id"]
        for name in snapshot_names
    ] == run_ids


def test_landing_folder_selects_latest_snapshot_by_name_and_keeps_file_order(
    spark, tmp_path
):
    newer_dir = tmp_path / "products_raw_20260102_000000"
    newer_dir.mkdir()
    (newer_dir / "b.json").write_text('[{"code": "3"}]')
    (newer_dir / "a.json").write_text('[\n {"code": "1"},\n {"code": "2"}\n]')
    (tmp_path / "products_raw_20260101_000000.json").write_text(
        '[{"code": "written last"}]'
    )
    source = landing.LandedFiles(landing.read_landing_folder(spark, str(tmp_path)))
    assert source.latest_names(PRODUCTS, 5) == [
        newer_dir.name,
        "products_raw_20260101_000000",
    ]
    records_df = source.records(PRODUCTS, newer_dir.name).orderBy("record_no")
    assert values(records_df, "run_id", "code") == [
        ("20260102_000000", code) for code in "123"
    ]


def test_landing_folder_reads_only_filtered_snapshot_and_reports_utc_mtime(
    spark, tmp_path
):
    older_file, newer_file = (
        tmp_path / f"products_raw_2026010{day}_000000.json" for day in (1, 2)
    )
    for file in (older_file, newer_file):
        file.write_text("[{}]")
        os.utime(file, (3600, 3600))
    files_df = landing.read_landing_folder(spark, str(tmp_path))
    older_file.unlink()
    filtered_df = files_df.where(F.col("snapshot_name") == newer_file.stem)
    assert values(filtered_df, "file_text", "modified_at") == [
        ("[{}]", datetime(1970, 1, 1, 1))
    ]
