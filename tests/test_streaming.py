"""Test streaming jobs with interruptions, restarts and out-of-sync input streams."""

from pathlib import Path

import pytest

from quayside.dataset import Dataset
from quayside.operators.batching import ascending_batches
from quayside.streaming.dispatches import DispatchStockAlerts
from quayside.streaming.inventory import InventoryDedup, ReorderEvents
from quayside.streaming.job import with_shuffle_partitions
from quayside.streaming.replay import replay
from quayside.streaming.shipments import (
    BronzeToSilver,
    RouteDailyTotals,
    SupplierScorecard,
)
from tests.records import (
    RUN_ID,
    create_input_df,
    build_landed_file_row,
    create_raw_inventory_df,
    create_raw_shipments_df,
)
from tests.support import assert_matches_sql, fetch_sql_rows, values

JOBS = {
    "stream_bronze_to_silver": (BronzeToSilver, ["bronze_files"]),
    "stream_inventory_dedup": (InventoryDedup, ["inventory_raw"]),
    "stream_route_daily_totals": (RouteDailyTotals, ["shipments_raw"]),
    "stream_supplier_scorecard": (SupplierScorecard, ["shipments_raw"]),
    "stream_reorder_events": (ReorderEvents, ["inventory_raw"]),
    "stream_dispatch_stock_alerts": (
        DispatchStockAlerts,
        ["shipments_raw", "inventory_raw"],
    ),
}


def run_micro_batches(job, *batch_dfs):
    streams = []
    for index, batch_df in enumerate(batch_dfs):
        input_dir = f"{job.folder}/in-{index}"
        batch_df.write.mode("append").parquet(input_dir)
        streams.append(job.spark.readStream.schema(batch_df.schema).parquet(input_dir))
    job.catch_up(*streams)
    return streams


@pytest.mark.parametrize("name", JOBS)
def test_uncommitted_batch_is_applied_exactly_once_after_restart(
    spark, awkward_dir, tmp_path, name
):
    job_cls, table_names = JOBS[name]
    input_dfs = map(Dataset(spark, awkward_dir).table, table_names)
    first_batches, second_batches = zip(
        *(ascending_batches(df, df.columns[0], 2) for df in input_dfs)
    )
    streams = run_micro_batches(job_cls(spark, tmp_path), *first_batches)
    commit_files = list(Path(tmp_path).glob("progress/*/commits/*0*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    restarted_job = job_cls(spark, tmp_path)
    restarted_job.catch_up(*streams)
    run_micro_batches(restarted_job, *second_batches)
    columns = fetch_sql_rows(name, awkward_dir)[0]
    assert_matches_sql(restarted_job.result().select(*columns), name, awkward_dir)


@pytest.mark.parametrize("counts_first", [True, False])
def test_stream_join_matches_regardless_of_arrival_order(spark, tmp_path, counts_first):
    ship_dates = ["2026-02-28T23:59", "2026-03-01", "2026-03-07T23:59", "2026-03-08"]
    shipments_df = create_raw_shipments_df(
        spark, *({"ship_date": ship_date} for ship_date in ship_dates)
    )
    inventory_df = create_raw_inventory_df(
        spark, {"stock_units": "1"}, {"stock_units": "2"}
    )
    micro_batches = [
        (shipments_df, inventory_df.limit(0)),
        (shipments_df.limit(0), inventory_df),
    ]
    job = DispatchStockAlerts(spark, tmp_path)
    for batch_dfs in reversed(micro_batches) if counts_first else micro_batches:
        run_micro_batches(job, *batch_dfs)
    assert sorted(values(job.result(), "shipment_record_no", "count_record_no")) == [
        (2, 1),
        (3, 1),
    ]


def test_each_shipment_and_inventory_batch_is_read_once(spark, tmp_path):
    job = DispatchStockAlerts(spark, tmp_path)
    input_dirs = [f"{tmp_path}/in-{n}" for n in (0, 1)]
    for code in ("1", "2"):
        rows = [{"product_code": code, "stock_units": "1"}] * 3
        streams = []
        for batch_df, input_dir in zip(
            (
                create_raw_shipments_df(spark, *rows),
                create_raw_inventory_df(spark, *rows),
            ),
            input_dirs,
        ):
            batch_df.write.mode("append").parquet(input_dir)
            streams.append(spark.readStream.schema(batch_df.schema).parquet(input_dir))
        (query,) = job.start(*streams, availableNow=True)
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == 6
    assert job.result().count() == 6
    assert (
        "product_name" not in spark.read.parquet(f"{tmp_path}/counts/batch-1").columns
    )


def test_stream_join_emits_each_match_once_with_edge_cases_and_duplicates(
    spark, tmp_path
):
    missing_code_rows = [{"product_code": None}, {"product_code": ""}]
    invalid_warehouse_rows = [
        {"origin_warehouse": None, "warehouse": None},
        {"dest_warehouse": "A"},
    ]
    invalid_date_rows = [
        {"ship_date": ts, "snapshot_date": ts} for ts in (None, "never")
    ]
    first_rows = [
        {},
        *missing_code_rows,
        *invalid_warehouse_rows,
        *invalid_date_rows,
        {"product_code": "full", "stock_units": "99"},
    ]
    second_rows = [
        {},
        {"snapshot_date": "2026-02-23"},
        {"product_code": "full"},
        *invalid_date_rows,
    ]
    streaming_job, batch_job = (
        DispatchStockAlerts(spark, tmp_path / name) for name in "ab"
    )
    for batch_id, (start, records) in enumerate(
        [(1, first_rows), (9, []), (11, second_rows)]
    ):
        rows = [
            {"record_no": n, "stock_units": "1", **row}
            for n, row in enumerate(records, start)
        ]
        batch_dfs = create_raw_shipments_df(spark, *rows), create_raw_inventory_df(
            spark, *rows
        )
        run_micro_batches(streaming_job, *batch_dfs)
        batch_job.apply(*batch_dfs, batch_id)
    expected = [(1, 1), (1, 12), (3, 3), (11, 1), (11, 12), (12, 1), (12, 12)]
    for job in (streaming_job, batch_job):
        assert (
            sorted(values(job.result(), "shipment_record_no", "count_record_no"))
            == expected
        )


def test_scorecard_sets_state_partitions_without_changing_session_config(
    spark, tmp_path
):
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    run_micro_batches(
        SupplierScorecard(spark, tmp_path, state_partitions=2),
        create_raw_shipments_df(spark, {}),
    )
    assert len(list(tmp_path.glob("progress/scorecard/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions


def test_stream_gets_isolated_session_despite_non_modifiable_configs(spark):
    # A builder that reuses a running session also copies application-level configs into it.
    reused_session = spark.newSession()
    reused_session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "1g"
    )
    reused_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    stream_conf = with_shuffle_partitions(
        reused_session.readStream.format("rate").load(), 3
    ).sparkSession.conf
    assert stream_conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert stream_conf.get("spark.sql.shuffle.partitions") == "3"


def test_small_inventory_batch_writes_only_affected_keys(spark, tmp_path):
    job = ReorderEvents(spark, tmp_path)
    job.apply(
        create_raw_inventory_df(
            spark, *({"product_code": str(code)} for code in range(50))
        ),
        0,
    )
    low_stock_row = {
        "record_no": 51,
        "product_code": "7",
        "snapshot_date": "2026-03-02",
        "stock_units": "1",
    }
    job.apply(create_raw_inventory_df(spark, low_stock_row), 1)
    assert values(job.result(), "product_code", "event_type") == [("7", "raised")]
    assert spark.read.parquet(str(tmp_path / "stock" / "batch-1")).count() == 1


def test_late_and_undated_records_are_quarantined(spark, tmp_path):
    extraction_times = ["2026-03-31T08:00:00", "2026-03-31T08:00:00.000001", "never"]
    raw_df = create_raw_shipments_df(
        spark, *({"extracted_at": ts} for ts in extraction_times), {"ship_date": ""}
    )
    job = RouteDailyTotals(spark, tmp_path)
    run_micro_batches(job, raw_df)
    assert values(job.result(), "shipment_count") == [2]
    assert dict(values(job.set_aside.read(), "record_no", "reason")) == {
        2: "late",
        4: "undated",
    }


def test_malformed_files_are_reported_and_replay_cannot_run_twice(spark, tmp_path):
    valid_file = build_landed_file_row("shipments_raw", RUN_ID, {})
    # Simulate a truncated upload.
    truncated_file = {**valid_file, "file_text": valid_file["file_text"][:-1]}
    files_df = create_input_df(spark, "bronze_files", valid_file, truncated_file)
    job = BronzeToSilver(spark, tmp_path)
    assert values(replay(job, [files_df], "file_id", batches=1), "file_id") == [1]
    assert values(job.bad_files(), "file_id", "file_text") == [
        (2, truncated_file["file_text"])
    ]
    with pytest.raises(FileExistsError):
        replay(job, [files_df], "file_id", batches=1)
