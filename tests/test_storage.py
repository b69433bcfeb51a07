"""Test versioned tables, batch tables and the shared working directory."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside.layers.totals import add_up
from quayside.run import RunContext
from quayside.sources import batches, workspace
from quayside.sources.batches import AppendOnlyTable, MergeOnReadTable, CopyOnWriteTable
from quayside.sources.filesystem import Folder
from quayside.sources.manifests import ManifestLog
from quayside.sources.versions import VersionStore
from tests.support import values

JANUARY = date(2026, 1, 5)
MARCH = date(2026, 3, 2)


def create_daily_units_df(spark, *rows):
    return spark.createDataFrame(list(rows), "day date, units bigint")


def by_day(rows):
    return add_up(rows, ["day"])


def test_latest_version_is_highest_completed_run_id(spark, tmp_path):
    store = VersionStore(spark, tmp_path)
    for row_count, run_id in enumerate(
        ["20260103_000000", "20260102_000000", "20260101_000000"]
    ):
        store.write(spark.range(row_count), "sales", run_id)
    store.write(spark.range(9), "sales_extra", "20260109_000000")
    (tmp_path / "sales_20260103_000000" / "_SUCCESS").unlink()
    assert store.run_ids("sales") == ["20260101_000000", "20260102_000000"]
    assert store.read("sales").count() == 1
    with pytest.raises(FileNotFoundError, match="sales_20260103_000000"):
        store.read("sales", "20260103_000000")
    with pytest.raises(FileNotFoundError, match="returns"):
        store.read("returns")


def test_run_id_rejects_path_traversal():
    with pytest.raises(ValueError, match="YYYYMMDD_HHMMSS"):
        RunContext.start("../20260101_000000")


def test_merge_rewrites_only_affected_week_partitions(spark, tmp_path):
    table = CopyOnWriteTable(spark, tmp_path, time_column="day")
    table.merge(
        0, create_daily_units_df(spark, (JANUARY, 1), (MARCH, 1), (None, 1)), by_day
    )
    table.merge(1, create_daily_units_df(spark, (MARCH, 2), (None, 4)), by_day)
    table.merge(2, create_daily_units_df(spark), by_day)
    assert dict(values(table.read_batch(1))) == {MARCH: 3, None: 5}
    assert dict(values(table.read())) == {JANUARY: 1, MARCH: 3, None: 5}
    assert dict(values(table.read(before=1))) == {JANUARY: 1, MARCH: 1, None: 1}


def test_batch_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = CopyOnWriteTable(spark, tmp_path, time_column="day")
    batch_df = create_daily_units_df(spark, (MARCH, 1))
    table.merge(0, batch_df, by_day)
    with pytest.raises(PySparkException, match="power cut"):
        table.merge(
            1,
            batch_df.withColumn("units", F.raise_error("power cut").cast("bigint")),
            by_day,
        )
    batch_df.write.parquet(str(tmp_path / "batch-1" / "week=0"))
    assert (values(table.read()), table.next_batch_id()) == ([(MARCH, 1)], 1)
    for _ in range(2):
        table.merge(1, batch_df, by_day)
    assert values(table.read()) == [(MARCH, 2)]


def test_batch_ids_sort_numerically_and_cannot_decrease(spark, tmp_path):
    table = CopyOnWriteTable(spark, tmp_path, time_column="day")
    for batch_id in (9, 10):
        table.replace(batch_id, create_daily_units_df(spark, (MARCH, batch_id)))
    assert values(table.read(), "units") == [10]
    with pytest.raises(ValueError, match="out of order"):
        table.replace(3, create_daily_units_df(spark))


def test_insert_unseen_skips_existing_keys_with_null_safe_equality(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path, time_column="day")
    table.insert_unseen(
        0, create_daily_units_df(spark, (JANUARY, 1), (None, 1)), ["day"]
    )
    table.insert_unseen(
        1, create_daily_units_df(spark, (JANUARY, 2), (None, 2), (MARCH, 2)), ["day"]
    )
    assert sorted(values(table.read()), key=repr) == [
        (None, 1),
        (JANUARY, 1),
        (MARCH, 2),
    ]


def test_append_compacts_files_and_avoids_listing_earlier_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "PARTS_PER_GENERATION", 2)
    table = AppendOnlyTable(spark, tmp_path, time_column="day")
    for batch_id in range(4):
        table.append(
            batch_id,
            create_daily_units_df(
                spark, (MARCH, batch_id), (None if batch_id else JANUARY, 9)
            ),
        )
    with mock.patch.object(
        Folder, "glob", autospec=True, side_effect=Folder.glob
    ) as mock_glob:
        table.insert_unseen(
            4, create_daily_units_df(spark, (MARCH, 3), (MARCH, 4)), ["day", "units"]
        )
    assert [call.args[1] for call in mock_glob.call_args_list] == ["batch-4/week=*"]
    assert len(table.read(weeks=table.weeks_of_batch(4)).inputFiles()) == 2
    assert sorted(values(table.read(), "units")) == [0, 1, 2, 3, 4, 9, 9, 9, 9]
    assert sorted(values(table.read(before=3), "units")) == [0, 1, 2, 9, 9, 9]


def test_merge_on_read_table_stores_only_deltas_until_compaction(spark, tmp_path):
    table = MergeOnReadTable(spark, tmp_path, ["day"], by_day)
    table.update(0, create_daily_units_df(spark, (JANUARY, 1), (MARCH, 1)))
    for batch_id in (1, 2, 3):
        table.update(batch_id, create_daily_units_df(spark, (MARCH, 1)))
    assert values(table.read_batch(3)) == [(MARCH, 1)]
    assert values(table.rows_for(3, create_daily_units_df(spark, (MARCH, 0)))) == [
        (MARCH, 3)
    ]
    assert dict(values(table.read())) == {JANUARY: 1, MARCH: 4}
    assert all("compacted" in file for file in table.read().inputFiles())


def test_manifest_log_returns_last_entry_at_any_length(spark, tmp_path):
    manifest_log = ManifestLog(Folder(spark, tmp_path))
    assert manifest_log.last() is None
    for i in range(10):
        manifest_log.append({"number": i})
        assert (len(manifest_log), manifest_log.last()) == (i + 1, {"number": i})


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = workspace.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert Path(spark.conf.get("spark.checkpoint.dir")).as_uri() in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_session = mock.Mock()
    mock_session.conf.get.return_value = (
        mock_session.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(mock_session)
