"""Tests for the command-line interface."""

import pytest

from quayside.cli import main
from quayside.schemas import ENTITIES
from tests.records import RUN_ID, build_landed_file_row, write_input_tables
from tests.support import values


def test_stages_run_individually_from_json_landing_folder(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    root_args = ["--root", str(tmp_path / "lake")]
    landing_dir.mkdir()
    for entity in ENTITIES:
        file_row = build_landed_file_row(
            entity.raw_table, RUN_ID, {"supplier": "Bolt", "quantity_units": 12.7}
        )
        (landing_dir / f"{file_row['snapshot_name']}.json").write_text(
            file_row["file_text"]
        )
    for stage_args in (
        ["silver", "--landing", str(landing_dir)],
        ["gold"],
        ["publish"],
        ["models"],
    ):
        main([*stage_args, *root_args], spark)
    assert "supplier_scorecard" in capsys.readouterr().out
    scorecard_df = spark.table("GOLD.SUPPLIER_SCORECARD")
    assert values(scorecard_df, "supplier", "total_units_shipped") == [("Bolt", 12)]


def test_query_command_handles_as_of_and_output_options(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, shipments_raw=[{"status": "Pending"}])
    output_path = str(tmp_path / "overdue")
    options = ["--as-of", "2026-03-12", "--output", output_path]
    main(["query", "overdue_shipments", data_dir, *options], spark)
    assert values(spark.read.parquet(output_path), "age_band", "max_days_overdue") == [
        ("7-29", 7)
    ]
    with pytest.raises(SystemExit, match="takes no as_of"):
        main(["query", "top_routes", data_dir, "--as-of", "2026-03-12"], spark)


def test_list_command_prints_each_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 80 and all(line.endswith(".") for line in lines)
