"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quayside.operators.skew import GROUP_ROWS_SETTING
from quayside.registry import discover_queries
from quayside.session import build_session
from tests import awkward_data
from tests.records import write_input_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold so that any key with more than a few rows is a hot key."""
    spark.conf.set(GROUP_ROWS_SETTING, "12")
    yield
    spark.conf.unset(GROUP_ROWS_SETTING)


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Run a named query on only the given rows and return sorted tuples, with dates as strings."""

    def normalize_value(value: object) -> object:
        return (
            str(value).removesuffix(" 00:00:00") if isinstance(value, date) else value
        )

    def run_query(name: str, **tables: list[dict]) -> list[tuple]:
        result_df = discover_queries()[name](
            spark, write_input_tables(tmp_path / name, **tables)
        )
        rows = [
            tuple(map(normalize_value, row.values()))
            for row in result_df.toArrow().to_pylist()
        ]
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query
