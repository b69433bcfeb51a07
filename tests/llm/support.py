"""Helpers for generating synthetic documents and running queries on them."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.joins import BROADCAST_CONF_KEY
from quayside.registry import render_sql

SYLLABLES = "ba ke di mo ru sa te vi lo nu pra ste gli cho fru an el ir on us".split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def documents(
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    **columns: Sequence,
) -> pa.Table:
    ids = range(len(texts)) if ids is None else ids
    null_strings = pa.nulls(len(texts), pa.string())
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": null_strings,
            "source": null_strings,
            "n_chars": pa.array(
                [text if text is None else len(text) for text in texts], pa.int64()
            ),
            **columns,
        }
    )


def write_data_dir(output_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_reference_sql(query_name: str, data_dir: str, table_name: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return connection.sql(render_sql(query_name)).to_arrow_table().to_pylist()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to exercise the code path used for large inputs."""
    conf_keys = (BROADCAST_CONF_KEY, "spark.sql.autoBroadcastJoinThreshold")
    for key in conf_keys:
        spark.conf.set(key, "-1")
    try:
        yield
    finally:
        for key in conf_keys:
            spark.conf.unset(key)
