"""Bronze jobs that write raw records as JSON snapshots."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.concurrency import map_concurrently
from quayside.functions.exact import sum_or_zero
from quayside.functions.nulls import fill_null
from quayside.ingest.bronze import BronzeFolder, input_position
from quayside.ingest.responses import (
    parse_responses,
    compute_response_outcomes,
    get_valid_products,
)
from quayside.lake import Lake
from quayside.operators.frames import literal_columns, union_all
from quayside.plans.silver import write_silver_tables
from quayside.run import RunContext
from quayside.schemas import ENTITIES, INVENTORY, PRODUCTS, SHIPMENTS, Entity
from quayside.sources.snapshots import SNAPSHOT
from quayside.sources.workspace import cached

logger = logging.getLogger(__name__)

_SNAPSHOT_LIST_SCHEMA = pa.schema(
    {
        SNAPSHOT: pa.string(),
        "entity": pa.string(),
        "run_id": pa.string(),
        "is_latest": pa.bool_(),
    }
)


class ExtractionResult(NamedTuple):
    """The stored products and the counts of rejected responses and products."""

    products: DataFrame
    rejected_responses: int
    rejected_products: int


def collect_run_ids(*dfs: DataFrame) -> list[str]:
    """Collect the distinct run IDs across the given DataFrames.

    There is one run per night, so the result stays small regardless of data volume.
    """
    run_ids_df = union_all(df.select("run_id") for df in dfs).distinct()
    return [run_id for (run_id,) in run_ids_df.collect()]


def extract_products(
    responses: DataFrame, bronze: BronzeFolder, run_ids: Iterable[str] = ()
) -> ExtractionResult:
    """Write the valid products from the search responses as one snapshot per run.

    Runs with no valid products, or that appear only in ``run_ids``, get an empty snapshot.
    The result contains only the products in the snapshots written by this call.
    """
    with cached(parse_responses(responses)) as parsed_df:
        run_stats = (
            compute_response_outcomes(parsed_df)
            .groupBy("run_id")
            .agg(
                sum_or_zero(F.col("http_failures") + F.col("bad_bodies")).alias(
                    "responses"
                ),
                sum_or_zero(F.col("products_returned") - F.col("products_valid")).alias(
                    "products"
                ),
            )
            .collect()
        )
        products = get_valid_products(parsed_df).drop("categories")
        numbered_df = products.withColumn(
            "record_no", input_position("response_id", "item_no")
        )
        snapshots = bronze.land(
            PRODUCTS, numbered_df, [*run_ids, *(row.run_id for row in run_stats)]
        )
    rejected = sum(row.responses for row in run_stats), sum(
        row.products for row in run_stats
    )
    logger.info("rejected %d responses and %d products", *rejected)
    return ExtractionResult(
        bronze.read(PRODUCTS, products.schema, snapshots).drop(SNAPSHOT), *rejected
    )


def land_snapshots(
    raw_dfs: Mapping[Entity, DataFrame], bronze: BronzeFolder
) -> DataFrame:
    """Write one raw snapshot per entity and run, and return metrics for the non-empty ones.

    A run that appears in only some of the tables gets empty snapshots for the others.
    """
    run_ids = collect_run_ids(*raw_dfs.values())

    def land_and_profile(entity: Entity) -> DataFrame:
        product_code = F.col("code" if entity == PRODUCTS else "product_code")
        bronze.land(entity, raw_dfs[entity], run_ids)
        return (
            bronze.read(entity, raw_dfs[entity].schema)
            .groupBy(SNAPSHOT, *literal_columns(table_name=entity.raw_table), "run_id")
            .agg(
                F.count("*").alias("records"),
                F.min("record_no").alias("first_record_no"),
                F.max("record_no").alias("last_record_no"),
                F.count_if(product_code.isNull()).alias("null_codes"),
                sum_or_zero(F.length("product_name")).alias("name_chars"),
            )
        )

    return union_all(map_concurrently(bronze.spark, land_and_profile, raw_dfs))


def commit_runs(
    responses: DataFrame,
    raw_dfs: Mapping[Entity, DataFrame],
    lake: Lake,
    run: RunContext,
) -> DataFrame:
    """Commit all three snapshots for every run, and build silver from the latest ones.

    ``raw_dfs`` holds the shipment and inventory records. Returns one row per snapshot stored after
    the commit, with its ``records`` count and, for the latest snapshots, ``silver_rows``.
    """
    bronze = lake.bronze
    entities = (SHIPMENTS, INVENTORY)
    # Staging the raw records also returns their run IDs, which avoids a separate scan.
    staged = map_concurrently(
        lake.spark, lambda entity: bronze.stage(entity, raw_dfs[entity]), entities
    )
    run_ids = set(collect_run_ids(responses)).union(*staged)
    extract_products(responses, bronze, run_ids)
    for entity, staged_runs in zip(entities, staged):
        bronze.commit(entity, staged_runs, run_ids)

    latest = bronze.latest()
    records = {entity: bronze.records(entity, name) for entity, name in latest.items()}
    return _compute_snapshot_metrics(
        bronze, latest, write_silver_tables(records, lake.silver, run)
    )


def _compute_snapshot_metrics(
    bronze: BronzeFolder,
    latest: Mapping[Entity, str],
    silver_dfs: Mapping[Entity, DataFrame],
) -> DataFrame:
    """Count the rows of all stored snapshots and the latest silver tables in one aggregation."""

    def read_snapshots(entity: Entity) -> DataFrame:
        records = bronze.read(entity, StructType().add("run_id", "string"))
        return records.select(SNAPSHOT, *literal_columns(in_silver=False))

    tagged_bronze_dfs = map_concurrently(bronze.spark, read_snapshots, ENTITIES)
    tagged_silver_dfs = [
        df.select(*literal_columns(snapshot_name=latest[entity], in_silver=True))
        for entity, df in silver_dfs.items()
    ]
    in_silver = F.col("in_silver")
    row_counts_df = (
        union_all(tagged_bronze_dfs + tagged_silver_dfs)
        .groupBy(SNAPSHOT)
        .agg(
            F.count_if(~in_silver).alias("records"),
            F.count_if(in_silver).alias("silver_rows"),
        )
    )
    snapshots = [
        {
            SNAPSHOT: name,
            "entity": entity.name,
            "run_id": name.removeprefix(entity.snapshot_prefix),
            "is_latest": name == latest[entity],
        }
        for entity in ENTITIES
        for name in bronze.names(entity)
    ]
    return (
        bronze.spark.createDataFrame(
            pa.Table.from_pylist(snapshots, _SNAPSHOT_LIST_SCHEMA)
        )
        .join(row_counts_df, SNAPSHOT, "left")
        .select(
            SNAPSHOT,
            "entity",
            "run_id",
            fill_null("records", 0).alias("records"),
            "is_latest",
            F.when(F.col("is_latest"), fill_null("silver_rows", 0)).alias(
                "silver_rows"
            ),
        )
    )
