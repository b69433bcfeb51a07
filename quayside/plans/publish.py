"""Load job that publishes stored silver and gold versions to named SQL tables."""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, TimestampNTZType, TimestampType

from quayside.concurrency import map_concurrently
from quayside.operators.frames import literal_columns, union_all
from quayside.plans.gold import GOLD_TABLES
from quayside.schemas import ENTITIES
from quayside.sources.targets import Target
from quayside.sources.versions import VersionStore

SILVER_SCHEMA = "SILVER"
GOLD_SCHEMA = "GOLD"

# Prevents concurrent loads from racing to create the same schema.
_SCHEMA_CREATION = threading.Lock()


class PublishError(RuntimeError):
    """Raised when a table cannot be loaded into its target."""


def publish_table(
    df: DataFrame, target: Target, schema: str, table: str, as_text: bool = False
) -> DataFrame:
    """Overwrite a table, using uppercase table and column names, and read it back.

    ``as_text`` casts timestamps and booleans to strings for warehouses that lack those types.
    """
    table = table.upper()
    columns = [
        (_cast_to_text(field) if as_text else F.col(field.name)).alias(
            field.name.upper()
        )
        for field in df.schema
    ]
    try:
        with _SCHEMA_CREATION:
            target.create_schema(schema)
        target.replace(schema, table, df.select(*columns))
    except Exception as error:
        raise PublishError(f"could not load {target.name_of(schema, table)}") from error
    return target.read(schema, table)


def publish_tables(
    silver: VersionStore,
    gold: VersionStore,
    target: Target,
    run_id: str | None = None,
    as_text: bool = False,
) -> DataFrame:
    """Publish the three silver and four gold tables, and return their row counts.

    Uses the latest complete versions unless ``run_id`` is given. If any version is missing,
    nothing is loaded.
    """
    sources = {
        **{
            (SILVER_SCHEMA, entity.name): (silver, entity.silver_table)
            for entity in ENTITIES
        },
        **{(GOLD_SCHEMA, table.name): (gold, table.name) for table in GOLD_TABLES},
    }
    source_dfs = {
        name: store.read(table, run_id) for name, (store, table) in sources.items()
    }

    def publish_and_count(qualified_name: tuple[str, str]) -> DataFrame:
        schema, table = qualified_name
        published_df = publish_table(
            source_dfs[qualified_name], target, schema, table, as_text
        )
        return target.count(schema, table.upper()).select(
            *literal_columns(schema_name=schema, table_name=table.upper()),
            "row_count",
            *literal_columns(column_names=",".join(sorted(published_df.columns))),
        )

    row_counts_df = union_all(
        map_concurrently(silver.spark, publish_and_count, source_dfs)
    )
    # There is only one row per table, so using collect_list to attach the grand total is cheap.
    return row_counts_df.agg(
        F.collect_list(F.struct("*")).alias("tables"),
        F.sum("row_count").alias("total_rows"),
    ).select(F.inline("tables"), "total_rows")


def _cast_to_text(field: StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, BooleanType):
        return F.initcap(column.cast("string"))
    if isinstance(field.dataType, (TimestampNTZType, TimestampType)):
        return column.cast("string")
    return column
