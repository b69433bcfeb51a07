"""Named queries over the search responses, the landing files and the raw catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.text import flatten_tags
from quayside.ingest import landing, responses, selection
from quayside.schemas import PRODUCTS, TAG_FIELDS
from quayside.sources.tables import read_table


def latest_bronze_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and size of the latest snapshot of each dataset in the landing files."""
    return landing.get_latest_snapshots(read_table(spark, data_dir, "bronze_files"))


def read_bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all landed product snapshots, with their tags flattened."""
    records = landing.read_records(
        read_table(spark, data_dir, "bronze_files"), PRODUCTS
    )
    return records.withColumns({name: flatten_tags(name) for name in TAG_FIELDS})


def first_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid products among the first ``PAGE_SIZE`` fetched per run and category."""
    return responses.first_products_per_category(
        _read_parsed_responses(spark, data_dir)
    )


def select_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw products for each configured category, matched by category tag."""
    return selection.select_products_by_category(
        read_table(spark, data_dir, PRODUCTS.raw_table),
        read_table(spark, data_dir, "fetch_categories"),
    )


def number_product_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential shipment ids to the fetched products within each run and category."""
    return responses.number_product_batches(_read_parsed_responses(spark, data_dir))


def fetch_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed, missing and successful fetches per run and category."""
    return responses.fetch_outcome_report(
        _read_parsed_responses(spark, data_dir),
        read_table(spark, data_dir, "fetch_categories"),
    )


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_responses(read_table(spark, data_dir, "search_responses"))
