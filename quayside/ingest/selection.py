"""Select catalog records by category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.ingest.responses import is_valid_product
from quayside.schemas import PRODUCTS


def select_products_by_category(
    products: DataFrame,
    categories: DataFrame,
    fields: Sequence[str] = PRODUCTS.text_fields,
) -> DataFrame:
    """Return one row per valid raw product and configured category, matched by category tag."""
    return (
        products.where(is_valid_product())
        .withColumn("category_tag", F.explode(F.array_distinct("categories_tags")))
        .join(categories, "category_tag")
        .select("category", "record_no", "run_id", *fields)
    )
