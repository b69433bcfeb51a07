"""Product-level and tag-level metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.exact import sum_or_zero, sum_units
from quayside.functions.money import Money
from quayside.functions.nulls import fill_null, present
from quayside.layers.silver import DELAYED
from quayside.operators.dedup import first_per_key
from quayside.operators.ordered import ordered_groups, total, with_rank
from quayside.sources.workspace import checkpoint

# Exclusive upper bound per class on the percentage of total value held by higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"

TAG_COLUMNS_BY_KIND = {
    "category": "categories_tags",
    "country": "countries_tags",
    "label": "labels_tags",
}


def compute_abc_classes(stock: DataFrame) -> DataFrame:
    """Rank products by current stock value and assign ABC classes by cumulative share."""
    value = Money.named("value")
    preceding_value = Money.named("before")
    product_values = checkpoint(
        _aggregate_stock_by_product(stock)
        .where(value.dollars() > 0)
        .select("product_code", *value)
    )
    grand_total = Money(*map(F.lit, product_values.agg(*value.total()).first()))
    order_by = [value.dollars().desc(), value.cents.desc(), "product_code"]
    ranked = ordered_groups(product_values, [], order_by).preceding(
        products_before=total(F.lit(1)),
        before_cents=total(value.cents),
        before_excess=total(value.excess),
    )

    def is_share_below(limit: int) -> Column:
        approx_check = preceding_value.dollars() / grand_total.dollars() < limit / 100
        exact_check = preceding_value.cents * 100 < grand_total.cents * limit
        return F.when(grand_total.excess == 0, exact_check).otherwise(approx_check)

    class_cases = (
        F.when(is_share_below(limit), name) for name, limit in ABC_LIMITS.items()
    )
    cumulative_value = Money(
        preceding_value.cents + value.cents, preceding_value.excess + value.excess
    )
    return ranked.rows().select(
        "product_code",
        value.dollars().alias("stock_value_usd"),
        (F.col("products_before") + 1).alias("value_rank"),
        (cumulative_value.in_cents() / grand_total.in_cents()).alias(
            "cumulative_share"
        ),
        F.coalesce(*class_cases, F.lit(DEFAULT_ABC_CLASS)).alias("abc_class"),
    )


def compute_tag_kpis(
    raw_products: DataFrame, shipments: DataFrame, stock: DataFrame
) -> DataFrame:
    """Aggregate silver shipments and current stock by tag.

    A product counts in full toward each of its tags. Tags are read from the product's first raw
    record, where they are still arrays.
    """
    freight = Money.named("freight")
    value = Money.named("value")
    measure_cols = ("shipment_rows", "units_shipped", *freight, *value)
    product_tags = first_per_key(
        raw_products.where(present("code")), ["code"], ["record_no"]
    ).select(
        F.col("code").alias("product_code"),
        *(F.col(field).alias(kind) for kind, field in TAG_COLUMNS_BY_KIND.items()),
    )
    return (
        _join_product_totals(product_tags, shipments, stock)
        .unpivot(list(measure_cols), list(TAG_COLUMNS_BY_KIND), "tag_kind", "tags")
        .withColumn("tag", F.explode(F.array_distinct("tags")))
        .where(present("tag"))
        .groupBy("tag_kind", "tag")
        .agg(
            F.count("*").alias("products"),
            sum_or_zero("shipment_rows").alias("shipment_rows"),
            fill_null(sum_units("units_shipped"), 0).alias("units_shipped"),
            freight.total().dollars().alias("freight_usd"),
            value.total().dollars().alias("stock_value_usd"),
        )
    )


def product_overview(
    products: DataFrame, shipments: DataFrame, stock: DataFrame
) -> DataFrame:
    """Return each silver product with its shipment totals, current stock and rank within brand."""
    overview = _join_product_totals(
        products.where(present("product_code")), shipments, stock
    ).select(
        "product_code",
        "product_name",
        "brand",
        "shipment_rows",
        "units_shipped",
        "delayed_rows",
        "last_ship_date",
        "warehouses",
        "warehouses_low",
        "stock_units",
        fill_null(Money.named("value").dollars(), 0.0).alias("stock_value_usd"),
    )
    return with_rank(
        checkpoint(overview.fillna(0)),
        ["brand"],
        "units_shipped",
        "product_code",
        "brand_rank",
    )


def _join_product_totals(
    products: DataFrame, shipments: DataFrame, stock: DataFrame
) -> DataFrame:
    """Left-join shipment and stock totals, pre-aggregated so all inputs have one row per code."""
    shipment_totals = shipments.groupBy("product_code").agg(
        F.count("*").alias("shipment_rows"),
        sum_units("quantity_units").alias("units_shipped"),
        F.count_if(F.col("status") == DELAYED).alias("delayed_rows"),
        F.max("ship_date").alias("last_ship_date"),
        *Money.of("freight_cost_usd").total().alias("freight"),
    )
    with_shipments = products.join(shipment_totals, "product_code", "left")
    return with_shipments.join(
        _aggregate_stock_by_product(stock), "product_code", "left"
    )


def _aggregate_stock_by_product(stock: DataFrame) -> DataFrame:
    return stock.groupBy("product_code").agg(
        F.count("*").alias("warehouses"),
        F.count_if("needs_reorder").alias("warehouses_low"),
        sum_units("stock_units").alias("stock_units"),
        *Money.of("total_inventory_value").total().alias("value"),
    )
