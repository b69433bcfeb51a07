"""Example-based tests for silver cleaning rules, staging models and gold tables."""

from datetime import date

from quayside.layers import gold, silver
from quayside.layers.scorecard import grade, supplier_scorecard
from quayside.layers.staging import STG_INVENTORY, STG_SHIPMENTS
from quayside.run import RunContext
from tests.records import (
    create_raw_inventory_df,
    create_raw_products_df,
    create_raw_shipments_df,
)
from tests.support import collect_single_row, values


def shipments(spark, *rows):
    return silver.clean_shipments(create_raw_shipments_df(spark, *rows))


def counts(spark, *rows):
    return silver.clean_inventory(create_raw_inventory_df(spark, *rows)).orderBy(
        "record_no"
    )


def test_clean_products_deduplicates_by_exact_code_keeping_lowest_record_no(spark):
    raw_df = create_raw_products_df(
        spark,
        {"record_no": 9, "brands": "later"},
        {"record_no": 1, "brands": "\t Acme \n", "labels_tags": ["a", None, "b", "a"]},
        {"record_no": 2, "code": " 007", "brands": " ", "labels_tags": []},
        {"record_no": 3, "code": None},
        {"record_no": 4, "code": None, "brands": "later"},
    )
    cleaned_df = silver.clean_products(raw_df).orderBy("record_no")
    assert values(cleaned_df, "product_code", "brand", "labels_tags") == [
        ("007", "Acme", "a, b, a"),
        (" 007", "", ""),
        (None, "Unknown", ""),
    ]


def test_clean_shipments_drops_same_origin_and_destination_after_filling_nulls(spark):
    routes = [("A", "A"), (None, None), (None, "Unknown"), (None, "A"), ("A", "A ")]
    cleaned_df = shipments(
        spark, *(dict(zip(silver.ROUTE_KEY, route)) for route in routes)
    )
    assert values(cleaned_df, *silver.ROUTE_KEY) == [("Unknown", "A"), ("A", "A ")]


def test_status_must_match_exactly(spark):
    statuses = ["Delivered", "delivered", "Delayed ", None]
    cleaned_df = shipments(spark, *({"status": status} for status in statuses))
    assert values(cleaned_df, "status") == [
        "Delivered",
        "Unknown",
        "Unknown",
        "Unknown",
    ]


def test_inventory_value_uses_rounded_cost_and_reorder_point_is_inclusive(spark):
    cleaned_df = counts(
        spark,
        {
            "product_code": "1",
            "stock_units": "8",
            "reorder_point": "8",
            "unit_cost_usd": "10.125",
        },
        {"product_code": "2", "stock_units": "51", "unit_cost_usd": "n/a"},
        {"product_code": "3", "stock_units": None, "reorder_point": None},
    )
    assert values(cleaned_df, "total_inventory_value", "needs_reorder") == [
        (80.96, True),
        (None, False),
        (0.0, True),
    ]


def test_clean_inventory_deduplicates_after_filling_nulls_and_parsing_dates(spark):
    cleaned_df = counts(
        spark,
        {"warehouse": None},
        {"warehouse": "Unknown", "snapshot_date": "2026-03-01T00:00:00Z"},
        {"warehouse": "Unknown", "snapshot_date": "2026-03-01T09:00"},
        {"snapshot_date": "soon"},
        {"snapshot_date": None},
    )
    assert values(cleaned_df, "record_no") == [1, 3, 4]


def test_gold_and_scorecard_differ_in_rounding_and_null_handling(spark):
    cleaned_df = shipments(
        spark,
        {"supplier": "tie"},
        *[{"supplier": "tie", "status": "Pending"}] * 15,
        {"supplier": "no id", "freight_cost_usd": None},
        {"supplier": "no id", "freight_cost_usd": None, "shipment_id": None},
    )
    performance_df = gold.supplier_performance(cleaned_df).orderBy("supplier")
    scorecard_df = supplier_scorecard(cleaned_df).orderBy("supplier")
    shared_columns = ("total_shipments", "delivery_rate_pct")
    assert values(performance_df, *shared_columns) == [(1, 200.0), (16, 6.2)]
    assert values(scorecard_df, *shared_columns) == [(2, 100.0), (16, 6.3)]
    assert values(performance_df, "total_freight_cost") == [0.0, 1600.0]
    assert values(scorecard_df, "total_freight_spend") == [None, 1600.0]


def test_supplier_grade_uses_rounded_delivery_rate(spark):
    rates_df = spark.createDataFrame(
        [(80.0,), (79.9,), (60.0,), (40.0,), (39.9,)], "rate double"
    )
    assert [
        label[0] for label in values(rates_df.select(grade(rates_df.rate).alias("g")))
    ] == list("ABBCD")
    borderline_row = collect_single_row(
        supplier_scorecard(shipments(spark, *[{}] * 1599, *[{"status": None}] * 401))
    )
    assert (borderline_row["delivery_rate_pct"], borderline_row["supplier_grade"]) == (
        80.0,
        "A - Excellent",
    )


def test_reorder_alert_pct_divides_alert_rows_by_distinct_skus(spark):
    low_stock_rows = [
        {"stock_units": "1", "snapshot_date": day}
        for day in ("2026-03-01", "2026-03-02")
    ]
    health_df = gold.warehouse_inventory_health(counts(spark, *low_stock_rows))
    metrics = values(
        health_df, "total_skus", "skus_needing_reorder", "reorder_alert_pct"
    )
    assert metrics == [(1, 2, 200.0)]


def test_category_summary_keeps_unmatched_categories_with_null_metrics(spark):
    summary_df = gold.category_summary(
        shipments(spark, {}), counts(spark, {"category": None})
    )
    assert sorted(values(summary_df)) == [
        ("Uncategorized", None, None, None, None, 250.0, 1, 0),
        ("teas", 1, 10, 100.0, 3.0, None, None, None),
    ]


def test_staging_requires_shipment_id_positive_freight_and_product_code(spark):
    freight_rows = [
        {"freight_cost_usd": cost} for cost in ("0", None, "0.004", "NaN", "0.01")
    ]
    cleaned_df = shipments(
        spark, *freight_rows, {"shipment_id": None}, {"shipment_id": ""}
    )
    staged_df = STG_SHIPMENTS.over(
        RunContext.start().stamp(cleaned_df, "silver_loaded_at")
    )
    assert values(staged_df, "shipment_id", "freight_cost_usd") == [
        ("SHP-00001", 0.01),
        ("", 100.0),
    ]
    staged_df = STG_INVENTORY.over(
        counts(spark, {"product_code": None}, {"product_code": ""})
    )
    assert values(staged_df, "product_code", "snapshot_date") == [
        ("", date(2026, 3, 1))
    ]
