"""The models recover known signals from synthetic data that includes edge cases."""

import random
from datetime import date, timedelta

import pytest

from quayside.learning import queries
from tests.records import write_input_tables
from tests.support import values

START_DATE = date(2026, 1, 5)
# Shipments in the scoring period with missing features, unseen categorical values or outliers.
EDGE_CASE_SHIPMENTS = [
    {"shipment_id": f"odd {i}", "ship_date": "2026-05-20", **overrides}
    for i, overrides in enumerate(
        [
            dict.fromkeys(
                ["supplier", "origin_warehouse", "expected_delivery", "category"]
            ),
            {"supplier": "new", "dest_warehouse": "new", "freight_cost_usd": "n/a"},
            {
                "expected_delivery": "1970-01-01",
                "unit_weight_kg": "1e9",
                "freight_cost_usd": "0",
            },
        ]
    )
]


def generate_daily_shipments(daily_count, make_fields):
    """Generate ``daily_count(day)`` shipments per day for 140 days, with fields from ``make_fields()``."""
    days = [START_DATE + timedelta(days=offset) for offset in range(140)]
    return [
        {
            "shipment_id": str(i),
            "ship_date": str(day),
            "expected_delivery": str(day + timedelta(days=3)),
            **make_fields(),
        }
        for day in days
        for i in range(daily_count(day))
    ]


def test_delay_model_recovers_supplier_delay_rates(spark, tmp_path):
    rng = random.Random(0)
    delay_rates = {"prompt": 0.05, "fair": 0.25, "slow": 0.7}

    def make_fields():
        supplier = rng.choice(list(delay_rates))
        is_late = rng.random() < delay_rates[supplier]
        return {"supplier": supplier, "status": "Delayed" if is_late else "Delivered"}

    rows = generate_daily_shipments(lambda day: 40, make_fields) + EDGE_CASE_SHIPMENTS
    scored_df = queries.delay_risk_model(
        spark, write_input_tables(tmp_path, shipments_raw=rows)
    )
    probabilities = dict(values(scored_df, "record_no", "delay_probability"))
    assert len(probabilities) == 28 * 40 + len(EDGE_CASE_SHIPMENTS)
    for record_no, probability in probabilities.items():
        expected_rate = delay_rates.get(rows[record_no - 1].get("supplier"))
        assert 0 < probability < 1
        assert expected_rate is None or probability == pytest.approx(
            expected_rate, abs=0.08
        )


def test_freight_model_recovers_cost_function_despite_outliers(spark, tmp_path):
    rng, true_costs = random.Random(0), []

    def make_fields():
        destination, route_factor = rng.choice([("B", 1), ("C", 3)])
        supplier, markup = rng.choice([("cheap", 1), ("dear", 1.5)])
        units = rng.randrange(10, 500)
        true_costs.append(20 * units**0.5 * route_factor * markup)
        observed_cost = true_costs[-1] * (10 if rng.random() < 0.005 else 1)
        return {
            "dest_warehouse": destination,
            "supplier": supplier,
            "quantity_units": str(units),
            "freight_cost_usd": str(observed_cost),
        }

    rows = generate_daily_shipments(lambda day: 10, make_fields) + EDGE_CASE_SHIPMENTS
    scored_df = queries.freight_cost_model(
        spark, write_input_tables(tmp_path, shipments_raw=rows)
    )
    sorted_df = scored_df.orderBy("record_no")
    predictions = values(sorted_df, "predicted_freight_usd")
    assert values(sorted_df, "row_kind") == ["check"] * 281 + ["fill"] * 2
    assert predictions[:280] == pytest.approx(true_costs[-280:], rel=0.1)
    assert all(0 < prediction < 1e9 for prediction in predictions)


def test_forecast_extrapolates_trend_and_weekly_seasonality(spark, tmp_path):
    def daily_count(day):
        return (10 + (day - START_DATE).days // 7) * [2, 1, 1, 1, 1, 0, 0][
            day.weekday()
        ]

    rows = generate_daily_shipments(daily_count, dict) + [
        {"category": "long gone", "ship_date": "1970-01-01"},
        {"category": "brand new", "ship_date": "2026-05-12T08:00"},
        {"quantity_units": "-500"},
        {"ship_date": None},
    ]
    data_dir = write_input_tables(tmp_path, shipments_raw=rows)
    forecast = values(queries.category_demand_forecast(spark, data_dir))
    assert (
        sorted(category for category, *_ in forecast)
        == ["long gone"] * 14 + ["teas"] * 14
    )
    for category, day, actual, predicted in forecast:
        assert actual == (10 * daily_count(day) if category == "teas" else 0)
        assert predicted == pytest.approx(actual, abs=1)


def test_classifier_learns_predictive_keyword(spark, tmp_path):
    rng = random.Random(0)
    tag_by_keyword = {"Brew": "en:teas", "Spread": "en:jams"}
    rows = [
        {"code": None},
        {"code": "", "product_name": None, "categories_tags": [None]},
    ]
    for code in range(200):
        keyword = rng.choice(list(tag_by_keyword))
        name = f"{rng.choice(['Mild', 'Bold', '柚子'])} {keyword}"
        tags = ["en:pantry", None, tag_by_keyword[keyword], "en:teas"]
        rows.append({"code": str(code), "product_name": name, "categories_tags": tags})
    category_rows = [
        {"category": keyword, "category_tag": tag}
        for keyword, tag in tag_by_keyword.items()
    ]
    data_dir = write_input_tables(
        tmp_path, products_raw=rows, fetch_categories=category_rows
    )
    untagged, *held_out = sorted(
        values(queries.product_category_classifier(spark, data_dir))
    )
    assert untagged[:2] == ("", None) and untagged[2] in tag_by_keyword.values()
    assert [label == prediction for _, label, prediction in held_out] == [True] * 40
