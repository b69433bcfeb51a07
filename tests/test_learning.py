"""Tests for model accuracy on held-out data and for data leakage."""

import json
import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from quayside.dataset import Dataset
from quayside.layers.silver import clean_inventory
from quayside.learning import categories, queries, shipment_models
from quayside.learning.anomalies import detect_count_anomalies
from quayside.learning.demand import forecast_demand
from quayside.learning.effects import EffectsModel
from quayside.learning.segments import MEASURES, supplier_segments
from tests.records import (
    create_raw_inventory_df,
    create_raw_products_df,
    write_input_tables,
)
from tests.support import run_sql, fetch_sql_rows, values


@pytest.fixture(scope="module")
def current(sample_dir):
    return pd.DataFrame(fetch_sql_rows("upsert_current_shipments", sample_dir))


def load_saved_model_metadata(lake_root):
    (model_dir,) = (lake_root / "models").iterdir()
    return str(model_dir), json.loads((model_dir / "quality.json").read_text())


def test_delay_model_meets_auc_and_calibration_targets_and_reloads(
    spark, sample_dir, tmp_path
):
    scored_pdf = (
        queries.delay_risk_model(spark, sample_dir, tmp_path).toArrow().to_pandas()
    )
    delayed_scores, on_time_scores = (
        scored_pdf.delay_probability[scored_pdf.is_delayed == label]
        for label in (True, False)
    )
    auc = np.greater.outer(delayed_scores.to_numpy(), on_time_scores.to_numpy()).mean()
    assert auc > 0.7
    assert scored_pdf.delay_probability.mean() == pytest.approx(
        scored_pdf.is_delayed.mean(), abs=0.02
    )
    model_path, metrics = load_saved_model_metadata(tmp_path)
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    model = EffectsModel.load(shipment_models.DELAY_MODEL_SPEC, spark, model_path)
    rescored_df = shipment_models.predict_delays(
        model, Dataset(spark, sample_dir).current_shipments()
    )
    probabilities = dict(values(rescored_df, "record_no", "delay_probability"))
    assert list(scored_pdf.record_no.map(probabilities)) == list(
        scored_pdf.delay_probability
    )


def test_freight_model_beats_median_baseline(spark, sample_dir, current, tmp_path):
    scored_pdf = (
        queries.freight_cost_model(spark, sample_dir, tmp_path).toArrow().to_pandas()
    )
    holdout_pdf = scored_pdf[scored_pdf.row_kind == "check"]
    train_pdf = current[
        (current.freight_cost_usd > 0) & (current.ship_date < "2026-04-27")
    ]
    mae = (
        (holdout_pdf.freight_cost_usd - holdout_pdf.predicted_freight_usd).abs().mean()
    )
    assert (
        mae
        < 0.6
        * (holdout_pdf.freight_cost_usd - train_pdf.freight_cost_usd.median())
        .abs()
        .mean()
    )
    assert load_saved_model_metadata(tmp_path)[1][
        "mean_absolute_error"
    ] == pytest.approx(mae)


@pytest.mark.parametrize(
    ("query", "outcome", "keys", "prediction"),
    [
        (
            queries.delay_risk_model,
            {"status": "Delayed"},
            ["record_no"],
            "delay_probability",
        ),
        (
            queries.freight_cost_model,
            {"freight_cost_usd": "7"},
            ["record_no"],
            "predicted_freight_usd",
        ),
        (
            queries.category_demand_forecast,
            {"quantity_units": "999"},
            ["category", "forecast_day"],
            "forecast_units",
        ),
    ],
)
def test_edge_case_predictions_are_finite_and_do_not_leak_future_labels(
    spark, awkward_dir, tmp_path, query, outcome, keys, prediction
):
    def collect_predictions(data_dir):
        rows = values(query(spark, data_dir), *keys, prediction)
        return {tuple(key): value for *key, value in rows}

    records = run_sql("FROM shipments_raw", awkward_dir).to_pylist()
    altered_records = [
        {**r, **outcome} if (r["ship_date"] or "") > "2026-05-11" else r
        for r in records
    ]
    before = collect_predictions(awkward_dir)
    after = collect_predictions(
        write_input_tables(tmp_path, shipments_raw=altered_records)
    )
    assert before and all(0 <= value < math.inf for value in before.values())
    assert {key: after[key] for key in before} == pytest.approx(before)


def test_demand_forecast_beats_recent_mean_baseline(spark, sample_dir, current):
    forecast_pdf = (
        queries.category_demand_forecast(spark, sample_dir).toArrow().to_pandas()
    )
    shipped_pdf = current[current.quantity_units > 0]
    history_pdf = shipped_pdf[shipped_pdf.ship_date < "2026-05-11"]
    recent_units = (
        history_pdf[history_pdf.ship_date >= "2026-04-13"]
        .groupby("category")
        .quantity_units.sum()
    )
    baseline = forecast_pdf.category.map(recent_units / 28).fillna(0)
    holdout_pdf = shipped_pdf[
        shipped_pdf.ship_date.between("2026-05-11", "2026-05-25", inclusive="left")
    ]
    actual = forecast_pdf.actual_units
    assert len(forecast_pdf) == 14 * history_pdf.category.nunique()
    assert (
        actual.sum()
        == holdout_pdf[
            holdout_pdf.category.isin(history_pdf.category)
        ].quantity_units.sum()
    )
    assert (actual - forecast_pdf.forecast_units).abs().sum() < 0.9 * (
        actual - baseline
    ).abs().sum()


def test_category_classifier_is_accurate_and_ignores_case_and_whitespace(
    spark, sample_dir, tmp_path
):
    predictions = values(
        queries.product_category_classifier(spark, sample_dir, tmp_path)
    )
    holdout_matches = [
        label == predicted
        for code, label, predicted in predictions
        if label and code[-1] in "05"
    ]
    model_path, metrics = load_saved_model_metadata(tmp_path)
    assert all(predicted for *_, predicted in predictions)
    assert metrics == {
        "rows": len(holdout_matches),
        "accuracy": pytest.approx(np.mean(holdout_matches)),
    }
    assert metrics["accuracy"] > 0.7
    names = ["Mild Plum Soup", "　MILD plum soup\n", None]
    products_df = create_raw_products_df(
        spark, *({"product_name": name} for name in names)
    )
    predicted_tags = values(
        categories.TagClassifier(spark, model_path).predict(products_df),
        "predicted_tag",
    )
    assert predicted_tags[0] == predicted_tags[1] and predicted_tags[2]


def test_classifier_trained_on_single_tag_predicts_that_tag(spark, tmp_path):
    null_name_df = create_raw_products_df(spark, {"product_name": None})
    products_df = null_name_df.selectExpr("*", "'en:teas' AS known_tag")
    predictions_df = categories.TagClassifier.fit(products_df, tmp_path).predict(
        products_df
    )
    assert values(predictions_df, "predicted_tag") == ["en:teas"]


def test_classifier_vocabulary_is_not_truncated(spark, tmp_path):
    products_df = spark.range(150_000).selectExpr(
        "concat('word', id) AS product_name",
        "'' AS brands",
        "'' AS quantity",
        "'' AS packaging",
        "concat('tag', id % 2) AS known_tag",
    )
    model = categories.TagClassifier.fit(products_df, tmp_path)
    assert model.terms.count() == 150_003
    assert (
        categories.evaluate_classifier(model.predict(products_df.sample(0.01, 0)))[
            "accuracy"
        ]
        == 1
    )


def test_forecast_uses_full_history_and_tolerates_outlier_date(spark):
    forecast_start = date(2026, 5, 11)
    rows = [
        (
            category,
            forecast_start - timedelta(weeks=weeks_ago),
            early_units if weeks_ago > 26 else 100,
        )
        for category, early_units in {
            "steady": 100,
            "stray": 100,
            "once busier": 300,
        }.items()
        for weeks_ago in range(1, 41)
    ]
    rows.append(("stray", date(1970, 1, 1), 100))
    shipments_df = spark.createDataFrame(
        rows, ["category", "ship_date", "quantity_units"]
    )
    grouped_forecast = forecast_demand(shipments_df, forecast_start, days=7).groupBy(
        "category"
    )
    totals = dict(
        values(grouped_forecast.sum("forecast_units").toDF("category", "units"))
    )
    assert [totals["steady"], totals["stray"]] == pytest.approx([100, 100])
    assert totals["once busier"] < 90


def test_supplier_segments_are_compact_converged_and_ordered_by_delivery_rate(
    spark, sample_dir
):
    suppliers_pdf = queries.supplier_segments(spark, sample_dir).toArrow().to_pandas()
    features = suppliers_pdf[list(MEASURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(suppliers_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.delivery_rate_pct.is_monotonic_decreasing
    )
    assert (
        squared_distances.argmin(axis=1) + 1 == suppliers_pdf.segment
    ).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        < 0.4 * (scaled_features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    "rates", [[90.0] * 200 + [89.9, 50.0, 10.0], [70.0, 20.0, 20.0], [5.0]]
)
def test_few_distinct_points_each_get_their_own_segment(spark, rates):
    rows = [(f"s{index}", 10, rate, 1.0, 33.3) for index, rate in enumerate(rates)]
    scorecard_df = spark.createDataFrame(
        rows, ["supplier", "total_shipments", *MEASURES]
    )
    segments = set(
        values(supplier_segments(scorecard_df), "segment", "delivery_rate_pct")
    )
    assert segments == set(enumerate(sorted(set(rates), reverse=True), start=1))


def test_anomaly_detection_flags_injected_errors_but_not_restocks_or_later_counts(
    spark,
):
    rng = random.Random(0)
    rows, anomaly_record_nos = [], set()
    for product_code in range(30):
        max_stock = rng.randrange(400, 900)
        daily_usage = rng.choice([0, 12, 25])
        stock = max_stock
        earliest_anomaly_day = rng.randrange(5, 50)
        for day in range(100):
            counted_units = max(stock + rng.randrange(-8, 9), 0)
            if day >= earliest_anomaly_day and stock > 0.7 * max_stock:
                counted_units = rng.choice(
                    [counted_units // 10, counted_units * 10, -5]
                )
                earliest_anomaly_day = 100
                anomaly_record_nos.add(len(rows) + 1)
            snapshot_date = date(2026, 1, 1) + timedelta(days=day)
            record = {
                "product_code": product_code,
                "snapshot_date": snapshot_date,
                "stock_units": counted_units,
            }
            rows.append({name: str(value) for name, value in record.items()})
            stock = stock - daily_usage if stock > daily_usage else max_stock
    rows += [
        {"product_code": None},
        {"snapshot_date": None},
        {"product_code": "counted once"},
    ]
    anomalies_df = detect_count_anomalies(
        clean_inventory(create_raw_inventory_df(spark, *rows))
    )
    assert len(anomaly_record_nos) == 30
    assert set(values(anomalies_df, "record_no")) == anomaly_record_nos


def test_anomaly_detection_covers_short_series_first_counts_and_missing_keys(spark):
    series = {
        ("A", "short"): [500, 490, -50, 470, 46000, 450, 440, 430],
        ("A", "wrong start"): [5000, 490, 480, 470, 460, 450, 440, 430, 420, 410],
        ("A", "refilled"): [60, 50, 480],
        ("A", "once"): [90000],
        ("Unknown", "anywhere"): [500, 20, -7, 480],
        ("A", None): [-3],
    }
    rows = [
        {
            "warehouse": warehouse,
            "product_code": product_code,
            "snapshot_date": f"2026-03-{day:02}",
            "stock_units": str(units),
        }
        for (warehouse, product_code), stock_counts in series.items()
        for day, units in enumerate(stock_counts, start=1)
    ]
    anomalies_df = detect_count_anomalies(
        clean_inventory(create_raw_inventory_df(spark, *rows))
    )
    assert dict(values(anomalies_df, "stock_units", "reason")) == {
        **dict.fromkeys([-50, -7, -3], "negative_stock"),
        **dict.fromkeys([46000, 5000, 90000], "too_high"),
    }
