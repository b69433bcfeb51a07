"""Named queries for the models: each trains on part of a data folder and scores the rest.

Fitted models are saved to ``<root>/models/<name>_<run id>``, with their evaluation metrics on the
scored rows in ``quality.json``. Without a root, they are saved to a new shared folder.
"""

from __future__ import annotations

import json
import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.dataset import REPORT_DAY, Dataset
from quayside.functions.nulls import fill_null
from quayside.functions.times import moment
from quayside.lake import Lake
from quayside.layers.scorecard import supplier_scorecard
from quayside.layers.silver import all_known
from quayside.learning import anomalies, categories, demand, segments, shipment_models
from quayside.run import RunContext
from quayside.schemas import PRODUCTS
from quayside.sources.filesystem import Folder
from quayside.sources.workspace import checkpoint, materialize

logger = logging.getLogger(__name__)

FIRST_SCORED_DAY = REPORT_DAY - timedelta(weeks=4)
FIRST_FORECAST_DAY = REPORT_DAY - timedelta(weeks=2)


def delay_risk_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train on shipments before ``as_of`` and predict the delay probability from that day on."""
    shipments = materialize(
        Dataset(spark, data_dir).current_shipments().where(all_known("status"))
    )
    is_training = F.col("ship_date") < moment(as_of)
    path = _model_path(spark, root, "delay_risk")
    model = shipment_models.fit_delay_model(shipments.where(is_training), path)
    scored = checkpoint(
        shipment_models.predict_delays(model, shipments.where(~is_training)).select(
            "record_no",
            shipment_models.is_delayed().alias("is_delayed"),
            "delay_probability",
        )
    )
    _log_model_metrics(spark, path, shipment_models.evaluate_delay_predictions(scored))
    return scored


def freight_cost_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train on freight costs before ``as_of`` to ``check`` later ones and ``fill`` missing ones."""
    has_load = (F.col("quantity_units") > 0) & (F.col("unit_weight_kg") > 0)
    shipments = materialize(
        Dataset(spark, data_dir).current_shipments().where(has_load)
    )
    has_cost = fill_null("freight_cost_usd", 0) > 0
    is_training = has_cost & (F.col("ship_date") < moment(as_of))
    path = _model_path(spark, root, "freight_cost")
    model = shipment_models.fit_freight_model(shipments.where(is_training), path)
    scored = checkpoint(
        shipment_models.predict_freight(model, shipments.where(~is_training)).select(
            "record_no",
            F.when(has_cost, "check").otherwise("fill").alias("row_kind"),
            "freight_cost_usd",
            "predicted_freight_usd",
        )
    )
    _log_model_metrics(
        spark, path, shipment_models.evaluate_freight_predictions(scored)
    )
    return scored


def category_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast each category's units for the 14 days from ``as_of``, alongside the actuals."""
    return demand.forecast_demand(Dataset(spark, data_dir).current_shipments(), as_of)


def product_category_classifier(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict a category for untagged products and for a 20% holdout of the tagged ones."""
    dataset = Dataset(spark, data_dir)
    products = checkpoint(
        categories.label_products(
            dataset.raw(PRODUCTS), dataset.table("fetch_categories")
        )
    )
    is_held_out = F.substring("product_code", -1, 1).isin("0", "5")
    is_training = F.col("known_tag").isNotNull() & ~is_held_out
    path = _model_path(spark, root, "product_category")
    model = categories.TagClassifier.fit(products.where(is_training), path)
    predictions = checkpoint(model.predict(products.where(~is_training)))
    _log_model_metrics(spark, path, categories.evaluate_classifier(predictions))
    return predictions.select("product_code", "known_tag", "predicted_tag")


def supplier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suppliers into four segments by delivery rate, delay rate and freight cost."""
    return segments.supplier_segments(
        supplier_scorecard(Dataset(spark, data_dir).shipments())
    )


def stock_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock counts that are anomalous for their position and need a recount."""
    return anomalies.detect_count_anomalies(Dataset(spark, data_dir).inventory())


def _model_path(spark: SparkSession, root: str | None, name: str) -> str:
    return Lake(spark, root).path("models", f"{name}_{RunContext.start().id}")


def _log_model_metrics(
    spark: SparkSession, model_path: str, metrics: dict[str, float | None]
) -> None:
    Folder(spark, model_path).write_text("quality.json", json.dumps(metrics, indent=2))
    logger.info("quality of %s: %s", model_path, metrics)
